"""Water-filling allocation against hand-worked cases and bisection."""

from __future__ import annotations

import math

import numpy as np
import pytest

from spendplan.operators import allocation as A


def _plan(spark, betas, budget):
    coefs = spark.createDataFrame([("b", f"c{i}", float(v)) for i, v in enumerate(betas)],
                                  "brand string, channel string, coefficient double")
    budgets = spark.createDataFrame([("b", "s", budget)], "brand string, scenario string, budget double")
    return coefs, budgets, A.optimal_plan(coefs, budgets)


def _by_channel(df, col):
    return [r[col] for r in df.orderBy("channel").collect()]


CASES = [
    # betas, budget, spend, optimal revenue, even revenue
    ([3, 1, 0], 10.0, [8, 2, 0], 7.690286, 5.865348),
    ([10, 1], 5.0, [5, 0], 17.917595, 13.780393),
    ([2, 2], 100.0, [50, 50], 15.727303, 15.727303),
    ([0, 0], 100.0, [50, 50], 0.0, 0.0),
    ([3, 1], 0.0, [0, 0], 0.0, 0.0),
]


@pytest.mark.parametrize("betas,budget,spend,optimal,even", CASES)
def test_hand_worked_allocations(spark, betas, budget, spend, optimal, even):
    _, _, plan = _plan(spark, betas, budget)
    assert _by_channel(plan, "spend") == pytest.approx(spend, abs=1e-9)
    gain = A.optimization_gain(plan).first()
    assert gain.optimal_revenue == pytest.approx(optimal, abs=1e-6)
    assert gain.even_revenue == pytest.approx(even, abs=1e-6)


def test_negative_or_missing_budget_is_not_planned(spark):
    coefs = spark.createDataFrame([("b", "c0", 3.0), ("b", "c1", 1.0)], "brand string, channel string, coefficient double")
    budgets = spark.createDataFrame([("b", "neg", -1.0), ("b", "none", None), ("b", "ok", 4.0)],
                                    "brand string, scenario string, budget double")
    plan = A.optimal_plan(coefs, budgets)
    assert {r.scenario for r in plan.collect()} == {"ok"}
    status = {r.scenario: (r.success, r.allocated, r.slack) for r in A.allocation_status(budgets, plan).collect()}
    assert status["neg"] == (False, None, None) and status["none"] == (False, None, None)
    assert status["ok"][0] and status["ok"][2] == pytest.approx(0.0, abs=1e-9)


def test_shares_and_marginal_roi(spark):
    coefs, _, plan = _plan(spark, [3, 1, 0], 10.0)
    shares = A.allocation_shares(plan).orderBy("channel").collect()
    assert [r.optimal_share for r in shares] == pytest.approx([80.0, 20.0, 0.0])
    assert [r.even_share for r in shares] == pytest.approx([100 / 3] * 3)
    mroi = A.marginal_roi(coefs, 100.0).orderBy("channel").collect()
    assert [r.marginal_roi for r in mroi] == pytest.approx([3 / 101, 1 / 101, 0.0])
    assert [r.marginal_roi_text for r in mroi] == ["0.030", "0.010", "0.000"]


def _bisection(betas, budget):
    betas = np.asarray(betas, float)
    if budget == 0 or betas.max() == 0:
        return np.full(len(betas), budget / len(betas)) if betas.max() == 0 else np.zeros(len(betas))
    lo, hi = 0.0, betas.max()
    for _ in range(200):
        lam = (lo + hi) / 2
        if np.maximum(0, betas / lam - 1).sum() > budget:
            lo = lam
        else:
            hi = lam
    return np.maximum(0, betas / hi - 1)


def test_matches_bisection_and_optimality_laws(spark):
    rng = np.random.default_rng(5)
    for _ in range(12):
        K = int(rng.integers(1, 9))
        betas = np.round(rng.exponential(50, size=K) * (rng.uniform(size=K) > 0.25), 3)
        budget = float(10 ** rng.uniform(-2, 6))
        _, _, plan = _plan(spark, betas.tolist(), budget)
        rows = plan.orderBy("channel").collect()
        got = np.array([r.spend for r in rows])
        assert (got >= 0).all()
        assert got.sum() == pytest.approx(budget, rel=1e-12, abs=1e-9)
        assert np.allclose(got, _bisection(betas, budget), rtol=1e-8, atol=1e-7 * max(1.0, budget))
        if betas.max() > 0:
            returns = [r.coefficient / (1 + r.spend) for r in rows]
            lam = max(returns)
            for r, m in zip(rows, returns):
                if r.spend > 0:
                    assert m == pytest.approx(lam, rel=1e-9)
                else:
                    assert m <= lam * (1 + 1e-9)


def test_portfolio_equals_one_segment_water_fill(spark):
    rng = np.random.default_rng(9)
    rows = [(f"b{i % 4}", f"c{i}", float(v)) for i, v in enumerate(np.round(rng.exponential(30, size=40), 2))]
    rows += [("b0", "dead1", 0.0), ("b1", "dead2", 0.0), ("b2", "tie1", 5.0), ("b3", "tie2", 5.0)]
    coefs = spark.createDataFrame(rows, "brand string, channel string, coefficient double")
    budgets = spark.createDataFrame([("b0", "baseline", 500.0), ("b1", "baseline", 250.0), ("b2", "cut_20", 9e9),
                                     ("b3", "baseline", None)], "brand string, scenario string, budget double")
    got = {(r.brand, r.channel): r.spend for r in A.portfolio_allocation(coefs, budgets).collect()}
    betas = np.array([v for _, _, v in rows])
    want = _bisection(betas, 750.0)
    for (b, c, _), w in zip(rows, want):
        assert got[(b, c)] == pytest.approx(w, rel=1e-8, abs=1e-7)
    assert sum(got.values()) == pytest.approx(750.0)


def test_break_even_and_limit(spark):
    coefs = spark.createDataFrame([("b", "c0", 5.0), ("b", "c1", 0.5)], "brand string, channel string, coefficient double")
    budgets = spark.createDataFrame([("b", "baseline", 10.0)], "brand string, scenario string, budget double")
    be = {r.channel: r.break_even_spend for r in A.break_even_spend(coefs).collect()}
    assert be == {"c0": 4.0, "c1": 0.0}
    lim = A.profitable_budget_limit(coefs, budgets).first()
    assert lim.budget_limit == 4.0 and lim.revenue_at_limit == pytest.approx(5 * math.log(5)) and lim.over_limit
