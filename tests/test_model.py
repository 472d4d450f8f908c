"""The non-negative ridge fit against hand-worked cases and brute force."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendplan.operators.model import fit_response_model
from spendplan.operators.nnls import nonnegative_quadratic_solve
from spendplan.plans.budget import BudgetPlan


def cells_from_features(spark, xs, y, brand="b"):
    """Cells whose log spend is ``xs[k][p]`` and whose period revenue is ``y[p]``."""
    rows = []
    for p, yp in enumerate(y):
        present = [k for k in range(len(xs)) if xs[k][p] is not None]
        for j, k in enumerate(present):
            rows.append((brand, p, f"c{k + 1}", math.expm1(xs[k][p]), float(yp) if j == 0 else 0.0, 1))
    df = spark.createDataFrame(rows, "brand string, p int, channel string, total_spend double, total_revenue double, n_rows long")
    return df.withColumn("period", F.make_timestamp_ntz(F.lit(2021), F.lit(1), F.col("p") + 1, F.lit(0), F.lit(0), F.lit(0))).drop("p")


def brute_force(X, y, alpha):
    """Exact minimiser by trying every set of free coefficients."""
    n, K = X.shape
    Xc, yc = X - X.mean(0), y - y.mean()
    G, c = Xc.T @ Xc + alpha * np.eye(K), Xc.T @ yc
    best, best_val = None, np.inf
    for r in range(K + 1):
        for free in itertools.combinations(range(K), r):
            b = np.zeros(K)
            if free:
                idx = list(free)
                b[idx] = np.linalg.solve(G[np.ix_(idx, idx)], c[idx])
                if (b[idx] < 0).any():
                    continue
            val = b @ G @ b - 2 * c @ b
            if val < best_val:
                best, best_val = b, val
    return best, y.mean() - X.mean(0) @ best


CASES = [
    # x1, x2, y, beta, intercept, r2 (hand-worked)
    ([0, 1, 2], [2, 1, 0], [0, 10, 20], [20 / 2.1, 0.0], 0.476190, 0.997732),
    ([0, 1, 2], [0, 1, 2], [0, 10, 20], [20 / 4.1, 20 / 4.1], 0.243902, 0.999405),
]


@pytest.mark.parametrize("x1,x2,y,beta,b0,r2", CASES)
def test_hand_worked_fits(spark, x1, x2, y, beta, b0, r2):
    fit = fit_response_model(cells_from_features(spark, [x1, x2], y), ("brand",))
    coefs = {r.channel: r.coefficient for r in fit.coefficients.collect()}
    assert coefs["c1"] == pytest.approx(beta[0], abs=1e-6)
    assert coefs["c2"] == pytest.approx(beta[1], abs=1e-6)
    st = fit.status.first()
    assert st.intercept == pytest.approx(b0, abs=1e-6)
    assert st.r2 == pytest.approx(r2, abs=1e-6)


def test_only_a_negative_effect(spark):
    fit = fit_response_model(cells_from_features(spark, [[0, 1, 2]], [20, 10, 0]), ("brand",))
    assert fit.coefficients.first().coefficient == 0.0
    st = fit.status.first()
    assert st.intercept == pytest.approx(10.0)
    assert st.r2 == pytest.approx(0.0, abs=1e-12)


def test_single_period_and_constant_revenue(spark):
    one = fit_response_model(cells_from_features(spark, [[1.0]], [5.0]), ("brand",)).status.first()
    assert (one.fit_ok, one.r2, one.status, one.intercept) == (True, None, "single_period", 5.0)
    flat = fit_response_model(cells_from_features(spark, [[1.0, 2.0, 0.5]], [7.0, 7.0, 7.0]), ("brand",)).status.first()
    assert flat.r2 == 1.0


def test_invalid_log_fails_only_its_segment(spark):
    good = cells_from_features(spark, [[0, 1, 2]], [0, 10, 20], brand="good")
    bad = cells_from_features(spark, [[0, 1, 2]], [0, 10, 20], brand="bad").withColumn(
        "total_spend", F.when(F.col("total_spend") > 3, F.lit(-1.0)).otherwise(F.col("total_spend"))
    )
    fit = fit_response_model(good.unionByName(bad), ("brand",))
    status = {r.brand: (r.fit_ok, r.status, r.n_invalid_cells) for r in fit.status.collect()}
    assert status == {"good": (True, "ok", 0), "bad": (False, "invalid_log", 1)}
    assert {r.brand for r in fit.coefficients.collect()} == {"good"}


def test_matches_brute_force_on_random_problems(spark):
    rng = np.random.default_rng(3)
    for case in range(6):
        P, K = int(rng.integers(3, 12)), int(rng.integers(1, 5))
        X = rng.uniform(0, 8, size=(P, K)) * (rng.uniform(size=(P, K)) > 0.3)
        y = X @ rng.normal(size=K) * 50 + rng.normal(size=P) * 20
        cells = cells_from_features(spark, [[float(v) for v in X[:, k]] for k in range(K)], y.tolist())
        fit = fit_response_model(cells, ("brand",))
        got = np.array([r.coefficient for r in fit.coefficients.orderBy("channel").collect()])
        b, b0 = brute_force(X, y, 0.1)
        assert np.allclose(got, b, rtol=1e-7, atol=1e-7), (case, got, b)
        assert fit.status.first().intercept == pytest.approx(b0, rel=1e-7, abs=1e-6)


def test_solver_meets_kkt_conditions():
    rng = np.random.default_rng(11)
    for _ in range(200):
        K = int(rng.integers(1, 12))
        A = rng.normal(size=(K + 3, K))
        G = A.T @ A + 0.1 * np.eye(K)
        c = rng.normal(size=K) * 10
        b = nonnegative_quadratic_solve(G, c)
        grad = c - G @ b
        assert (b >= 0).all()
        assert np.all(np.abs(grad[b > 0]) < 1e-8 * max(1, np.abs(c).max()))
        assert np.all(grad[b == 0] < 1e-8 * max(1, np.abs(c).max()))


def test_row_order_and_partitioning_do_not_matter(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "campaign_records.parquet"))
    budgets = spark.read.parquet(os.path.join(data_dir, "sf0.001", "budget_scenarios.parquet"))
    a = BudgetPlan(raw, budgets).coefficients.toPandas().sort_values(["brand", "channel"], na_position="first")
    shuffled = raw.repartition(7, "Record_ID").orderBy(F.rand(5))
    b = BudgetPlan(shuffled, budgets).coefficients.toPandas().sort_values(["brand", "channel"], na_position="first")
    assert np.allclose(a["coefficient"].to_numpy(), b["coefficient"].to_numpy(), rtol=1e-9, atol=1e-6)


def test_segmented_run_equals_separate_runs(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "campaign_records.parquet"))
    budgets = spark.read.parquet(os.path.join(data_dir, "sf0.001", "budget_scenarios.parquet"))
    together = BudgetPlan(raw, budgets).coefficients
    brand = together.filter(F.col("brand").isNotNull()).first().brand
    alone = BudgetPlan(raw.filter(F.col("Brand") == brand), budgets).coefficients
    a = {r.channel: r.coefficient for r in together.filter(F.col("brand") == brand).collect()}
    b = {r.channel: r.coefficient for r in alone.collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k], rel=1e-9, abs=1e-9) for k in a)
