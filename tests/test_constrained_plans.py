"""Plans over coming weeks and within nested limits against optimality conditions and slow solvers (numbers are made up)."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest

from spendplan.operators.allocation import optimal_plan
from spendplan.operators.budget_calendar import calendar_plan, calendar_status, plan_budget_calendar
from spendplan.operators.nested_limits import bounded_fill, limits_status, plan_within_limits, share_limits
from spendplan.plans.curated import BudgetCutPlan, CalendarPlan, WeeklyHistory, write_with_status
from spendplan.sources import tables


def weekly_value(beta, carried, rate, spend):
    total, left = 0.0, carried
    for week in spend:
        left = rate * left + week
        total += float(beta @ np.log1p(left))
    return total


@pytest.mark.parametrize("seed", range(12))
def test_calendar_earns_the_same_from_the_last_dollar_everywhere(seed):
    draw = np.random.default_rng(seed)
    count, weeks, rate, budget = draw.integers(1, 6), draw.integers(1, 14), draw.integers(0, 10) / 10, float(10 ** draw.uniform(0, 6))
    beta, carried = draw.uniform(1, 1000, count) * (draw.random(count) < 0.8), draw.uniform(0, 3000, count) * (draw.random(count) < 0.6)
    effective, spend = calendar_plan(beta, carried, rate, budget, weeks)
    assert spend.sum() == pytest.approx(budget, rel=1e-7) and (spend >= 0).all()
    if not beta.any():
        assert np.ptp(spend) == 0
        return
    returns, later = np.zeros_like(spend), np.zeros(count)
    for week in reversed(range(weeks)):
        later = returns[week] = beta / (1 + effective[week]) + rate * later
    assert (returns[spend > 1e-7 * budget] >= returns.max() * (1 - 1e-6)).all() and not spend[:, beta == 0].any()
    for _ in range(200):  # no nearby plan of the same cost is better
        other = np.maximum(spend + draw.normal(size=spend.shape) * budget / 50, 0)
        assert weekly_value(beta, carried, rate, other * budget / other.sum()) <= weekly_value(beta, carried, rate, spend) + 1e-9


def test_calendar_starts_after_the_last_week_with_what_is_left(spark):
    first = dt.date(2025, 1, 6)
    cells = spark.createDataFrame(
        [("a", first, "x", 100.0), ("a", first + dt.timedelta(14), "y", 40.0), (None, first, "x", 5.0), ("c", first, "x", 5.0)],
        "brand string, period date, channel string, total_spend double")
    model = spark.createDataFrame(
        [("a", "x", 0.5, 300.0), ("a", "y", 0.5, 0.0), (None, "x", 0.0, 0.0), ("d", "x", 0.0, 1.0)], "brand string, channel string, carryover double, coefficient double")
    budgets = spark.createDataFrame([("a", 1000.0), (None, 26.0), ("c", 7.0), ("d", -1.0), ("e", None)], "brand string, budget double")
    rows = plan_budget_calendar(cells, model, budgets).collect()
    plan = {(r.brand, r.week, r.channel): r for r in rows}
    assert len(rows) == len(plan) == 13 * 3 and min(r.week for r in rows if r.brand == "a") == first + dt.timedelta(21)
    y = [plan["a", first + dt.timedelta(21 + 7 * n), "y"] for n in range(13)]
    assert [r.effective_spend for r in y] == pytest.approx([40 * 0.5 ** (n + 1) for n in range(13)]) and not any(r.spend for r in y)
    x = plan["a", first + dt.timedelta(21), "x"]
    assert x.effective_spend == pytest.approx(x.spend + 12.5) and x.revenue == pytest.approx(300 * np.log1p(x.effective_spend))
    assert all(r.spend == 2.0 and r.revenue == 0 for r in rows if r.brand is None)
    status = {r.brand: r.status for r in calendar_status(cells, model, budgets).collect()}
    assert status == {"a": "planned", None: "planned", "c": "no_model", "d": "no_history", "e": "no_history"}


def slow_limits(regions, total):
    """Spend per region by bisection on the price of money, inside each region and above them."""

    def at(price, beta, low, high):
        return np.where(beta > 0, np.clip(beta / price - 1, low, high), low)

    def price_for(spend, budget):
        low, high = 1e-12, 1e9
        if spend(low) <= budget:
            return low
        for _ in range(200):
            middle = (low * high) ** 0.5
            low, high = (middle, high) if spend(middle) > budget else (low, middle)
        return high

    own = [price_for(lambda p, r=r: at(p, *r[:3]).sum(), r[3]) for r in regions]
    price = price_for(lambda p: sum(at(max(p, o), *r[:3]).sum() for o, r in zip(own, regions)), total)
    return [at(max(price, o), *r[:3]) for o, r in zip(own, regions)]


def test_nested_limits_match_a_slow_solver(spark):
    draw = np.random.default_rng(8)
    rows, totals, want = [], [], {}
    for brand in [*map(str, range(25)), None]:
        regions = []
        for region in range(draw.integers(1, 5)):
            n, budget = draw.integers(1, 6), float(draw.uniform(10, 5000))
            share = draw.dirichlet(np.ones(n))
            regions.append((draw.uniform(0, 900, n) * (draw.random(n) < 0.8), share * budget / 2, share * budget * 2, budget))
        total = float(sum(r[3] for r in regions) * draw.uniform(0.51, 1.2))
        totals.append((brand, total))
        for number, (region, spend) in enumerate(zip(regions, slow_limits(regions, total))):
            name = None if number == 0 else f"r{number}"
            for i, values in enumerate(zip(*region[:3], spend)):
                rows.append((brand, name, f"c{i}", *map(float, values[:3]), region[3]))
                want[brand, name, f"c{i}"] = (values[3], total)
    schema = "brand string, region string, channel string, coefficient double, minimum double, maximum double, budget double"
    got = plan_within_limits(spark.createDataFrame(rows, schema), spark.createDataFrame(totals, "brand string, budget double")).collect()
    assert len(got) == len(want)
    for r in got:
        spend, total = want[r.brand, r.region, r.channel]
        assert r.spend == pytest.approx(spend, abs=1e-6 * total) and r.minimum <= r.spend <= r.maximum


def test_without_limits_the_split_is_the_usual_optimum(spark):
    draw = np.random.default_rng(3)
    coefficients = spark.createDataFrame([(f"b{i % 7}", f"c{i}", float(draw.uniform(0, 500))) for i in range(60)], "brand string, channel string, coefficient double")
    budgets = spark.createDataFrame([(f"b{i}", "s", float(10**i)) for i in range(7)], "brand string, scenario string, budget double")
    free = coefficients.join(budgets, "brand").selectExpr("*", "0D minimum", "1e12D maximum")
    want = {(r.brand, r.channel): r.spend for r in optimal_plan(coefficients, budgets).collect()}
    got = {(r.brand, r.channel): r.spend for r in bounded_fill(free, ["brand"]).collect()}
    assert got == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_limits_from_history_and_their_status(spark):
    cells = spark.createDataFrame([("a", None, "x", 30.0), ("a", None, "y", 10.0), ("a", None, "z", -5.0), ("b", "r", "x", -1.0)],
                                  "brand string, region string, channel string, total_spend double")
    coefficients = cells.selectExpr("brand", "region", "channel", "1D coefficient")
    budgets = spark.createDataFrame([("a", None, 80.0), ("b", "r", 80.0)], "brand string, region string, budget double")
    limits = share_limits(cells, coefficients, budgets, ("brand", "region"))
    assert {(r.channel, r.minimum, r.maximum) for r in limits.collect()} == {("x", 30.0, 120.0), ("y", 10.0, 40.0), ("z", 0.0, 0.0)}
    totals = spark.createDataFrame([("a", 39.0), ("b", 5.0), ("c", None)], "brand string, budget double")
    assert {r.brand: r.status for r in limits_status(limits, totals).collect()} == {"a": "below_minimum", "b": "no_channels", "c": "no_budget"}
    assert plan_within_limits(limits, totals).count() == 0


def test_plans_are_written_with_their_status(spark, data_dir):
    folder, out = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    history, budgets = WeeklyHistory(tables.campaign_records(spark, folder), tables.campaigns(spark, folder)), tables.budget_scenarios(spark, folder)
    for name, source in (("calendar", CalendarPlan(history, budgets)), ("cut", BudgetCutPlan(history, budgets, tables.region_budgets(spark, folder)))):
        paths = write_with_status(source, os.path.join(out, name))
        planned = {r.brand for r in spark.read.parquet(paths["plan"]).select("brand").distinct().collect()}
        status = spark.read.parquet(paths["status"]).collect()
        assert planned and planned == {r.brand for r in status if r.status == "planned"} and len(status) > len(planned)
