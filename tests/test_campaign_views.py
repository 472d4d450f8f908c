"""The whole computation on campaign views of the orders and events tables.

Expected values were worked out independently (SQL aggregates, active-set
enumeration for the fit, bisection for the allocation).
"""

from __future__ import annotations

import os

import pytest

from spendplan.plans.budget import BudgetPlan

ORDER_VIEW = """SELECT o_orderstatus AS segment,
  CASE WHEN o_orderkey % 97 = 0 THEN 'not a date' ELSE CAST(CAST(o_orderdate AS DATE) AS STRING) END AS Date,
  CASE WHEN o_orderkey % 89 <> 0 THEN o_orderpriority END AS Channel_Used,
  CASE WHEN o_orderkey % 83 <> 0 THEN '$' || format_number(o_totalprice, 2) END AS Acquisition_Cost,
  CASE WHEN o_orderkey % 79 <> 0 THEN CAST(o_custkey % 13 - 3 AS DOUBLE) / 2 END AS ROI,
  o_orderkey AS Record_ID, 0L AS Campaign_ID, 'all' AS Brand FROM orders"""

EVENT_VIEW = """SELECT CAST(user_id % 4 AS STRING) AS segment, CAST(CAST(ts AS DATE) AS STRING) AS Date,
  event_type AS Channel_Used, value AS Acquisition_Cost,
  CASE WHEN event_type = 'error' THEN CAST(-2 AS DOUBLE) ELSE CAST(event_id % 9 AS DOUBLE) / 2 END AS ROI,
  event_id AS Record_ID, 0L AS Campaign_ID, 'all' AS Brand FROM events"""

EXPECTED = [
    # view, sf, clean rows, cells, periods, r2, optimal revenue, even-split revenue
    ("order", "sf0.001", 1432, 1342, 1059, 0.201036, 3457708.41, 3457327.70),
    ("order", "sf0.01", 14317, 8407, 2398, 0.337171, 5976854.39, 5975614.37),
    ("event", "sf0.001", 1000, 150, 30, 0.815896, 41493.51, 41119.67),
    ("event", "sf0.01", 10000, 150, 30, 0.898307, 403015.47, 395009.44),
]

EVENT_SF001_COEFS = {"click": 8571.8322, "error": 0.0, "purchase": 5223.6780, "signup": 8836.9987, "view": 9729.1926}


def _plan(spark, data_dir, view, sf):
    folder = os.path.join(data_dir, sf)
    spark.read.parquet(os.path.join(folder, "orders.parquet")).createOrReplaceTempView("orders")
    spark.read.parquet(os.path.join(folder, "events.parquet")).createOrReplaceTempView("events")
    records = spark.sql(ORDER_VIEW if view == "order" else EVENT_VIEW)
    budgets = spark.createDataFrame([("one", 1e6)], "scenario string, budget double")
    return BudgetPlan(records, budgets, by=())


@pytest.mark.parametrize("view,sf,clean,cells,periods,r2,optimal,even", EXPECTED)
def test_campaign_view(spark, data_dir, view, sf, clean, cells, periods, r2, optimal, even):
    plan = _plan(spark, data_dir, view, sf)
    assert plan.clean.count() == clean
    assert plan.cells.count() == cells
    status = plan.fit_status.first()
    assert status.n_periods == periods
    assert status.r2 == pytest.approx(r2, abs=5e-7)
    gain = plan.gain.first()
    assert gain.optimal_revenue == pytest.approx(optimal, abs=0.006)
    assert gain.even_revenue == pytest.approx(even, abs=0.006)


def test_event_view_coefficients_and_unfunded_channel(spark, data_dir):
    plan = _plan(spark, data_dir, "event", "sf0.01")
    got = {r.channel: (r.coefficient, r.spend) for r in plan.plan.collect()}
    for channel, beta in EVENT_SF001_COEFS.items():
        assert got[channel][0] == pytest.approx(beta, abs=6e-5)
    assert got["error"] == (0.0, 0.0)
    assert sum(s for _, s in got.values()) == pytest.approx(1e6)
