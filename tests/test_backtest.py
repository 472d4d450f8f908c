"""Replayed quarters against histories built from the records of the time."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from spendplan.operators.backtest import backtest_budget_plan, known_cells, version_cells, weekly_sums
from spendplan.plans.budget import history_from, known_history
from spendplan.sources import tables


def test_quarters_know_what_had_landed(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    records, campaigns = tables.campaign_records(spark, folder), tables.campaigns(spark, folder)
    cells = version_cells(known_history(records, campaigns)).persist()
    known = known_cells(cells).persist()
    for day in (dt.date(2024, 4, 1), dt.date(2025, 10, 1)):
        then = history_from(records.where(F.col("Loaded_At") < F.lit(day).cast("timestamp_ntz")), campaigns).withColumn("period", F.to_date(F.date_trunc("week", "period")))
        want = {(r.brand, r.period, r.channel): r.total_spend for r in weekly_sums(then.withColumnsRenamed({"cost": "total_spend", "revenue": "total_revenue"}), "brand").collect()}
        got = {(r.brand, r.period, r.channel): r.total_spend for r in known.where(F.col("quarter") == F.lit(day)).collect()}
        assert got == pytest.approx(want) and len(got) > 50
    rows = backtest_budget_plan(cells).collect()
    assert len({(r.brand, r.quarter) for r in rows}) == len(rows) > 3
    assert all(r.best_revenue >= max(r.actual_revenue, r.planned_revenue, r.even_revenue) and r.budget >= 0 for r in rows)
