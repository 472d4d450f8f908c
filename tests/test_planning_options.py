"""Bare exports, regional budgets, channel reports and edge cases of gains, on hand-worked rows (all made up)."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from spendplan import jobs
from spendplan.functions.parsing import parse_period, standard_date_text
from spendplan.operators import allocation as A
from spendplan.operators.campaigns import brand_channel_saturation, campaign_channel_mix
from spendplan.operators.grid import channel_columns, spend_pivot


def test_dates_in_several_layouts_are_one_period(spark):
    texts = ["2024-03-05", "05/03/2024", "20240305", "2024-03-05 14:07:31", "31/02/2024", "5/3/2024", " 20240305", "20240305\n", "TBD", None]
    layouts = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy", "yyyyMMdd")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.p for r in df.select("i", parse_period(standard_date_text("t", layouts)).alias("p")).orderBy("i").collect()]
    day = dt.datetime(2024, 3, 5)
    assert got == [day, day, day, dt.datetime(2024, 3, 5, 14, 7, 31)] + [None] * 6


def test_pivot_can_be_written_and_keeps_every_channel(spark, scratch):
    day = dt.datetime(2024, 1, 1)
    rows = [("A", day, "Email", 5.0), ("A", day, "email", 7.0), ("B", day, "EMAIL", 1.0), ("B", day, "brand", 2.0)]
    wide = spend_pivot(spark.createDataFrame(rows, "brand string, period timestamp_ntz, channel string, spend double"))
    path = os.path.join(tempfile.mkdtemp(prefix="pivot-", dir=scratch), "wide")
    wide.write.parquet(path)
    columns = {f.metadata["channel"]: f.name for f in wide.schema.fields[2:]}
    assert columns == channel_columns(["Email", "email", "EMAIL", "brand"], ["brand", "period"])
    read = {r.brand: r.asDict() for r in spark.read.parquet(path).collect()}
    assert [read["A"][columns[c]] for c in ("Email", "email", "EMAIL", "brand")] == [5.0, 7.0, 0.0, 0.0]
    assert [read["B"][columns[c]] for c in ("Email", "email", "EMAIL", "brand")] == [0.0, 0.0, 1.0, 2.0]


def test_channel_mix_and_saturation_by_hand(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [(1, "A", day, "Email", 30.0), (1, "A", day, "Email", 30.0), (1, "A", day + dt.timedelta(hours=5), "Video", 40.0),
            (2, "A", day + dt.timedelta(days=1), "Video", -5.0), (3, None, day, "Video", 8.0)]
    clean = spark.createDataFrame(rows, "campaign_id long, brand string, period timestamp_ntz, channel string, cost double")
    campaigns = spark.createDataFrame([(1, "Video"), (2, "Email")], "campaign_id long, primary_channel string")
    mix = {(r.campaign_id, r.channel): tuple(r)[2:] for r in campaign_channel_mix(clean, campaigns).collect()}
    assert mix == {(1, "Email"): (60.0, 0.6, "Video", 0.4, True), (1, "Video"): (40.0, 0.4, "Video", 0.4, True),
                   (2, "Video"): (-5.0, None, "Email", None, False)}
    limits = spark.createDataFrame([("A", "Email", 20.0), ("A", "Video", 20.0), (None, "Video", 9.0)], "brand string, channel string, break_even_spend double")
    got = {(r.brand, r.channel): (r.avg_daily_spend, r.saturated) for r in brand_channel_saturation(clean, limits).collect()}
    assert got == {("A", "Email"): (30.0, True), ("A", "Video"): (17.5, False), (None, "Video"): (8.0, False)}


def test_mix_gain_with_a_costless_brand_and_a_negative_share(spark):
    gain = spark.createDataFrame([(b, "base", 100.0, 50.0) for b in "ABC"], "brand string, scenario string, budget double, optimal_revenue double")
    coefficients = spark.createDataFrame([(b, c, 2.0) for b in "ABC" for c in "xy"], "brand string, channel string, coefficient double")
    history = spark.createDataFrame([("A", "x", 5.0), ("A", "y", -5.0), ("B", "x", 9.0), ("B", "y", -1.0), ("C", "x", 1.0), ("C", "y", 1.0)],
                                    "brand string, channel string, spend double")
    got = {r.brand: r for r in A.historical_mix_gain(gain, coefficients, history).collect()}
    assert got["A"].mix_revenue is None and got["B"].gain_vs_mix is None
    assert got["C"].mix_revenue == pytest.approx(4 * 3.9318256)


def test_regional_and_bare_plans_spend_their_budgets(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    spent = jobs.plan_budget_by_region(spark, folder).groupBy("region_budget_id").agg(F.sum("recommended_budget").alias("spent"))
    budgets = {r.region_budget_id: r.budget for r in spark.read.parquet(f"{folder}/region_budgets.parquet").collect()}
    rows = spent.collect()
    assert rows and all(r.spent == pytest.approx(budgets[r.region_budget_id], abs=0.2) for r in rows)
    bare = jobs.plan_budget_four_columns(spark, folder).collect()
    assert sum(r.recommended_budget for r in bare) == pytest.approx(1_000_000, abs=0.5)


def test_the_pivot_shuffles_one_wide_row_per_period(spark):
    rows = [("A", None, "Email", 5.0), ("A", None, "Video", -2.0), (None, None, "Email", 0.0)]
    wide = spend_pivot(spark.createDataFrame(rows, "brand string, period timestamp_ntz, channel string, spend double"))
    assert {tuple(r) for r in wide.collect()} == {("A", None, 5.0, -2.0), (None, None, 0.0, 0.0)}
    assert wide._jdf.queryExecution().sparkPlan().toString().count("HashAggregate") == 2  # one before the shuffle, one after
