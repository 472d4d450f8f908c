"""Curated history, versions, carry-over and monthly contributions against hand-worked and plain computations (rows are made up)."""

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendplan.operators import curation
from spendplan.operators.carryover import fit_carryover_model
from spendplan.operators.cleaning import clean_records
from spendplan.operators.decomposition import revenue_decomposition
from spendplan.operators.history import channel_period_totals
from spendplan.operators.model import fit_response_model
from spendplan.plans.budget import  run_objective_job

CAMPAIGNS = "campaign_id long, brand string, region string, objective string, primary_channel string"


def folder_in(scratch):
    return tempfile.mkdtemp(prefix="curated-", dir=scratch)


def test_names_are_folded_once_per_spelling_however_many_campaigns_have_them(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)
    fold = curation.folded.func

    def counted(texts: pd.Series) -> pd.Series:
        seen.add(len(texts))
        return fold(texts)

    watched = F.pandas_udf(counted, "string")
    monkeypatch.setattr(curation, "folded", watched if curation.folded.deterministic else watched.asNondeterministic())
    campaigns = spark.createDataFrame([(i, "Acme", "West", None, ("Email", "Video")[i % 2]) for i in range(300)], CAMPAIGNS)
    spellings = spark.createDataFrame([("e-mail",), ("VIDEO",), ("video",)] * 50, "channel string")
    names = curation.channel_names(spellings, curation.campaign_attributes(campaigns))
    assert {tuple(r) for r in names.collect()} == {("e-mail", "Email"), ("VIDEO", "Video"), ("video", "Video")}
    assert 0 < seen.value <= 2 + 3


def test_carryover_rate_is_found_and_fits_best(spark):
    rng = np.random.default_rng(5)
    first, n, rate = dt.datetime(2024, 1, 1), 80, 0.6
    days = np.sort(rng.choice(120, n, replace=False))
    spend = rng.uniform(0, 500, (n, 2)) * (rng.random((n, 2)) < 0.5)
    effective = np.array([sum(rate ** (d - e) * s for e, s in zip(days, spend) if e <= d) for d in days])
    revenue = 40 + np.log1p(effective) @ [30.0, 12.0]
    rows = [("A", first + dt.timedelta(days=int(d), hours=j), "xy"[j], float(spend[i, j]), float(revenue[i]) / 2)
            for i, d in enumerate(days) for j in range(2)]
    rows += [(None, first, "x", -5.0, 1.0)]  # no rate can be used
    clean = spark.createDataFrame(rows, "brand string, period timestamp_ntz, channel string, cost double, revenue double")
    got = {r.channel: r for r in fit_carryover_model(clean).collect()}
    assert set(got) == {"x", "y"} and {r.brand for r in got.values()} == {"A"}
    assert got["x"].carryover == 0.6 and got["x"].r2 == pytest.approx(1, abs=1e-4)
    assert (got["x"].coefficient, got["y"].coefficient, got["x"].intercept) == pytest.approx((30, 12, 40), rel=0.01)


def test_monthly_contributions_add_up(spark, data_dir):
    records = spark.read.parquet(os.path.join(data_dir, "sf0.001", "campaign_records.parquet"))
    cells = channel_period_totals(clean_records(records)).persist()
    fit = fit_response_model(cells)
    rows = revenue_decomposition(fit).toPandas().fillna({"brand": "-", "channel": "-"})
    actual = cells.toPandas().fillna({"brand": "-"})
    actual["month"] = actual["period"].dt.to_period("M").dt.to_timestamp().dt.date
    actual = actual.groupby(["brand", "month"])["total_revenue"].sum()
    fitted = rows.groupby(["brand", "month"])["revenue"].sum()
    assert len(fitted) and np.allclose(fitted, actual.loc[fitted.index], rtol=1e-9, atol=1e-4)
    rest = rows[rows["component"] == "unexplained"].groupby("brand")["revenue"].sum()
    assert (rest.abs() <= 1e-8 * actual.groupby("brand").sum().loc[rest.index].abs() + 1e-4).all()
    channels = rows[rows["component"] == "channel"]
    assert not channels.duplicated(["brand", "month", "channel"]).any() and (channels["revenue"] >= -1e-6).any()


def test_objectives_are_planned_with_one_budget_each(spark, scratch, data_dir):
    records, campaigns = (spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{t}.parquet")) for t in ("campaign_records", "campaigns"))
    paths = run_objective_job(records, campaigns, folder_in(scratch))
    status = {r.objective: r.fit_ok for r in spark.read.parquet(paths["fit_status"]).collect()}
    spent = {r.objective: r[1] for r in spark.read.parquet(paths["recommendations"]).groupBy("objective").agg({"recommended_budget": "sum"}).collect()}
    assert None in status and set(spent) == {o for o, ok in status.items() if ok}
    assert all(s == pytest.approx(1_000_000, abs=0.5) for s in spent.values())
    spelled = spark.read.parquet(paths["channel_names"])
    assert spelled.where("standard is null").count() and spelled.where("standard <> channel").count()
