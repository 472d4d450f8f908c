"""The whole planning job on made-up records: tables, reruns and the model matrix."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest


from spendplan.operators import allocation as A
from spendplan.operators.grid import spend_pivot
from spendplan.operators.history import channel_period_totals
from spendplan.plans.budget import BudgetPlan, run_planning_job


def test_job_writes_its_tables_and_a_rerun_changes_nothing(spark, scratch, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    records = spark.read.parquet(os.path.join(folder, "campaign_records.parquet"))
    budgets = spark.read.parquet(os.path.join(folder, "budget_scenarios.parquet"))
    out = tempfile.mkdtemp(prefix="job-", dir=scratch)
    paths = run_planning_job(records, budgets, out)
    first = {n: sorted(spark.read.parquet(p).collect(), key=str) for n, p in paths.items()}
    run_planning_job(records, budgets, out)
    second = {n: sorted(spark.read.parquet(p).collect(), key=str) for n, p in paths.items()}
    assert first.keys() == second.keys() and all(len(first[n]) == len(second[n]) for n in first)
    assert first["recommendations"] == second["recommendations"]
    recs = {(r.brand, r.scenario, r.channel): r for r in BudgetPlan(records, budgets).recommendation_table().collect()}
    written = {(r.brand, r.scenario, r.channel): r for r in first["recommendations"]}
    assert recs.keys() == written.keys()
    for key, r in recs.items():
        assert written[key].recommended_budget == pytest.approx(r.recommended_budget, abs=0.011)
        assert written[key].marginal_roi == pytest.approx(r.marginal_roi, rel=1e-9)
    status = {(r.brand, r.scenario): r.success for r in first["allocation_status"]}
    assert len(status) == budgets.count()
    assert any(not ok for ok in status.values())


def test_proposed_plans_are_scored_against_the_optimum(spark):
    coefs = spark.createDataFrame([("b", "x", 3.0), ("b", "y", 1.0)], "brand string, channel string, coefficient double")
    fitted = spark.createDataFrame([("b",)], "brand string")
    lines = spark.createDataFrame(
        [(1, "b", "x", 5.0), (1, "b", "x", 3.0), (1, "b", "y", 2.0),   # x twice adds up: x=8, y=2 is the optimum
         (2, "b", "Podcast", 10.0),                                       # a channel the model lacks earns 0
         (3, "b", "x", None), (4, "b", "x", -1.0), (5, "zz", "x", 1.0)],
        "plan_id long, brand string, channel string, spend double")
    got = {r.plan_id: r for r in A.score_spend_plans(lines, coefs, fitted).collect()}
    assert got[1].total_spend == 10.0 and got[1].gap == pytest.approx(0.0, abs=1e-9)
    assert got[2].projected_revenue == 0.0 and got[2].optimal_revenue == pytest.approx(7.690286, abs=1e-6)
    assert got[3].total_spend is None and got[3].projected_revenue is None
    assert got[4].projected_revenue is None and got[5].gap is None

