"""The planning queries over the sf0.01 tables, checked against the laws they promise.

The fit, the optimum and every report built from them are recomputed here
with pandas from the coefficients alone: projected revenues, equal marginal
returns across funded channels, the even split, ranks and residuals.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from spendplan import jobs

NULL = "\u0000null-brand"  # stand-in so pandas groups the null brand as one key


def _pd(df) -> pd.DataFrame:
    out = df.toPandas()
    if "brand" in out.columns:
        out["brand"] = out["brand"].fillna(NULL)
    return out


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    names = ["fit_response_model", "optimize_budget", "even_split", "marginal_roi", "rank_channels",
             "marginal_return_at_plan", "optimization_gain", "financial_summary", "planning_report",
             "fit_residuals", "channel_response_curves", "model_r2"]
    return {n: _pd(getattr(jobs, n)(spark, folder)) for n in names}


def _with_beta(t, name):
    coef = t["fit_response_model"][["brand", "channel", "coefficient"]]
    out = t[name].merge(coef, on=["brand", "channel"], how="left")
    assert out["coefficient"].notna().all()
    return out


def test_optimum_spends_budget_and_equalises_marginal_return(tables):
    plan = _with_beta(tables, "optimize_budget")
    report = tables["planning_report"].set_index(["brand", "scenario"])
    assert len(plan) > 0
    assert (plan["spend"] >= -1e-9).all()
    assert np.allclose(plan["incremental_revenue"], plan["coefficient"] * np.log1p(plan["spend"]), rtol=1e-9, atol=1e-6)
    for (brand, scenario), g in plan.groupby(["brand", "scenario"]):
        budget = report.loc[(brand, scenario), "budget"]
        assert g["spend"].sum() == pytest.approx(budget, rel=1e-9, abs=1e-6)
        funded = g["spend"] > 1e-9
        if (g["coefficient"] > 0).any() and funded.any():
            ret = g["coefficient"] / (1.0 + g["spend"])
            lam = ret[funded]
            assert lam.max() == pytest.approx(lam.min(), rel=1e-7)
            assert (ret[~funded] <= lam.max() * (1 + 1e-7)).all()


def test_optimum_beats_random_feasible_plans(tables):
    plan = _with_beta(tables, "optimize_budget")
    rng = np.random.default_rng(7)
    for _, g in plan.groupby(["brand", "scenario"]):
        beta, total = g["coefficient"].to_numpy(), g["spend"].sum()
        best = float(np.sum(beta * np.log1p(g["spend"].to_numpy())))
        for _ in range(50):
            w = rng.dirichlet(np.ones(len(beta)))
            assert float(np.sum(beta * np.log1p(w * total))) <= best + 1e-6 * max(1.0, abs(best))


def test_even_split_covers_the_same_plans(tables):
    even = _with_beta(tables, "even_split")
    plan = tables["optimize_budget"]
    k = tables["fit_response_model"].groupby("brand")["channel"].nunique()
    assert set(map(tuple, even[["brand", "scenario", "channel"]].to_numpy())) == set(
        map(tuple, plan[["brand", "scenario", "channel"]].to_numpy())
    )
    totals = plan.groupby(["brand", "scenario"])["spend"].sum()
    for (brand, scenario), g in even.groupby(["brand", "scenario"]):
        assert len(g) == k[brand]
        assert np.allclose(g["spend"], totals[(brand, scenario)] / k[brand], rtol=1e-9, atol=1e-6)
    assert np.allclose(even["incremental_revenue"], even["coefficient"] * np.log1p(even["spend"]), rtol=1e-9, atol=1e-6)


def test_gain_report_and_summary_agree(tables):
    opt = tables["optimize_budget"].groupby(["brand", "scenario"])["incremental_revenue"].sum()
    even = tables["even_split"].groupby(["brand", "scenario"])["incremental_revenue"].sum()
    gain = tables["optimization_gain"].set_index(["brand", "scenario"])
    report = tables["planning_report"].set_index(["brand", "scenario"])
    assert set(gain.index) == set(opt.index) == set(report.index)
    for key, row in gain.iterrows():
        assert row["optimal_revenue"] == pytest.approx(opt[key], rel=1e-9, abs=1e-6)
        assert row["even_revenue"] == pytest.approx(even[key], rel=1e-9, abs=1e-6)
        assert row["gain"] == pytest.approx(row["optimal_revenue"] - row["even_revenue"], rel=1e-9, abs=1e-6)
        assert row["gain"] >= -1e-6
        assert report.loc[key, "gain"] == pytest.approx(row["gain"], rel=1e-9, abs=1e-6)
    summary = tables["financial_summary"]
    assert len(summary) == 2 * len(gain)
    for _, row in summary.iterrows():
        g = gain.loc[(row["brand"], row["scenario"])]
        if row["strategy"] == "optimized":
            assert row["projected_revenue"] == pytest.approx(g["optimal_revenue"], rel=1e-9, abs=1e-6)
            assert row["value_add"] is None or math.isnan(row["value_add"])
        else:
            assert row["strategy"] == "even_split"
            assert row["projected_revenue"] == pytest.approx(g["even_revenue"], rel=1e-9, abs=1e-6)
            assert row["value_add"] == pytest.approx(g["gain"], rel=1e-9, abs=1e-6)
        if row["budget_invested"]:
            assert row["incremental_roi"] == pytest.approx(row["projected_revenue"] / row["budget_invested"], rel=1e-9)


def test_marginal_returns_and_ranks_follow_the_coefficients(tables):
    at_plan = _with_beta(tables, "marginal_return_at_plan")
    assert np.allclose(at_plan["marginal_return"], at_plan["coefficient"] / (1.0 + at_plan["spend"]), rtol=1e-9)
    mroi = _with_beta(tables, "marginal_roi")
    assert np.allclose(mroi["marginal_roi"], mroi["coefficient"] / 101.0, rtol=1e-9)
    ranks = tables["rank_channels"]
    for _, g in ranks.groupby("brand"):
        ordered = sorted(zip(-g["marginal_roi"], g["channel"]))
        want = {ch: i + 1 for i, (_, ch) in enumerate(ordered)}
        assert dict(zip(g["channel"], g["rank"])) == want


def test_response_curves_on_the_spend_ladder(tables):
    curves = _with_beta(tables, "channel_response_curves")
    assert sorted(curves["spend"].unique()) == [0, 1000, 10000, 50000, 100000, 250000, 500000, 1000000]
    assert np.allclose(curves["incremental_revenue"], curves["coefficient"] * np.log1p(curves["spend"]), rtol=1e-9)
    assert np.allclose(curves["marginal_return"], curves["coefficient"] / (1.0 + curves["spend"]), rtol=1e-9)


def test_residuals_of_a_free_intercept_sum_to_zero(tables):
    res = tables["fit_residuals"]
    assert np.allclose(res["residual"], res["revenue"] - res["fitted"], rtol=1e-9, atol=1e-6)
    fitted_brands = set(tables["fit_response_model"]["brand"])
    assert set(res["brand"]) == fitted_brands
    for _, g in res.groupby("brand"):
        scale = max(1.0, float(g["revenue"].abs().sum()))
        assert abs(g["residual"].sum()) <= 1e-6 * scale
    r2 = tables["model_r2"].set_index("brand")
    for brand, g in res.groupby("brand"):
        sst = float(((g["revenue"] - g["revenue"].mean()) ** 2).sum())
        if sst > 0:
            assert r2.loc[brand, "r2"] == pytest.approx(1.0 - float((g["residual"] ** 2).sum()) / sst, rel=1e-6, abs=1e-9)
