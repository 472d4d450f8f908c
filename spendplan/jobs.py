"""Ready-to-run queries over a folder of planning tables.

Each function takes a SparkSession and the folder holding the tables
(``campaign_records.parquet``, ``budget_scenarios.parquet``,
``campaigns.parquet``, ``spend_plans.parquet``) and returns a DataFrame.
Segments are brands: a null Brand is the unattributed segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendplan.config import DEFAULT_BUDGET, REQUIRED_COLUMNS
from spendplan.operators import allocation as A
from spendplan.operators import history as H
from spendplan.operators import versions as V
from spendplan.operators.cleaning import (
    clean_records,
    parse_acquisition_cost as parse_cost_column,
    quarantine_summary,
    record_status,
    validate_records,
)
from spendplan.operators.grid import log_features as log_features_of
from spendplan.operators.grid import model_grid, spend_pivot as spend_pivot_of
from spendplan.operators.lineage import materialize
from spendplan.plans.budget import BudgetPlan, equal_budgets, history_from, weekly_periods
from spendplan.sources import tables
from spendplan.sources.columns import required_column_report

BY_BRAND = ("brand",)


def _plan(spark: SparkSession, folder: str, **kw) -> BudgetPlan:
    return BudgetPlan(tables.campaign_records(spark, folder), tables.budget_scenarios(spark, folder), **kw)


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return H.channel_period_totals(clean_records(tables.campaign_records(spark, folder)), BY_BRAND)


def _shared_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The cells computed once, for queries that run several Spark jobs over them.

    Such a query reads the cells along differently pruned branches, whose
    exchanges Spark cannot reuse; materializing the small cells table keeps
    the raw records from being scanned and parsed once per branch.
    """
    return materialize(_cells(spark, folder))


# --- cleaning ---------------------------------------------------------------


def clean_campaign_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed usable rows of the raw records."""
    return clean_records(tables.campaign_records(spark, folder))


def parse_acquisition_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw cost text with its number and state."""
    return parse_cost_column(tables.campaign_records(spark, folder))


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Presence of the four required columns in the raw table."""
    return required_column_report(tables.campaign_records(spark, folder))


def validate_campaign_records(spark: SparkSession, folder: str) -> DataFrame:
    """One status per raw record: ok or its first defect."""
    return record_status(tables.campaign_records(spark, folder))


def record_quarantine_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per export file and defect."""
    return quarantine_summary(record_status(tables.campaign_records(spark, folder)))


# --- history ------------------------------------------------------------------


def channel_period_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Cells: spend, revenue and rows per (brand, period, channel)."""
    return _cells(spark, folder)


def period_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per (brand, period), the model's target series."""
    return H.period_revenue(_cells(spark, folder), BY_BRAND)


def channel_list(spark: SparkSession, folder: str) -> DataFrame:
    """Channels per brand with the number of periods they appear in."""
    return H.channel_list(_cells(spark, folder), BY_BRAND)


def historical_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, revenue and clean rows per brand."""
    return H.historical_totals(_cells(spark, folder), BY_BRAND)


def historical_roi(spark: SparkSession, folder: str) -> DataFrame:
    """Net historical ROI per brand."""
    return H.historical_roi(H.historical_totals(_cells(spark, folder), BY_BRAND), BY_BRAND)


def spend_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend and revenue per (brand, period)."""
    return H.spend_revenue_trend(_cells(spark, folder), BY_BRAND)


def channel_historical_roi(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, revenue and net ROI per (brand, channel)."""
    return H.channel_historical_roi(_cells(spark, folder), BY_BRAND)


def invalid_log_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells with total spend <= -1."""
    return H.invalid_log_cells(_cells(spark, folder), BY_BRAND)


def data_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and clean row counts, periods, channels and brands."""
    raw = tables.campaign_records(spark, folder)
    return H.data_profile(validate_records(raw), len(raw.columns))


# --- the model grid -------------------------------------------------------------


def prepare_model_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled (brand, period, channel) spend grid with period revenue."""
    return model_grid(_shared_cells(spark, folder), BY_BRAND)


def log_features(spark: SparkSession, folder: str) -> DataFrame:
    """ln(1 + spend) over the zero-filled grid."""
    return log_features_of(model_grid(_shared_cells(spark, folder), BY_BRAND), BY_BRAND)


def spend_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Wide spend matrix per brand and period.

    The pivot first reads the channel names, then builds the matrix; the cells
    are materialized once so the raw records are scanned and parsed only once.
    """
    return spend_pivot_of(model_grid(_shared_cells(spark, folder), BY_BRAND), BY_BRAND)


# --- the model ------------------------------------------------------------------


def fit_response_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per-brand channel coefficients and intercept."""
    return _plan(spark, folder).coefficients


def model_r2(spark: SparkSession, folder: str) -> DataFrame:
    """In-sample R^2, size and fit status per brand."""
    return _plan(spark, folder).fit_status.select(
        "brand", "n_periods", "n_channels", "fit_ok", "intercept", "r2"
    )


def segment_fit_status(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each brand can be fitted, and why not."""
    return _plan(spark, folder).fit_status.select(
        "brand", "n_periods", "n_channels", "n_invalid_cells", "status"
    )


def fit_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted against actual revenue per brand and period."""
    return _plan(spark, folder).fit.residuals()


def revenue_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Each brand's monthly revenue as baseline, channel contributions and an unexplained rest."""
    from spendplan.operators.decomposition import revenue_decomposition as decomposition

    return decomposition(_plan(spark, folder).fit)


def fit_carryover_model(spark: SparkSession, folder: str) -> DataFrame:
    """Response model per brand in which spend keeps working on later days, with the best carry-over rate."""
    from spendplan.operators.carryover import fit_carryover_model as fit

    return fit(clean_records(tables.campaign_records(spark, folder)))


def fit_response_model_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients per (brand, region) segment."""
    return _plan(spark, folder, by=("brand", "region")).coefficients


# --- allocation -----------------------------------------------------------------


def optimize_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Optimal spend per (brand, scenario, channel)."""
    return _plan(spark, folder).plan.select("brand", "scenario", "channel", "spend", "incremental_revenue")


def even_split(spark: SparkSession, folder: str) -> DataFrame:
    """Even split of each planned budget with its projected revenue."""
    return A.even_split(_plan(spark, folder).plan).select(
        "brand", "scenario", "channel", F.col("even_spend").alias("spend"),
        F.col("even_revenue").alias("incremental_revenue"),
    )


def allocation_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per budget row: success, allocated and slack."""
    return _plan(spark, folder).allocation_status


def marginal_roi(spark: SparkSession, folder: str) -> DataFrame:
    """beta / 101 per (brand, channel) with its text form."""
    return _plan(spark, folder).marginal_roi.select("brand", "channel", "marginal_roi", "marginal_roi_text")


def rank_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Channels ranked by marginal ROI within each brand."""
    return _plan(spark, folder).ranking


def allocation_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of the optimal and even plans per channel."""
    return A.allocation_shares(_plan(spark, folder).plan, BY_BRAND)


def optimization_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Optimal against even-split revenue per (brand, scenario)."""
    return _plan(spark, folder).gain.select("brand", "scenario", "optimal_revenue", "even_revenue", "gain")


def recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Marginal ROI and rounded budgets per (brand, scenario, channel)."""
    return _plan(spark, folder).recommendations


def marginal_return_at_plan(spark: SparkSession, folder: str) -> DataFrame:
    """beta / (1 + spend) at the optimal plan."""
    return A.marginal_return_at_plan(_plan(spark, folder).plan).select(
        "brand", "scenario", "channel", "spend", "marginal_return"
    )


def break_even_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend at which each channel's marginal return falls to 1."""
    return A.break_even_spend(_plan(spark, folder).coefficients).select(
        "brand", "channel", "coefficient", "break_even_spend", "incremental_revenue_at_break_even"
    )


def profitable_budget_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Largest budget worth spending per brand, against the baseline."""
    p = _plan(spark, folder)
    return A.profitable_budget_limit(p.coefficients, p.budgets, BY_BRAND)


def budget_response_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Optimal revenue and marginal return at multiples of the baseline budget."""
    p = _plan(spark, folder)
    return A.budget_response_curve(p.coefficients, p.budgets, BY_BRAND)


def channel_response_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and marginal return of each channel on a spend ladder."""
    return A.channel_response_curves(_plan(spark, folder).coefficients).select(
        "brand", "channel", "spend", "incremental_revenue", "marginal_return"
    )


def score_spend_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Projected revenue of proposed plans against the optimum at the same total."""
    p = _plan(spark, folder)
    lines = tables.spend_plans(spark, folder).select("plan_id", "brand", "channel", "spend")
    fitted = p.fit_status.filter("fit_ok").select("brand")
    return A.score_spend_plans(lines, p.coefficients, fitted, BY_BRAND)


def historical_mix_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Optimal plan against the historical channel mix at the same budget."""
    p = _plan(spark, folder)
    return A.historical_mix_gain(p.gain, p.coefficients, H.channel_historical_roi(p.cells, BY_BRAND), BY_BRAND)


def financial_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Optimized and even-split strategies per (brand, scenario)."""
    return _plan(spark, folder).financial_summary


def financial_summary_display(spark: SparkSession, folder: str) -> DataFrame:
    """The financial summary as report text."""
    return _plan(spark, folder).financial_summary_display


def model_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report header per budget row: budget, R^2 and history."""
    return _plan(spark, folder).model_summary()


def planning_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report as one table per (brand, scenario)."""
    return _plan(spark, folder).planning_report()


def plan_budget(spark: SparkSession, folder: str) -> DataFrame:
    """The whole planning job: per-brand, per-scenario channel recommendations."""
    return _plan(spark, folder).recommendation_table()


def plan_budget_global(spark: SparkSession, folder: str, budget: float = DEFAULT_BUDGET) -> DataFrame:
    """All records as one segment and one budget: a recommendation per channel."""
    budgets = spark.createDataFrame([("global", float(budget))], "scenario string, budget double")
    plan = BudgetPlan(tables.campaign_records(spark, folder), budgets, by=())
    return plan.recommendations.select("channel", "marginal_roi", "recommended_budget", "even_split_budget")


def plan_budget_four_columns(spark: SparkSession, folder: str, budget: float = DEFAULT_BUDGET) -> DataFrame:
    """The global plan from a bare export: the four planning columns only, dates in several layouts."""
    records = tables.campaign_records(spark, folder).select(*REQUIRED_COLUMNS)
    budgets = spark.createDataFrame([("global", float(budget))], "scenario string, budget double")
    plan = BudgetPlan(records, budgets, by=(), date_layouts=("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy", "yyyyMMdd"))
    return plan.recommendations.select("channel", "marginal_roi", "recommended_budget", "even_split_budget")


def plan_budget_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """The planning job per brand and region, for scenario budgets that are split by region."""
    scenarios = tables.budget_scenarios(spark, folder).select("scenario_id", "brand", "scenario")
    split = tables.region_budgets(spark, folder).join(scenarios, "scenario_id")
    # every regional budget is planned as a scenario of its own
    budgets = split.select("brand", "region", F.col("region_budget_id").cast("string").alias("scenario"), "budget")
    plan = BudgetPlan(tables.campaign_records(spark, folder), budgets, by=("brand", "region")).recommendation_table()
    named = split.select("region_budget_id", F.col("scenario").alias("name"))
    return plan.withColumn("region_budget_id", F.col("scenario").cast("long")).join(named, "region_budget_id").select(
        "region_budget_id", "brand", "region", F.col("name").alias("scenario"), "channel", "marginal_roi", "recommended_budget", "even_split_budget")


def campaign_channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each campaign's spend by channel against its primary channel."""
    from spendplan.operators.campaigns import campaign_channel_mix as mix

    return mix(clean_records(tables.campaign_records(spark, folder)), tables.campaigns(spark, folder))


def brand_channel_saturation(spark: SparkSession, folder: str) -> DataFrame:
    """Channels whose average daily spend is past the point where another dollar pays."""
    from spendplan.operators.campaigns import brand_channel_saturation as saturation

    plan = _plan(spark, folder)
    return saturation(plan.clean, A.break_even_spend(plan.coefficients))


def plan_budget_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """The planning job on ISO-week periods."""
    from spendplan.plans.budget import weekly_plan

    plan = weekly_plan(tables.campaign_records(spark, folder), tables.budget_scenarios(spark, folder))
    return plan.recommendation_table()


def plan_budget_current_records(spark: SparkSession, folder: str) -> DataFrame:
    """The planning job on current record versions only."""
    from spendplan.plans.budget import current_records_plan

    plan = current_records_plan(tables.campaign_records(spark, folder), tables.budget_scenarios(spark, folder))
    return plan.recommendation_table()


def curate_campaign_history(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines, typed, with brand and region filled from their campaign and standard channel names."""
    return history_from(tables.campaign_records(spark, folder), tables.campaigns(spark, folder))


def plan_budget_by_objective(spark: SparkSession, folder: str, budget: float = DEFAULT_BUDGET) -> DataFrame:
    """The planning job on curated weekly history, with one budget per campaign objective."""
    by = ("objective",)
    history = history_from(tables.campaign_records(spark, folder), tables.campaigns(spark, folder), keep=by)
    cells = materialize(H.channel_period_totals(weekly_periods(history), by))
    plan = BudgetPlan(None, equal_budgets(cells, by, budget), by=by, cells_rows=cells)
    return plan.recommendation_table().drop("scenario")


def portfolio_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """One company-wide budget split across every brand and channel."""
    p = _plan(spark, folder)
    return A.portfolio_allocation(p.coefficients.select("brand", "channel", "coefficient"), p.budgets).select(
        "brand", "channel", "spend", "incremental_revenue"
    )


# --- record versions and quality --------------------------------------------------


def record_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every source line with the time in which it was valid."""
    return V.record_versions(V.distinct_loads(tables.campaign_records(spark, folder)))


def spend_development(spark: SparkSession, folder: str) -> DataFrame:
    """How each activity month's spend and revenue changed as records landed."""
    return V.spend_development(tables.campaign_records(spark, folder))


def merge_campaign_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every source line."""
    from spendplan.operators.records import VERSION_ORDER, current_records, curated_view

    needed = tables.campaign_records(spark, folder).select("Record_ID", "Campaign_ID", "Brand", *VERSION_ORDER)
    return curated_view(current_records(needed))


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Lines delivered more than once, per export file."""
    from spendplan.operators.records import duplicate_records as duplicates

    return duplicates(tables.campaign_records(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Late-loading clean rows per brand and load month."""
    from spendplan.operators.records import late_arrivals as late

    return late(tables.campaign_records(spark, folder))


def restatement_impact(spark: SparkSession, folder: str) -> DataFrame:
    """History over all lines against current versions only, per brand."""
    from spendplan.operators.records import restatement_impact as impact

    return impact(tables.campaign_records(spark, folder))


# --- campaigns ----------------------------------------------------------------------


def _clean_with_delivery(spark: SparkSession, folder: str) -> DataFrame:
    from spendplan.operators.campaigns import DELIVERY

    return clean_records(tables.campaign_records(spark, folder), keep=DELIVERY)


def campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, revenue, ROI and delivery per campaign with its master data."""
    from spendplan.operators.campaigns import campaign_performance as performance

    return performance(_clean_with_delivery(spark, folder), tables.campaigns(spark, folder))


def top_campaigns_by_roi(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-ROI campaigns within each brand."""
    from spendplan.operators.campaigns import campaign_performance as performance
    from spendplan.operators.campaigns import top_campaigns_by_roi as top

    return top(performance(_clean_with_delivery(spark, folder), tables.campaigns(spark, folder)))


def campaign_flight_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Spend outside each campaign's flight or off its primary channel."""
    from spendplan.operators.campaigns import campaign_flight_compliance as compliance

    return compliance(clean_records(tables.campaign_records(spark, folder)), tables.campaigns(spark, folder))


def channel_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery funnel per brand and channel."""
    from spendplan.operators.campaigns import channel_funnel as funnel

    return funnel(_clean_with_delivery(spark, folder))


# --- approximate summaries ---------------------------------------------------------------


def approx_cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of line cost per brand and channel."""
    from spendplan.operators.approx import approx_cost_quantiles as quantiles

    return quantiles(clean_records(tables.campaign_records(spark, folder)))


def approx_distinct_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct campaigns per brand and channel."""
    from spendplan.operators.approx import approx_distinct_campaigns as distinct

    return distinct(clean_records(tables.campaign_records(spark, folder)))


def approx_top_campaigns_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """The largest-spend campaigns per brand."""
    from spendplan.operators.approx import top_campaigns_by_spend

    return top_campaigns_by_spend(clean_records(tables.campaign_records(spark, folder)))


# --- checks --------------------------------------------------------------------------------


def validate_budget_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every budget row before planning."""
    from spendplan.operators.checks import validate_budget_scenarios as validate

    return validate(tables.budget_scenarios(spark, folder), clean_records(tables.campaign_records(spark, folder)))


def channel_name_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Channel spellings of a brand that differ only in case or white space."""
    from spendplan.operators.checks import channel_name_clashes as clashes

    return clashes(H.channel_list(_cells(spark, folder), BY_BRAND))


# --- model evaluation -----------------------------------------------------------------------


def holdout_r2(spark: SparkSession, folder: str) -> DataFrame:
    """Train R^2 on earlier periods and test R^2 on the latest fifth, per brand."""
    from spendplan.operators.evaluation import holdout_r2 as holdout

    return holdout(_shared_cells(spark, folder), BY_BRAND)


def alpha_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated error of each ridge penalty per brand."""
    from spendplan.operators.evaluation import alpha_cross_validation as cv

    return cv(_shared_cells(spark, folder), BY_BRAND)


def rolling_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Channel coefficients on trailing 365-day windows at quarter ends."""
    from spendplan.operators.evaluation import rolling_coefficients as rolling

    return rolling(_shared_cells(spark, folder), BY_BRAND)


def bootstrap_coefficient_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap percentile intervals of every channel coefficient."""
    from spendplan.operators.evaluation import bootstrap_coefficient_intervals as bootstrap

    return bootstrap(_shared_cells(spark, folder), BY_BRAND)
