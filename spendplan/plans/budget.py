"""The planning job: raw campaign records to per-segment budget recommendations.

``BudgetPlan`` wires the operators together lazily; each output is a
DataFrame, and shared inputs (cells, the fit, the plan) are built once per
object so Spark reuses their exchanges. ``run_planning_job`` is the batch
entry point that writes every table of a run to an output folder.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendplan.config import DEFAULT_ALPHA, DEFAULT_BASE_SPEND, DEFAULT_BUDGET
from spendplan.functions.parsing import standard_date_text
from spendplan.operators import allocation as A
from spendplan.operators import history as H
from spendplan.operators.backtest import known_versions
from spendplan.operators.cleaning import clean_records, unusable_records
from spendplan.operators.curation import campaign_attributes, channel_names, curated_history
from spendplan.operators.grid import model_grid
from spendplan.operators.lineage import materialize
from spendplan.operators.model import ResponseFit, fit_response_model
from spendplan.operators.records import VERSION_ORDER, current_records, read_curated, upsert_current_records
from spendplan.operators.segments import join_on, keys, with_keys, drop_stand_in
from spendplan.sources.columns import require_columns

SEGMENT_COLUMNS = {"brand": "Brand", "region": "Region"}  # clean name -> raw column


@dataclass
class BudgetPlan:
    """All outputs of one planning run over ``records`` and ``budgets``.

    records   raw campaign records (the export's columns)
    budgets   by..., scenario, budget
    by        segment key columns of the clean rows (brand, region, ...)
    clean_rows optionally, already-cleaned rows to plan from instead of records
    cells_rows optionally, ready (by..., period, channel) cells to plan from
    date_layouts layouts of the Date text, e.g. ("dd/MM/yyyy",), where it isn't yyyy-MM-dd with or without a time
    """

    records: DataFrame | None
    budgets: DataFrame | None
    by: tuple[str, ...] = ("brand",)
    alpha: float = DEFAULT_ALPHA
    base_spend: float = DEFAULT_BASE_SPEND
    strict: bool = False
    clean_rows: DataFrame | None = None
    extra_keep: tuple[str, ...] = field(default_factory=tuple)
    cells_rows: DataFrame | None = None
    date_layouts: tuple[str, ...] = ()

    def __post_init__(self):
        if self.records is not None:
            require_columns(self.records)
            if self.date_layouts:
                self.records = self.records.withColumn("Date", standard_date_text("Date", self.date_layouts))

    @cached_property
    def clean(self) -> DataFrame:
        if self.clean_rows is not None:
            return self.clean_rows
        keep = tuple(SEGMENT_COLUMNS[c] for c in self.by if c in SEGMENT_COLUMNS and c != "brand")
        df = clean_records(self.records, strict=self.strict, keep=keep + tuple(self.extra_keep))
        for c in self.by:
            if c in SEGMENT_COLUMNS and c != "brand":
                df = df.withColumnRenamed(SEGMENT_COLUMNS[c], c)
        return df

    @cached_property
    def quarantine(self) -> DataFrame:
        return unusable_records(self.records)

    @cached_property
    def cells(self) -> DataFrame:
        if self.cells_rows is not None:
            return self.cells_rows
        return materialize(H.channel_period_totals(self.clean, self.by))

    @cached_property
    def fit(self) -> ResponseFit:
        fit = fit_response_model(self.cells, self.by, self.alpha)
        fit.solutions = materialize(fit.solutions)
        return fit

    @cached_property
    def coefficients(self) -> DataFrame:
        return self.fit.coefficients

    @cached_property
    def fit_status(self) -> DataFrame:
        return self.fit.status

    @cached_property
    def plan(self) -> DataFrame:
        return A.optimal_plan(self.coefficients, self.budgets, self.by)

    @cached_property
    def allocation_status(self) -> DataFrame:
        return A.allocation_status(self.budgets, self.plan, self.by)

    @cached_property
    def marginal_roi(self) -> DataFrame:
        return A.marginal_roi(self.coefficients, self.base_spend)

    @cached_property
    def recommendations(self) -> DataFrame:
        return A.recommendations(self.plan, self.marginal_roi, self.by)

    @cached_property
    def gain(self) -> DataFrame:
        return A.optimization_gain(self.plan, self.by)

    @cached_property
    def financial_summary(self) -> DataFrame:
        return A.financial_summary(self.gain, self.by)

    @cached_property
    def financial_summary_display(self) -> DataFrame:
        return A.financial_summary_display(self.financial_summary, self.by)

    @cached_property
    def totals(self) -> DataFrame:
        return H.historical_totals(self.cells, self.by)

    @cached_property
    def trend(self) -> DataFrame:
        return H.spend_revenue_trend(self.cells, self.by)

    @cached_property
    def ranking(self) -> DataFrame:
        return A.rank_channels(self.marginal_roi, self.by)

    def recommendation_table(self) -> DataFrame:
        """by..., scenario, channel, marginal_roi, recommended_budget, even_split_budget."""
        return self.recommendations.select(
            *self.by, "scenario", "channel", "marginal_roi", "recommended_budget", "even_split_budget"
        )

    def model_summary(self) -> DataFrame:
        """Per budget row of a segment with clean rows: budget, r2 and the history."""
        k = keys(self.by)
        hist = with_keys(H.historical_roi(self.totals, self.by), self.by)
        status = with_keys(self.fit_status, self.by).select(*k, "r2")
        seg = join_on(hist, status, k, how="left")
        budgets = with_keys(self.budgets, self.by).select(*k, "scenario", "budget")
        out = join_on(budgets, seg, k)
        return drop_stand_in(
            out.select(
                *k,
                "scenario",
                "budget",
                "r2",
                "historical_roi",
                F.col("total_revenue").alias("historical_revenue"),
                F.col("total_spend").alias("historical_spend"),
            )
        )

    def planning_report(self) -> DataFrame:
        """Per planned (segment, scenario): model quality, history and projected revenue."""
        k = keys(self.by)
        gain = with_keys(self.gain, self.by)
        hist = with_keys(H.historical_roi(self.totals, self.by), self.by)
        status = with_keys(self.fit_status, self.by).select(*k, "r2")
        joined = join_on(join_on(gain, status, k, how="left"), hist, k, how="left")
        return drop_stand_in(
            joined.select(
                *k,
                "scenario",
                "budget",
                "r2",
                F.col("total_spend").alias("historical_spend"),
                F.col("total_revenue").alias("historical_revenue"),
                "historical_roi",
                "optimal_spend",
                "optimal_revenue",
                "even_revenue",
                F.greatest(F.col("gain"), F.lit(0.0)).alias("gain"),
            )
        )


def _write(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    path = os.path.join(out_dir, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_plan(
    cells: DataFrame,
    budgets: DataFrame,
    out_dir: str,
    by: Sequence[str] = ("brand",),
    alpha: float = DEFAULT_ALPHA,
    base_spend: float = DEFAULT_BASE_SPEND,
) -> dict[str, str]:
    """Fit and plan from ``cells`` and write every table of the run; returns their paths.

    The cells are written first and read back, which cuts the lineage to the
    raw scan: every later table starts from the written cells.
    """
    by = tuple(by)
    cells = _write(cells, out_dir, "cells")
    plan = BudgetPlan(None, budgets, by=by, alpha=alpha, base_spend=base_spend, cells_rows=cells)
    for name in ("coefficients", "fit_status", "plan"):
        plan.__dict__[name] = _write(getattr(plan, name), out_dir, name)
    outputs = {
        "model_matrix": model_grid(cells, by),
        "allocation_status": plan.allocation_status,
        "recommendations": plan.recommendation_table(),
        "financial_summary": plan.financial_summary,
        "financial_summary_display": plan.financial_summary_display,
        "trend": plan.trend,
        "channel_ranking": plan.ranking,
        "planning_report": plan.planning_report(),
    }
    for name, df in outputs.items():
        _write(df, out_dir, name)
    return {n: os.path.join(out_dir, n) for n in ("cells", "coefficients", "fit_status", "plan", *outputs)}


def run_planning_job(
    records: DataFrame,
    budgets: DataFrame,
    out_dir: str,
    by: Sequence[str] = ("brand",),
    alpha: float = DEFAULT_ALPHA,
    base_spend: float = DEFAULT_BASE_SPEND,
    date_layouts: tuple[str, ...] = (),
    weekly: bool = False,
    current_versions: bool = False,
) -> dict[str, str]:
    """Run the whole planning job and write its tables under ``out_dir``.

    Tables: quarantine (unusable lines as they came, with their defect), cells,
    coefficients, fit_status, plan, model_matrix, allocation_status,
    recommendations, financial_summary, financial_summary_display, trend,
    channel_ranking, planning_report. Each is overwritten as a whole, so a
    rerun after a stop leaves the same tables with no duplicates.

    ``weekly`` plans on ISO weeks in place of exact dates. With
    ``current_versions`` the records are first merged into the table
    current_records there, and the plan reads the current version of every
    line merged so far; this needs all columns of an export.
    """
    by = tuple(by)
    require_columns(records)
    if current_versions:
        merged = os.path.join(out_dir, "current_records")
        upsert_current_records(records, merged)
        records = read_curated(records.sparkSession, merged)
    source = BudgetPlan(records, budgets, by=by, date_layouts=date_layouts)
    _write(source.quarantine, out_dir, "quarantine")
    clean = weekly_periods(source.clean) if weekly else source.clean
    written = write_plan(H.channel_period_totals(clean, by), budgets, out_dir, by, alpha, base_spend)
    return {"quarantine": os.path.join(out_dir, "quarantine"), **written}


def weekly_periods(clean: DataFrame) -> DataFrame:
    """Clean rows with the period replaced by the Monday starting its ISO week (a date)."""
    return clean.withColumn("period", F.to_date(F.date_trunc("week", F.col("period"))))


def weekly_plan(records: DataFrame, budgets: DataFrame, **kw) -> BudgetPlan:
    """The planning job on weekly periods."""
    require_columns(records)
    return BudgetPlan(None, budgets, clean_rows=weekly_periods(clean_records(records)), **kw)


def current_records_plan(records: DataFrame, budgets: DataFrame, **kw) -> BudgetPlan:
    """The planning job on the current version of every source line."""
    require_columns(records)
    return BudgetPlan(current_records(records.select("Record_ID", "Campaign_ID", "Brand", *VERSION_ORDER)), budgets, **kw)


def history_from(records: DataFrame, campaigns: DataFrame, keep: tuple[str, ...] = (), carry: tuple[str, ...] = ()) -> DataFrame:
    """The curated history of raw ``records``; see :func:`spendplan.operators.curation.curated_history`."""
    attributes = campaign_attributes(campaigns)
    names = channel_names(records.select(F.col("Channel_Used").alias("channel")), attributes)
    current = current_records(records.select("Record_ID", "Campaign_ID", "Brand", "Region", *carry, *VERSION_ORDER))
    return curated_history(current, attributes, names, keep, carry)


def known_history(records: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Like :func:`history_from`, with every version that was the latest known on some quarter's first day, and those quarters."""
    attributes = campaign_attributes(campaigns)
    names = channel_names(records.select(F.col("Channel_Used").alias("channel")), attributes)
    versions = known_versions(records.select("Record_ID", "Campaign_ID", "Brand", "Region", *VERSION_ORDER))
    return curated_history(versions, attributes, names, carry=("known_from", "known_until"))


def equal_budgets(cells: DataFrame, by: Sequence[str], budget: float) -> DataFrame:
    """The same budget for every segment that has cells."""
    return cells.select(*by, F.lit("equal").alias("scenario"), F.lit(float(budget)).alias("budget")).distinct()


def run_curation_job(records: DataFrame, campaigns: DataFrame, out_dir: str) -> dict[str, str]:
    """Merge raw ``records`` into the curated history under ``out_dir``.

    Tables: current_records (merged), quarantine (current lines that can't be
    used, with their defect), channel_names (every spelling and its standard
    name, if any) and history, with each row's campaign objective.
    """
    merged = os.path.join(out_dir, "current_records")
    upsert_current_records(records, merged)
    current = read_curated(records.sparkSession, merged)
    _write(unusable_records(current), out_dir, "quarantine")
    attributes = _write(campaign_attributes(campaigns), out_dir, "campaign_attributes")
    names = _write(channel_names(current.select(F.col("Channel_Used").alias("channel")), attributes), out_dir, "channel_names")
    _write(curated_history(current, attributes, names, keep=("objective",)), out_dir, "history")
    return {n: os.path.join(out_dir, n) for n in ("current_records", "quarantine", "campaign_attributes", "channel_names", "history")}


def run_objective_job(records: DataFrame, campaigns: DataFrame, out_dir: str, budget: float = DEFAULT_BUDGET) -> dict[str, str]:
    """Update the curated history, then plan weekly by campaign objective, each with the same budget."""
    curated = run_curation_job(records, campaigns, os.path.join(out_dir, "curated"))
    history = records.sparkSession.read.parquet(curated["history"])
    cells = materialize(H.channel_period_totals(weekly_periods(history), ("objective",)))
    return {**curated, **write_plan(cells, equal_budgets(cells, ("objective",), budget), out_dir, ("objective",))}
