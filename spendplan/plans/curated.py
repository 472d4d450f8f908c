"""Plans and estimates that read the curated history in weeks.

``WeeklyHistory`` sums the curated history once per segment, week and channel;
everything else starts from these sums. The ``run_..._job`` functions write a
plan together with a status row for every segment that could have one.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendplan.operators import budget_calendar, nested_limits
from spendplan.operators.carryover import fit_carryover_model
from spendplan.operators.history import channel_period_totals
from spendplan.operators.lineage import materialize
from spendplan.operators.model import fit_response_model
from spendplan.plans.budget import history_from, weekly_periods

BY_REGION = ("brand", "region")


def scenario_budgets(budgets: DataFrame, scenario: str) -> DataFrame:
    """brand, budget of one scenario."""
    return budgets.where(F.col("scenario") == scenario).select("brand", "budget")


class WeeklyHistory:
    """Weekly sums of the curated history of raw ``records``."""

    def __init__(self, records: DataFrame, campaigns: DataFrame):
        self.records, self.campaigns = records, campaigns

    @cached_property
    def by_region(self) -> DataFrame:
        """brand, region, period (a Monday), channel, total_spend, total_revenue."""
        return materialize(channel_period_totals(weekly_periods(history_from(self.records, self.campaigns)), BY_REGION))

    @cached_property
    def by_brand(self) -> DataFrame:
        """brand, period (a Monday), channel, total_spend, total_revenue."""
        return materialize(self.by_region.groupBy("brand", "period", "channel").agg(
            F.sum("total_spend").alias("total_spend"), F.sum("total_revenue").alias("total_revenue")))


class CalendarPlan:
    """Baseline budgets spread over channels and the coming weeks, with carry-over."""

    def __init__(self, history: WeeklyHistory, budgets: DataFrame):
        self.weekly, self.budgets = history.by_brand, scenario_budgets(budgets, "baseline")

    @cached_property
    def model(self) -> DataFrame:
        rows = self.weekly.withColumnsRenamed({"total_spend": "cost", "total_revenue": "revenue"})
        return materialize(fit_carryover_model(rows, step_days=7))

    @property
    def plan(self) -> DataFrame:
        return budget_calendar.plan_budget_calendar(self.weekly, self.model, self.budgets)

    @property
    def status(self) -> DataFrame:
        return budget_calendar.calendar_status(self.weekly, self.model, self.budgets)


class BudgetCutPlan:
    """Reduced brand budgets split within region budgets and channel limits."""

    def __init__(self, history: WeeklyHistory, budgets: DataFrame, region_budgets: DataFrame, cut: str = "cut_20"):
        self.history, self.totals = history, scenario_budgets(budgets, cut)
        self.region_budgets = region_budgets.where("budget >= 0").join(budgets.where("scenario = 'baseline'").select("scenario_id", "brand"), "scenario_id").groupBy(
            *BY_REGION).agg(F.sum("budget").alias("budget"))

    @cached_property
    def channels(self) -> DataFrame:
        cells = self.history.by_region
        return materialize(nested_limits.share_limits(cells, fit_response_model(cells, BY_REGION).coefficients, self.region_budgets, BY_REGION))

    @property
    def plan(self) -> DataFrame:
        return nested_limits.plan_within_limits(self.channels, self.totals)

    @property
    def status(self) -> DataFrame:
        return nested_limits.limits_status(self.channels, self.totals)


def write_with_status(source: CalendarPlan | BudgetCutPlan, out_dir: str) -> dict[str, str]:
    """Write the tables ``plan`` and ``status`` under ``out_dir``, each as a whole; returns their paths."""
    paths = {name: os.path.join(out_dir, name) for name in ("plan", "status")}
    for name, path in paths.items():
        getattr(source, name).write.mode("overwrite").parquet(path)
    return paths
