"""Ready-to-run queries over the curated history in weeks.

Each function takes a SparkSession and the folder holding the planning tables
and returns a DataFrame, like those of ``spendplan.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendplan.operators import attribution, backtest, breaks, launch_effect, plausibility, pooling, saturation
from spendplan.operators.lineage import materialize
from spendplan.plans.budget import history_from, known_history
from spendplan.plans.curated import BudgetCutPlan, CalendarPlan, WeeklyHistory
from spendplan.sources import tables


def _history(spark: SparkSession, folder: str) -> WeeklyHistory:
    return WeeklyHistory(tables.campaign_records(spark, folder), tables.campaigns(spark, folder))


def plan_budget_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Each brand's baseline budget over its channels and the 13 weeks after its last."""
    return CalendarPlan(_history(spark, folder), tables.budget_scenarios(spark, folder)).plan


def plan_budget_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Each brand's budget cut by a fifth, within region budgets and channel limits."""
    return BudgetCutPlan(_history(spark, folder), tables.budget_scenarios(spark, folder), tables.region_budgets(spark, folder)).plan


def response_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of months in which each brand's channel effects held, with their coefficients."""
    return breaks.response_breaks(_history(spark, folder).by_brand)


def plan_saturating_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Channel curves that level off, per brand, and its weekly spend split anew by them."""
    return saturation.plan_saturating_spend(_history(spark, folder).by_brand)


def regional_launch_effect(spark: SparkSession, folder: str) -> DataFrame:
    """What every launch campaign added to its region's revenue."""
    return launch_effect.regional_launch_effect(_history(spark, folder).by_region, tables.campaigns(spark, folder))


def attribute_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Conversions credited to the event types on the way to them."""
    return attribution.attribute_conversions(tables.read_table(spark, folder, "events"))


def pooled_channel_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Channel effects of every brand and region, sparse ones drawn towards those of all."""
    return pooling.pooled_channel_effects(_history(spark, folder).by_region)


def implausible_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose cost per thousand impressions is far from what their brand usually pays on the channel."""
    return plausibility.implausible_costs(history_from(tables.campaign_records(spark, folder), tables.campaigns(spark, folder), carry=("Impressions",)))


def backtest_budget_plan(spark: SparkSession, folder: str) -> DataFrame:
    """What each quarter's plan, made from the records known at its start, would have earned beside what was spent."""
    history = known_history(tables.campaign_records(spark, folder), tables.campaigns(spark, folder))
    return backtest.backtest_budget_plan(materialize(backtest.version_cells(history)))
