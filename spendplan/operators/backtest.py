"""Replaying past quarters: what the plan of the day would have earned.

Each quarter is planned from the records that had landed by its first day. A
line's versions are curated once, with the quarters in which each was the latest
known; the versions' weekly sums, not the records, are then copied to these
quarters. All quarters of all segments are fitted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendplan.operators.allocation import optimal_plan
from spendplan.operators.lineage import materialize
from spendplan.operators.model import fit_response_model
from spendplan.operators.records import current_records
from spendplan.operators.segments import join_on


def quarter_of(time: Column) -> Column:
    return F.trunc(time.cast("date"), "quarter")


def known_versions(records: DataFrame) -> DataFrame:
    """``records`` reduced to each line's latest version at every quarter's first day.

    A version has ``known_from``, the first quarter that could use it, and ``known_until``,
    the first that had a later one; null for the current version.
    """
    landed = records.withColumn("known_from", F.add_months(quarter_of(F.col("Loaded_At")), 3))
    keyed = landed.withColumn("Record_ID", F.struct("Record_ID", "known_from")).drop("known_from")
    latest = current_records(keyed).select("Record_ID.*", *[c for c in records.columns if c != "Record_ID"])
    later = Window.partitionBy("Record_ID").orderBy("known_from")
    return latest.withColumn("known_until", F.lead("known_from").over(later))


def version_cells(history: DataFrame) -> DataFrame:
    """Weekly sums of curated versions: brand, quarter (of the activity), period, channel, known_from, known_until, total_spend, total_revenue."""
    return history.groupBy("brand", quarter_of(F.col("period")).alias("quarter"), F.to_date(F.date_trunc("week", "period")).alias("period"), "channel", "known_from", "known_until").agg(
        F.sum("cost").alias("total_spend"), F.sum("revenue").alias("total_revenue"))


def weekly_sums(cells: DataFrame, *by: str) -> DataFrame:
    return cells.groupBy(*by, "period", "channel").agg(F.sum("total_spend").alias("total_spend"), F.sum("total_revenue").alias("total_revenue"))


def known_cells(cells: DataFrame) -> DataFrame:
    """brand, quarter, period, channel, total_spend, total_revenue as known on the quarter's first day, for quarters with activity."""
    first, last = cells.agg(F.min("quarter"), F.max("quarter")).first()
    since = F.greatest("known_from", F.lit(first))
    until = F.least(F.coalesce(F.add_months("known_until", -3), F.lit(last)), F.lit(last))
    quarters = F.when(since <= until, F.sequence(since, until, F.expr("INTERVAL 3 MONTHS")))
    return weekly_sums(cells.drop("quarter").withColumn("quarter", F.explode(quarters)), "brand", "quarter")


def backtest_budget_plan(cells: DataFrame) -> DataFrame:
    """brand, quarter, budget, actual_revenue, planned_revenue, even_revenue, best_revenue.

    ``cells``: see :func:`version_cells`. The budget is a usual week's spend in the
    quarter; revenues are what the whole history's model projects for a split. Quarters
    without a fit, then or now, or with a channel's spend below 0, have no rows.
    """
    segment = ["brand", "quarter"]
    current = materialize(cells.where("known_until IS NULL"))
    weeks = current.groupBy(*segment).agg(F.count_distinct("period").alias("weeks"))
    spent = join_on(current.groupBy(*segment, "channel").agg(F.sum("total_spend").alias("spend")), weeks, segment).withColumn("spend", F.col("spend") / F.col("weeks"))
    budgets = spent.groupBy(*segment).agg(F.sum("spend").alias("budget"), F.min("spend").alias("least")).where("least >= 0").select(*segment, F.lit("usual").alias("scenario"), "budget")
    budgets = materialize(budgets)
    effects = materialize(fit_response_model(weekly_sums(current, "brand"), ["brand"]).coefficients.select("brand", "channel", "coefficient"))
    then = materialize(fit_response_model(materialize(known_cells(cells)), segment).coefficients)
    planned = optimal_plan(then, budgets, segment).select(*segment, "channel", F.col("spend").alias("planned"), (F.col("budget") / F.col("n_channels")).alias("even"))
    best = optimal_plan(join_on(effects, budgets.select(*segment), ["brand"]), budgets, segment).groupBy(*segment).agg(F.sum("incremental_revenue").alias("best"))
    splits = planned.unionByName(spent.select(*segment, "channel", F.col("spend").alias("actual")), allowMissingColumns=True)
    earned = join_on(splits, effects, ["brand", "channel"], how="left", null_safe=["brand"]).groupBy(*segment).agg(*[
        F.coalesce(F.sum(F.col("coefficient") * F.log1p(split)), F.lit(0.0)).alias(f"{split}_revenue") for split in ("actual", "planned", "even")],
        F.count("planned").alias("planned_channels")).where("planned_channels > 0")
    rows = join_on(join_on(earned, budgets.select(*segment, "budget"), segment), best, segment)
    revenues = ("actual_revenue", "planned_revenue", "even_revenue")
    # the optimum can't be worse than another split; rounding may say so
    return rows.select(*segment, "budget", *revenues, F.greatest("best", *revenues).alias("best_revenue"))
