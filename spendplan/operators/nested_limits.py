"""Splitting budgets within nested limits: channels inside regions inside a brand.

Every channel has a least and a greatest spend, every group a limit on its sum.
The plan maximises the sum of beta * ln(1 + spend). At a given price of money a
channel takes beta / price - 1, cut to its bounds, so a group's total is a
falling function of the price that changes its form only where a channel
leaves a bound. ``bounded_fill`` finds the price that uses up a group's limit from
running sums over these places.

Limits nest from the inside out: what a channel takes under its region's limit
alone is its greatest spend within the brand. No limit above can raise it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendplan.operators.allocation import incremental_revenue
from spendplan.operators.segments import drop_stand_in, join_on, keys, with_keys


def bounded_fill(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add ``spend``, the best split of each group's ``budget``, to its rows.

    Rows have coefficient, minimum, maximum and budget, the same for the whole
    group. What earns nothing gets its minimum; money that can't earn stays.
    Groups whose minimums exceed their budget have no plan and no rows.
    """
    group = list(group)
    least, most, beta = F.col("minimum"), F.col("maximum"), F.col("coefficient")
    # below the first price a channel takes more than its minimum, below the second its maximum
    turns = F.when(beta > 0, F.array(
        F.struct((beta / (1 + least)).alias("price"), F.lit(1).alias("active"), beta.alias("slope"), (1 + least).alias("offset"), F.lit(0.0).alias("full")),
        F.struct((beta / (1 + most)).alias("price"), F.lit(-1).alias("active"), (-beta).alias("slope"), (-1 - least).alias("offset"), (most - least).alias("full"))))
    floors = rows.groupBy(*group).agg(F.sum("minimum").alias("floor"), F.first("budget").alias("_budget")).where("floor <= _budget")
    falling = Window.partitionBy(*group).orderBy(F.desc("price"))  # a range frame: equal prices count together
    sums = rows.select(*group, F.explode(turns).alias("_turn")).select(*group, "_turn.*").select(
        *group, "price", *[F.sum(c).over(falling).alias(c) for c in ("active", "slope", "offset", "full")])
    priced = join_on(sums, floors, group)
    free = F.col("_budget") - F.col("floor") - F.col("full") + F.col("offset")
    used = F.col("slope") / F.col("price") - free  # at this price, over the budget if positive
    last = priced.where(used <= 1e-12 * (1 + F.col("_budget"))).groupBy(*group).agg(
        F.min_by(F.when(F.col("active") > 0, F.col("slope") / free).otherwise(F.col("price")), "price").alias("price"))
    solved = join_on(join_on(rows, floors.select(*group), group), last, group, how="left")
    taken = F.greatest(least, F.least(most, beta / F.col("price") - 1))
    return solved.withColumn("spend", F.when(beta > 0, taken).otherwise(least)).drop("price")


def plan_within_limits(channels: DataFrame, totals: DataFrame, by: Sequence[str] = ("brand",), inner: Sequence[str] = ("region",)) -> DataFrame:
    """by..., inner..., channel, minimum, maximum, spend, incremental_revenue.

    channels  by..., inner..., channel, coefficient, minimum, maximum, budget (the inner group's)
    totals    by..., budget
    """
    k = keys(by)
    within = bounded_fill(with_keys(channels, by), [*k, *inner]).withColumnRenamed("maximum", "_limit").withColumn("maximum", F.col("spend")).drop("spend", "budget")
    whole = bounded_fill(join_on(within, with_keys(totals, by).where("budget is not null").select(*k, "budget"), k), k)
    return drop_stand_in(whole.select(
        *k, *inner, "channel", "minimum", F.col("_limit").alias("maximum"), "spend", incremental_revenue().alias("incremental_revenue")))


def share_limits(cells: DataFrame, coefficients: DataFrame, budgets: DataFrame, by: Sequence[str], low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Channel limits from history: between ``low`` and ``high`` times the group's budget at the channel's share of past spend.

    cells         by..., channel, total_spend; a channel with a negative sum has no share
    coefficients  by..., channel, coefficient
    budgets       by..., budget

    Groups without a budget, a fit or any positive spend are left out.
    """
    by = list(by)
    spent = cells.groupBy(*by, "channel").agg(F.greatest(F.sum("total_spend"), F.lit(0.0)).alias("spent"))
    totals = spent.groupBy(*by).agg(F.sum("spent").alias("total")).where("total > 0")
    rows = join_on(join_on(coefficients.select(*by, "channel", "coefficient"), spent, [*by, "channel"], null_safe=by), totals, by)
    usual = F.col("budget") * F.col("spent") / F.col("total")
    return join_on(rows, budgets.select(*by, "budget"), by).select(
        *by, "channel", "coefficient", (low * usual).alias("minimum"), (high * usual).alias("maximum"), "budget")


def limits_status(channels: DataFrame, totals: DataFrame, by: Sequence[str] = ("brand",)) -> DataFrame:
    """Per row of ``totals``: by..., budget, least (the sum of minimums) and status (planned, no_budget, no_channels, below_minimum)."""
    k = keys(by)
    floors = with_keys(channels, by).groupBy(*k).agg(F.sum("minimum").alias("least"))
    status = (F.when(F.col("budget").isNull(), "no_budget").when(F.col("least").isNull(), "no_channels")
              .when(F.col("budget") < F.col("least"), "below_minimum").otherwise("planned"))
    return drop_stand_in(join_on(with_keys(totals, by).select(*k, "budget"), floors, k, how="left").withColumn("status", status))
