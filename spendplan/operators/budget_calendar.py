"""Spreading a budget over channels and coming weeks when spend keeps working.

A channel's effective spend is this week's spend plus what is left of earlier
weeks': a(w) = rate * a(w - 1) + s(w). The plan maximises the sum of
beta * ln(1 + a(w)) over the weeks and channels for a total budget.

Let the last dollar earn ``price`` everywhere and q = beta / price. Then a
channel is filled up to a level each week, if what is left from before does not
reach it. With n weeks to go the level is the lower of two:

* q / (1 - rate) - 1, if there will be spend again next week;
* the a at which sum over j < n of rate^j * q / (1 + rate^j * a) = 1, if this is the last spend.

The total falls as the price rises, so bisection finds the price that uses up the
budget. A segment's plan is a matter of its channels and weeks, not of its records.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendplan.operators.segments import drop_stand_in, join_on, keys, with_keys

WEEKS = 13


def last_spend_levels(q: np.ndarray, rate: float, weeks: int) -> np.ndarray:
    """Per number of weeks to go (row, from 1) and channel: the level of a last spend. Every ``q`` is positive."""
    kept = rate ** np.arange(weeks)
    counted = np.tri(weeks)  # row n - 1 sums the first n weeks
    level = np.tile(q - 1, (weeks, 1))
    for _ in range(60):
        base = 1 + kept * level[:, :, None]
        value = (kept / base * counted[:, None, :]).sum(axis=2) * q
        slope = ((kept / base) ** 2 * counted[:, None, :]).sum(axis=2) * q
        step = value * (value - 1) / slope  # Newton's step for 1 / value = 1, which is concave: it never passes the root
        level += step
        if (np.abs(step) <= 1e-13 * (1 + np.abs(level))).all():
            break
    return level


def effective_at(price: float, beta: np.ndarray, carried: np.ndarray, rate: float, weeks: int) -> tuple[np.ndarray, np.ndarray]:
    """Effective spend and spend per week (row) and channel if the last dollar earns ``price``."""
    q = beta / price
    levels = np.minimum(last_spend_levels(q, rate, weeks), q / (1 - rate) - 1)
    effective, spend, left = np.empty((weeks, len(beta))), np.empty((weeks, len(beta))), carried
    for week in range(weeks):
        left = rate * left
        spend[week] = np.maximum(levels[weeks - 1 - week] - left, 0)
        left = effective[week] = left + spend[week]
    return effective, spend


def calendar_plan(beta: np.ndarray, carried: np.ndarray, rate: float, budget: float, weeks: int = WEEKS) -> tuple[np.ndarray, np.ndarray]:
    """Effective spend and spend per week (row) and channel.

    ``carried``: effective spend in the week before the first. Channels without
    effect get nothing; if none has any, all get the same every week.
    """
    spend = np.zeros((weeks, len(beta)))
    works = beta > 0
    if not works.any():
        spend[:] = budget / spend.size
    elif budget > 0:
        # at the high price no level reaches 0; at the low one a single channel's last week alone takes the budget
        low, high = beta[works].max() / (2 + budget + np.abs(carried).max()), beta[works].max() * weeks / (1 + min(carried.min(), 0)) + 1
        while high / low > 1 + 1e-14:
            middle = (low * high) ** 0.5
            if not low < middle < high:
                break
            if effective_at(middle, beta[works], carried[works], rate, weeks)[1].sum() > budget:
                low = middle
            else:
                high = middle
        spend[:, works] = effective_at(high, beta[works], carried[works], rate, weeks)[1]
    effective, left = np.empty_like(spend), carried
    for week in range(weeks):
        left = effective[week] = rate * left + spend[week]
    return effective, spend


def plan_budget_calendar(weekly: DataFrame, model: DataFrame, budgets: DataFrame, by: Sequence[str] = ("brand",), weeks: int = WEEKS) -> DataFrame:
    """by..., week, channel, spend, effective_spend, revenue for the weeks after each segment's last.

    weekly    by..., period (the Monday of a week), channel, total_spend
    model     by..., channel, carryover (per week), coefficient
    budgets   by..., budget; null and negative ones are left out
    """
    k = keys(by)
    cells = with_keys(weekly, by)
    last = cells.groupBy(*k).agg(F.max("period").alias("last_week"))
    known = join_on(with_keys(model, by).select(*k, "channel", "carryover", "coefficient"), last, k)
    age = F.date_diff("last_week", "period") / 7
    carried = join_on(cells.select(*k, "channel", "period", "total_spend"), known, [*k, "channel"], null_safe=k).groupBy(*k, "channel").agg(
        F.first("carryover").alias("carryover"), F.first("coefficient").alias("coefficient"), F.first("last_week").alias("last_week"),
        F.sum(F.col("total_spend") * F.pow("carryover", age)).alias("carried"))
    usable = with_keys(budgets, by).where("budget >= 0").select(*k, "budget")
    rows = join_on(carried, usable, k)
    schema = T.StructType([*[rows.schema[c] for c in k], T.StructField("week", T.DateType()), T.StructField("channel", T.StringType()),
                           *[T.StructField(c, T.DoubleType()) for c in ("spend", "effective_spend", "revenue")]])

    def planned(channels: pd.DataFrame) -> pd.DataFrame:
        channels = channels.sort_values("channel")
        first, beta = channels.iloc[0], channels["coefficient"].to_numpy(float)
        effective, spend = calendar_plan(beta, channels["carried"].to_numpy(float), float(first["carryover"]), float(first["budget"]), weeks)
        days = [pd.Timestamp(first["last_week"]) + pd.Timedelta(weeks=n) for n in range(1, weeks + 1)]
        return pd.DataFrame({
            **{c: [first[c]] * spend.size for c in k}, "week": np.repeat([day.date() for day in days], len(beta)),
            "channel": np.tile(channels["channel"].to_numpy(object), weeks), "spend": spend.ravel(), "effective_spend": effective.ravel(),
            "revenue": (beta * np.log1p(effective)).ravel()})

    return drop_stand_in(rows.groupBy(*k).applyInPandas(planned, schema))


def calendar_status(weekly: DataFrame, model: DataFrame, budgets: DataFrame, by: Sequence[str] = ("brand",)) -> DataFrame:
    """Per segment with history or a budget: by..., budget and status (planned, no_history, no_model, no_budget, negative_budget)."""
    k = keys(by)
    seen = with_keys(weekly, by).select(*k).distinct().withColumn("seen", F.lit(True))
    fitted = with_keys(model, by).select(*k).distinct().withColumn("fitted", F.lit(True))
    rows = join_on(join_on(seen, with_keys(budgets, by).select(*k, "budget"), k, how="full"), fitted, k, how="left")
    status = (F.when(F.col("seen").isNull(), "no_history").when(F.col("fitted").isNull(), "no_model")
              .when(F.col("budget").isNull(), "no_budget").when(F.col("budget") < 0, "negative_budget").otherwise("planned"))
    return drop_stand_in(rows.select(*k, "budget", status.alias("status")))
