"""Credit for conversions by removal effect: how many would be lost without a channel.

Journeys are steps through channels that end in a conversion or in none. The
steps of all journeys form a Markov chain; a channel's removal effect is the share
of conversions that the chain loses if every step to that channel leads nowhere.

Only neighbouring events matter, so a user's events are ordered day by day, and
each day starts from the last event of the user's day before. No task sorts all
events of a busy user. The step counts, at most one per pair of channels, are
solved on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CONVERSION = "purchase"


def journey_steps(events: DataFrame, conversion: str = CONVERSION) -> DataFrame:
    """Steps of all journeys, counted: before (null at the start), after (null where a journey ends in none), n.

    ``events``: user_id, ts, event_id, event_type. Rows with a null ts, user_id or
    event_type are ignored and equal rows count once. A conversion ends a journey; one right after another belongs to none.
    """
    rows = events.where("ts is not null and user_id is not null and event_type is not null").dropDuplicates().select(
        "user_id", F.to_date("ts").alias("day"), F.struct("ts", "event_id", "event_type").alias("event"))
    daily = Window.partitionBy("user_id", "day").orderBy("event")
    days = Window.partitionBy("user_id").orderBy("day")
    edges = rows.groupBy("user_id", "day").agg(F.min("event").alias("first"), F.max("event").alias("last")).select(
        "user_id", "day", F.lag("last.event_type").over(days).alias("earlier"), F.lead("first.event_type").over(days).alias("later"))
    near = rows.select("user_id", "day", F.col("event.event_type").alias("own"), F.lag("event.event_type").over(daily).alias("before"),
                       F.lead("event.event_type").over(daily).alias("after")).join(edges, ["user_id", "day"]).select(
        "own", F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after"))
    start = F.when(F.col("before") != conversion, F.col("before"))
    steps = near.where((F.col("own") != conversion) | start.isNotNull()).select(start.alias("before"), F.col("own").alias("after"))
    lost = near.where((F.col("own") != conversion) & F.col("after").isNull()).select(F.col("own").alias("before"), F.lit(None).cast("string").alias("after"))
    return steps.unionByName(lost).groupBy("before", "after").agg(F.count("*").alias("n"))


def conversion_chance(steps: np.ndarray, converted: np.ndarray) -> float:
    """Chance to convert from state 0, given the chances of steps between states and of converting next."""
    return float(np.linalg.solve(np.eye(len(steps)) - steps, converted)[0])


def attribute_conversions(events: DataFrame, conversion: str = CONVERSION) -> DataFrame:
    """channel, touches, removal_effect, conversions; the conversions add up to the converting journeys."""
    counts = journey_steps(events, conversion).collect()
    channels = sorted({r["after"] for r in counts} - {conversion, None})
    state = {None: 0} | {channel: i for i, channel in enumerate(channels, 1)}
    steps, converted, lost = np.zeros((len(state), len(state))), np.zeros(len(state)), np.zeros(len(state))
    for r in counts:
        if r["after"] == conversion:
            converted[state[r["before"]]] += r["n"]
        elif r["after"] is None:
            lost[state[r["before"]]] += r["n"]
        else:
            steps[state[r["before"]], state[r["after"]]] += r["n"]
    touches, journeys = steps.sum(axis=0), converted.sum()
    total = np.maximum(steps.sum(axis=1) + converted + lost, 1)
    steps, converted = steps / total[:, None], converted / total
    effects = np.zeros(len(state))
    if journeys:
        whole = conversion_chance(steps, converted)
        for i in range(1, len(state)):
            without = steps.copy()
            without[:, i] = 0
            effects[i] = 1 - conversion_chance(without, converted) / whole
    shares = journeys * effects / (effects.sum() or 1)
    rows = [(c, int(touches[i]), float(effects[i]), float(shares[i])) for c, i in state.items() if c is not None]
    return events.sparkSession.createDataFrame(rows, "channel string, touches long, removal_effect double, conversions double")
