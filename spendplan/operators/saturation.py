"""Channel curves that level off: revenue = intercept + sum of ceiling * s / (s + half), fitted per segment.

``half`` is the weekly spend that earns half of a channel's ceiling. Given all of
them, the ceilings are a non-negative fit. They start as one multiple of each
channel's usual spend and move by damped Gauss-Newton steps, of which only those
that lower the loss are taken. Money is then split so that the last
dollar earns the same in every funded channel. A segment has a row per week.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendplan.config import DEFAULT_ALPHA
from spendplan.operators.carryover import fit_at
from spendplan.operators.grid import period_vectors
from spendplan.operators.segments import drop_stand_in, keys, with_keys

STARTS = (0.1, 0.3, 1.0, 3.0, 10.0)
STEPS = 40


def fit_curves(spend: np.ndarray, revenue: np.ndarray, alpha: float = DEFAULT_ALPHA) -> tuple[np.ndarray, np.ndarray, float, float | None]:
    """Half-saturation spend and ceiling of each channel, intercept and r2; ``spend`` has a row per week and no negative values."""
    seen = spend > 0
    usual = np.where(seen.any(axis=0), spend.sum(axis=0) / np.maximum(seen.sum(axis=0), 1), 1.0)

    def at(half: np.ndarray):
        return fit_at(spend / (spend + half), revenue, alpha)

    half = min((start * usual for start in STARTS), key=lambda h: at(h)[0])
    best, damping = at(half), 1e-3
    for _ in range(STEPS):
        loss, ceiling, intercept, _ = best
        slopes = -ceiling * spend * half / (spend + half) ** 2  # by the logarithm of half
        level = np.column_stack([np.ones(len(revenue)), (spend / (spend + half))[:, ceiling > 0]])
        slopes = slopes - level @ np.linalg.lstsq(level, slopes, rcond=None)[0]  # ceilings and intercept follow by themselves
        left = revenue - intercept - spend / (spend + half) @ ceiling
        curve = slopes.T @ slopes
        step = np.linalg.solve(curve + damping * (np.diag(np.diag(curve)) + (np.trace(curve) * 1e-9 + 1e-300) * np.eye(len(half))), slopes.T @ left)
        other = np.clip(half * np.exp(np.clip(step, -1, 1)), 1e-3 * usual, 1e3 * usual)
        found = at(other)
        if found[0] < loss:
            half, best, damping = other, found, damping / 5
            if found[0] > loss * (1 - 1e-9):
                break
        elif damping > 1e6:
            break
        else:
            damping *= 10
    return half, best[1], best[2], best[3]


def split_spend(half: np.ndarray, ceiling: np.ndarray, total: float) -> np.ndarray:
    """The split of ``total`` with the greatest sum of ceiling * r / (r + half); even if no channel earns anything."""
    if not (ceiling > 0).any():
        return np.full(len(half), total / len(half))
    order = np.argsort(-ceiling / half, kind="stable")
    # the root of the last dollar's return, if the best channels up to each one were funded; it peaks where funding stops
    root = (np.sqrt(ceiling * half)[order].cumsum() / (total + half[order].cumsum())).max()
    return np.maximum(np.sqrt(ceiling * half) / root - half, 0)


def plan_saturating_spend(weekly: DataFrame, by: Sequence[str] = ("brand",)) -> DataFrame:
    """by..., channel, half_saturation, ceiling, intercept, r2, avg_weekly_spend, recommended_spend.

    ``weekly``: by..., period, channel, total_spend, total_revenue. Negative weekly sums count as no spend.
    """
    k = keys(by)
    weeks = period_vectors(with_keys(weekly, by), k).select(*k, "revenue", "channels", "spend", "period")
    numbers = ("half_saturation", "ceiling", "intercept", "r2", "avg_weekly_spend", "recommended_spend")
    schema = T.StructType([*[weeks.schema[c] for c in k], T.StructField("channel", T.StringType()), *[T.StructField(c, T.DoubleType()) for c in numbers]])

    def planned(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("period")
        spend = np.maximum(np.vstack(rows["spend"].to_list()).astype(float), 0)
        half, ceiling, intercept, r2 = fit_curves(spend, rows["revenue"].to_numpy(float))
        usual, first = spend.mean(axis=0), rows.iloc[0]
        return pd.DataFrame({
            **{c: [first[c]] * len(half) for c in k}, "channel": list(first["channels"]), "half_saturation": half, "ceiling": ceiling, "intercept": intercept,
            "r2": np.nan if r2 is None else r2, "avg_weekly_spend": usual, "recommended_spend": split_spend(half, ceiling, float(usual.sum()))})

    fitted = weeks.groupBy(*k).applyInPandas(planned, schema)
    return drop_stand_in(fitted.withColumn("r2", F.when(~F.isnan("r2"), F.col("r2"))))
