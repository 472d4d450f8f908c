"""Channel effects of many segments at once, sparse ones leaning on all others.

Every segment has coefficients of its own, drawn towards means that all segments
share; ``strength`` says how hard. Revenue is taken relative to the segment's
mean, so that large and small ones can share. The strength is chosen by what the
fits on earlier weeks say about each segment's latest fifth.

A segment is reduced to its moments once. For given means all segments are solved apart,
and where the same channels stay at zero, their coefficients follow the
means linearly. So each round sums the coefficients and these slopes over all segments and
solves for the means that equal the average; a round is one aggregation
to a vector per strength, whatever the number of segments.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendplan.config import DEFAULT_ALPHA
from spendplan.operators.grid import period_vectors
from spendplan.operators.lineage import materialize
from spendplan.operators.nnls import nonnegative_quadratic_solve

STRENGTHS = (0.0, 10.0, 100.0, 1000.0, 10000.0)
#: A segment's latest 1 / HELD_OUT of weeks judge the strengths.
HELD_OUT = 5

Means = dict[float, np.ndarray]


def segment_moments(weekly: DataFrame, by: Sequence[str], channels: Sequence[str]) -> DataFrame:
    """by..., scale (mean weekly revenue), and the moments of (1, log spend, revenue / scale) over ``earlier`` and ``latest`` weeks.

    Segments whose mean revenue isn't positive, or with a weekly spend of -1 or less, are left out.
    """
    by = list(by)
    every = weekly.select(*by).distinct().withColumn("channels", F.array(*map(F.lit, channels)))
    weeks = period_vectors(weekly, by, every).select(*by, "period", "revenue", "spend", "n_invalid")
    schema = T.StructType([*[weeks.schema[c] for c in by], T.StructField("scale", T.DoubleType()),
                           *[T.StructField(c, T.ArrayType(T.DoubleType())) for c in ("earlier", "latest")]])

    def moments(rows: pd.DataFrame) -> pd.DataFrame:
        scale = rows["revenue"].mean()
        if rows["n_invalid"].any() or not scale > 0:
            return pd.DataFrame(columns=schema.fieldNames())
        rows = rows.sort_values("period")
        table = np.column_stack([np.ones(len(rows)), np.log1p(np.vstack(rows["spend"].to_list()).astype(float)), rows["revenue"] / scale])
        cut, first = len(rows) - len(rows) // HELD_OUT, rows.iloc[0]
        parts = [(part.T @ part).ravel().tolist() for part in (table[:cut], table[cut:])]
        return pd.DataFrame([(*[first[c] for c in by], scale, *parts)], columns=schema.fieldNames())

    return weeks.groupBy(*by).applyInPandas(moments, schema)


def pulled_fit(moments: np.ndarray, mean: np.ndarray, strength: float, alpha: float) -> tuple[np.ndarray, float, np.ndarray, float]:
    """Coefficients, intercept, their slopes by ``mean``, and the loss up to a constant."""
    n, centre = moments[0, 0], moments[0, 1:] / moments[0, 0]
    spread = moments[1:, 1:] - n * np.outer(centre, centre)
    form = spread[:-1, :-1] + (alpha + strength) * np.eye(len(mean))
    target = spread[:-1, -1] + strength * mean
    c = nonnegative_quadratic_solve(form, target)
    slopes, on = np.zeros(form.shape), np.flatnonzero(c > 0)
    slopes[np.ix_(on, on)] = strength * np.linalg.inv(form[np.ix_(on, on)])
    return c, float(centre[-1] - centre[:-1] @ c), slopes, float(c @ form @ c - 2 * c @ target + strength * mean @ mean)


def summed(segments: DataFrame, of: Callable[[pd.Series, float], np.ndarray], strengths: Sequence[float]) -> dict[float, np.ndarray]:
    """Per strength the sum over all segments of the vector ``of(segment, strength)``."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[float, np.ndarray] = {}
        for batch in batches:
            for row in batch.itertuples():
                for strength in strengths:
                    totals[strength] = totals.get(strength, 0) + of(row, strength)
        yield pd.DataFrame({"strength": list(totals), "sums": [t.tolist() for t in totals.values()]})

    parts = segments.mapInPandas(partial, "strength double, sums array<double>")
    total = vector_to_array(Summarizer.sum(array_to_vector(F.col("sums")))).alias("sums")
    return {r["strength"]: np.array(r["sums"]) for r in parts.groupBy("strength").agg(total).collect()}


def shared_means(segments: DataFrame, weeks: Callable[[pd.Series], np.ndarray], count: int, strengths: Sequence[float], alpha: float) -> Means:
    """The means that equal the average of the coefficients they lead to, per strength."""
    means = {s: np.zeros(count) for s in strengths}
    best, value, unsettled = dict(means), dict.fromkeys(strengths, np.inf), list(strengths)

    while unsettled:
        now = {s: means[s] for s in unsettled}

        def state(row: pd.Series, strength: float) -> np.ndarray:
            c, _, slopes, loss = pulled_fit(weeks(row), now[strength], strength, alpha)
            return np.concatenate([[1.0, loss], c, slopes.ravel()])

        for s, sums in summed(segments, state, unsettled).items():
            n, loss, total, slopes = sums[0], sums[1], sums[2:2 + count], sums[2 + count:].reshape(count, count)
            if loss <= value[s]:
                best[s], value[s] = means[s], loss
                means[s] = np.linalg.solve(n * np.eye(count) - slopes, total - slopes @ means[s])
            else:  # too far: other channels have left or reached zero on the way
                means[s] = (means[s] + best[s]) / 2
        unsettled = [s for s in unsettled if s and np.abs(means[s] - best[s]).max() > 1e-11 * (1 + np.abs(means[s]).max())]
    return means


def pooled_channel_effects(weekly: DataFrame, by: Sequence[str] = ("brand", "region"), strengths: Sequence[float] = STRENGTHS, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """by..., channel, coefficient, intercept, strength; every segment has every channel of the table.

    ``weekly``: by..., period, channel, total_spend, total_revenue.
    """
    by = list(by)
    channels = sorted(r[0] for r in weekly.select("channel").distinct().collect())
    segments, count = materialize(segment_moments(weekly, by, channels)), len(channels)

    def matrix(values: Sequence[float]) -> np.ndarray:
        return np.array(values).reshape(count + 2, count + 2)

    schema = T.StructType([*[segments.schema[c] for c in by], T.StructField("channel", T.StringType()),
                           *[T.StructField(c, T.DoubleType()) for c in ("coefficient", "intercept", "strength")]])
    if segments.isEmpty():
        return weekly.sparkSession.createDataFrame([], schema)
    early = shared_means(segments, lambda row: matrix(row.earlier), count, strengths, alpha)

    def missed(row: pd.Series, strength: float) -> np.ndarray:
        c, intercept, _, _ = pulled_fit(matrix(row.earlier), early[strength], strength, alpha)
        error = np.array([-intercept, *-c, 1.0])
        return np.array([error @ matrix(row.latest) @ error])

    errors = summed(segments, missed, strengths)
    strength = min(sorted(strengths), key=lambda s: errors[s][0])
    mean = shared_means(segments, lambda row: matrix(row.earlier) + matrix(row.latest), count, [strength], alpha)[strength]

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                c, intercept, _, _ = pulled_fit(matrix(row["earlier"]) + matrix(row["latest"]), mean, strength, alpha)
                yield pd.DataFrame({**{k: [row[k]] * count for k in by}, "channel": channels, "coefficient": row["scale"] * c,
                                    "intercept": row["scale"] * intercept, "strength": strength})

    return segments.mapInPandas(fitted, schema)
