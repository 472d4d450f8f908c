"""What a launch campaign added to its region's revenue, by synthetic control.

The launch region is compared with a mix of the brand's other regions: the
weights, which add up to 1, are those that followed the region best in the half
year before. The same is then done for every other region as if it had had the
launch; how often such a placebo shows as large an effect tells how far chance goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendplan.operators.nnls import nonnegative_quadratic_solve
from spendplan.operators.segments import join_on

BEFORE = 26


def mix_weights(own: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Weights >= 0 with sum 1 that bring the columns of ``others`` closest to ``own``, with a small penalty on their squares.

    As they add up to 1, the error is a quadratic form of the weights alone. Its
    minimum points the same way as that of the form less the weights' sum, which has no condition.
    """
    apart = others - own[:, None]
    form = apart.T @ apart + 0.001 * (1 + float((others**2).sum())) * np.eye(others.shape[1])
    weights = nonnegative_quadratic_solve(form / np.diag(form).max(), np.ones(len(form)))
    return weights / weights.sum()


def effect_of(revenue: np.ndarray, region: int, donors: list[int], start: int, end: int) -> tuple[float, float]:
    """Actual and expected revenue of a region (column) over the weeks from ``start`` up to ``end``."""
    weights = mix_weights(revenue[start - BEFORE:start, region], revenue[start - BEFORE:start, donors])
    after = revenue[start:end]
    return float(after[:, region].sum()), float((after[:, donors] @ weights).sum())


def regional_launch_effect(weekly: DataFrame, campaigns: DataFrame) -> DataFrame:
    """campaign_id, brand, region, revenue, expected_revenue, effect, p_value of every launch that can be judged.

    ``weekly``: brand, region, period (a Monday), total_revenue. ``campaigns``:
    campaign_id, brand, region, objective, start_date, end_date (null: still running).
    Left out are launches with less than 26 weeks of history before, no week after,
    or under two other regions. A brand's regions and weeks travel as one row.
    """
    first, last = weekly.agg(F.min("period"), F.max("period")).first()
    series = weekly.where("region is not null").groupBy("brand", "region", "period").agg(F.sum("total_revenue").alias("revenue")).groupBy("brand").agg(
        F.collect_list(F.struct("region", (F.date_diff("period", F.lit(first)) / 7).cast("int").alias("week"), "revenue")).alias("cells"))

    def week_of(day: str):
        return (F.date_diff(F.to_date(F.date_trunc("week", F.col(day))), F.lit(first)) / 7).cast("int")

    weeks = (last - first).days // 7 + 1 if first else 0
    launches = campaigns.where("objective = 'launch'").select(
        "campaign_id", "brand", "region", week_of("start_date").alias("start"), F.least(F.coalesce(week_of("end_date") + 1, F.lit(weeks)), F.lit(weeks)).alias("end"))
    rows = join_on(launches.where((F.col("start") >= BEFORE) & (F.col("end") > F.col("start"))), series, ["brand"])
    schema = T.StructType([*[launches.schema[c] for c in ("campaign_id", "brand", "region")],
                           *[T.StructField(c, T.DoubleType()) for c in ("revenue", "expected_revenue", "effect", "p_value")]])

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples():
                regions = sorted({cell["region"] for cell in row.cells} | {row.region})
                revenue = np.zeros((weeks, len(regions)))
                for cell in row.cells:
                    revenue[cell["week"], regions.index(cell["region"])] += cell["revenue"]
                own = regions.index(row.region)
                donors = [i for i in range(len(regions)) if i != own]
                if len(donors) < 2:
                    continue
                actual, expected = effect_of(revenue, own, donors, row.start, row.end)
                placebos = [np.subtract(*effect_of(revenue, i, [j for j in donors if j != i], row.start, row.end)) for i in donors]
                as_large = sum(abs(p) >= abs(actual - expected) for p in placebos)
                out.append((row.campaign_id, row.brand, row.region, actual, expected, actual - expected, (1 + as_large) / (1 + len(donors))))
            yield pd.DataFrame(out, columns=schema.fieldNames())

    return rows.select("campaign_id", "brand", "region", "start", "end", "cells").mapInPandas(judged, schema)
