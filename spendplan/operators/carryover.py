"""A response model in which spend keeps working on later days.

Each day's effective spend is its own spend plus what is left of earlier
days', fading by a carry-over rate per day. The rate that explains revenue
best is searched on a fixed grid, with the response model fitted at each.

Raw rows are summed to one row per segment and day by Spark. A segment's fit
needs its days in order, so one task takes all days of a segment: at most a
row per calendar day, however many records there are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendplan.config import DEFAULT_ALPHA
from spendplan.operators.grid import period_vectors
from spendplan.operators.history import channel_period_totals
from spendplan.operators.nnls import nonnegative_quadratic_solve
from spendplan.operators.segments import drop_stand_in, keys, with_keys

RATES = tuple(tenths / 10 for tenths in range(10))


def carried_spend(spend: np.ndarray, days: np.ndarray, rate: float) -> np.ndarray:
    """Effective spend per day (row) and channel: each day keeps ``rate ** gap`` of the effective spend before it."""
    carried = spend.copy()
    for day in range(1, len(days)):
        carried[day] += rate ** float(days[day] - days[day - 1]) * carried[day - 1]
    return carried


def fit_at(x: np.ndarray, revenue: np.ndarray, alpha: float) -> tuple[float, np.ndarray, float, float | None]:
    """Penalised loss, non-negative coefficients, intercept and r2 of revenue on the features ``x`` (a row per period)."""
    x_mean, y_mean = x.mean(axis=0), revenue.mean()
    xc, yc = x - x_mean, revenue - y_mean
    beta = nonnegative_quadratic_solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    error = float(((yc - xc @ beta) ** 2).sum())
    total = float((yc**2).sum()) if np.ptp(revenue) else 0.0
    r2 = None if len(revenue) < 2 else 1 - error / total if total else 1.0
    return error + alpha * float(beta @ beta), beta, float(y_mean - x_mean @ beta), r2


def fit_carryover_model(clean: DataFrame, by: Sequence[str] = ("brand",), alpha: float = DEFAULT_ALPHA, rates: Sequence[float] = RATES, step_days: int = 1) -> DataFrame:
    """Per segment and channel: by..., channel, carryover, coefficient, intercept, r2.

    The rate is per ``step_days``: 7 for periods that are weeks.
    The smallest rate whose loss is within rounding of the least is taken.
    Rates that leave an effective spend of -1 or less are passed over; a
    segment without any other has no rows.
    """
    k = keys(by)
    daily = channel_period_totals(with_keys(clean, by).withColumn("period", F.to_date("period")), k)
    days = period_vectors(daily, k).select(*k, "period", "revenue", "channels", "spend")
    numbers = ("carryover", "coefficient", "intercept", "r2")
    schema = T.StructType([*[days.schema[c] for c in k], T.StructField("channel", T.StringType()), *[T.StructField(n, T.DoubleType()) for n in numbers]])

    def best_rate(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("period")
        at = pd.to_datetime(rows["period"]).to_numpy().astype("datetime64[D]").astype(np.int64) / step_days
        spend, revenue = np.vstack(rows["spend"].to_list()).astype(float), rows["revenue"].to_numpy(float)
        fits = []
        for rate in sorted(rates):
            effective = carried_spend(spend, at, rate)
            if np.isfinite(effective).all() and (effective > -1).all():
                fits.append((rate, *fit_at(np.log1p(effective), revenue, alpha)))
        if not fits:
            return pd.DataFrame(columns=schema.fieldNames())
        enough = min(f[1] for f in fits) + 1e-9 * float(revenue @ revenue)
        rate, _, beta, intercept, r2 = next(f for f in fits if f[1] <= enough)
        first = rows.iloc[0]
        return pd.DataFrame({
            **{c: [first[c]] * len(beta) for c in k}, "channel": list(first["channels"]), "carryover": rate,
            "coefficient": beta, "intercept": intercept, "r2": np.nan if r2 is None else r2})[schema.fieldNames()]

    fitted = days.groupBy(*k).applyInPandas(best_rate, schema)
    return drop_stand_in(fitted.withColumn("r2", F.when(~F.isnan("r2"), F.col("r2"))))
