"""When a segment's channel effects changed: its months cut into spans that are fitted apart.

A span costs what its own response model leaves unexplained, and every span a
fixed price, so a cut must pay for itself. Moments are summed per month once;
those of any span are a difference of two running sums. The best of all cuts is
found from the best cuts of the months before. A segment has a row per week,
and its task looks at every pair of months.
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
from spendplan.operators.nnls import nonnegative_quadratic_solve
from spendplan.operators.segments import drop_stand_in, keys, with_keys

LEAST_MONTHS, PRICE = 6, 0.05


def span_fits(x: np.ndarray, y: np.ndarray, month: np.ndarray, alpha: float):
    """A function of (first, end) months that fits the weeks between: loss, coefficients, intercept; None without a week."""
    centre, count = (x.mean(axis=0), y.mean()), x.shape[1]
    rows = np.column_stack([np.ones(len(y)), x - centre[0], y - centre[1]])
    sums = np.zeros((int(month.max()) + 2, count + 2, count + 2))
    np.add.at(sums, month + 1, rows[:, :, None] * rows[:, None, :])
    sums = sums.cumsum(axis=0)

    def fit(first: int, end: int) -> tuple[float, np.ndarray, float] | None:
        m = sums[end] - sums[first]
        n = round(m[0, 0])
        if not n:
            return None
        mean = m[0, 1:] / n
        spread = m[1:, 1:] - n * np.outer(mean, mean)
        penalised, with_y = spread[:-1, :-1] + alpha * np.eye(count), spread[:-1, -1]
        beta = nonnegative_quadratic_solve(penalised, with_y)
        loss = max(float(spread[-1, -1] - 2 * beta @ with_y + beta @ penalised @ beta), 0.0)
        return loss, beta, float(centre[1] + mean[-1] - (centre[0] + mean[:-1]) @ beta)

    return fit


def best_spans(fit, months: int, price: float, least: int = LEAST_MONTHS) -> list[tuple[int, int]]:
    """(first, end) months of the cheapest spans; of equal ones the fewest, then the earliest cuts."""
    best: dict[int, tuple[float, int, tuple[int, ...]]] = {0: (0.0, 0, ())}
    for end in range(1, months + 1):
        choices = []
        for first in best:
            if end - first >= least or (first, end) == (0, months):
                found = fit(first, end)
                if found:
                    loss, spans, cuts = best[first]
                    choices.append((loss + found[0] + price, spans + 1, (*cuts, end)))
        if choices:
            cheapest = min(choices)[0]
            best[end] = min((c for c in choices if c[0] <= cheapest + 1e-9 * price), key=lambda c: c[1:])
    cuts = (0, *best[months][2])
    return list(zip(cuts, cuts[1:]))


def response_breaks(weekly: DataFrame, by: Sequence[str] = ("brand",), alpha: float = DEFAULT_ALPHA, price: float = PRICE) -> DataFrame:
    """by..., span (from 1), channel, first_month, last_month, coefficient, intercept.

    ``weekly``: by..., period (a Monday), channel, total_spend, total_revenue.
    A week belongs to its Monday's month. ``price`` is a span's cost as a share of
    the revenue's total variation. Segments with a weekly spend of -1 or less have no rows.
    """
    k = keys(by)
    weeks = period_vectors(with_keys(weekly, by), k)
    schema = T.StructType([*[weeks.schema[c] for c in k], T.StructField("span", T.IntegerType()), T.StructField("channel", T.StringType()),
                           *[T.StructField(c, T.DateType()) for c in ("first_month", "last_month")], *[T.StructField(c, T.DoubleType()) for c in ("coefficient", "intercept")]])

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["n_invalid"].any():
            return pd.DataFrame(columns=schema.fieldNames())
        rows = rows.sort_values("period")
        month = pd.to_datetime(rows["period"]).dt.to_period("M")
        first, number = month.min(), (month.dt.year * 12 + month.dt.month).to_numpy()
        x, y = np.log1p(np.vstack(rows["spend"].to_list()).astype(float)), rows["revenue"].to_numpy(float)
        fit = span_fits(x, y, number - number[0], alpha)
        spans = best_spans(fit, int(number[-1] - number[0]) + 1, price * float(((y - y.mean()) ** 2).sum()))
        own = rows.iloc[0]
        parts = []
        for span, (start, end) in enumerate(spans, 1):
            _, beta, intercept = fit(start, end)
            parts.append(pd.DataFrame({
                **{c: [own[c]] * len(beta) for c in k}, "span": span, "channel": list(own["channels"]), "first_month": (first + start).to_timestamp().date(),
                "last_month": (first + (end - 1)).to_timestamp().date(), "coefficient": beta, "intercept": intercept}))
        return pd.concat(parts)[schema.fieldNames()]

    return drop_stand_in(weeks.select(*k, "period", "revenue", "channels", "spend", "n_invalid").groupBy(*k).applyInPandas(cut, schema))
