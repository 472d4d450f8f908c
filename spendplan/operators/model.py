"""The diminishing-returns response model, fitted per segment.

Per segment, with x_pk = ln(1 + spend_pk) on the zero-filled grid and y_p the
period's revenue, the fit minimises

    sum_p (y_p - b - sum_k beta_k x_pk)^2 + alpha * sum_k beta_k^2,  beta >= 0,

with a free, unpenalised intercept b and no feature scaling.

How it runs on Spark:

1. each period becomes one row with its dense log-spend vector x (length K);
2. the sufficient statistics [1, x, y~, y~^2, x*y~, x_i*x_j (i <= j)] are
   summed per segment inside each task (NumPy, one matrix product per Arrow
   batch), so a segment with a third of all rows leaves each task as one
   K^2-sized partial row; the partials are merged on the JVM by
   ``Summarizer``; y~ = y - (segment mean of y) keeps the sums free of
   cancellation;
3. one row per segment (O(K^2) numbers) goes to a small NumPy solve of the
   non-negative problem (``nonnegative_quadratic_solve``) in ``mapInPandas``.

No data-sized group ever reaches Python, the driver or a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendplan.config import DEFAULT_ALPHA
from spendplan.operators.grid import period_cells, segment_channels
from spendplan.operators.nnls import nonnegative_quadratic_solve
from spendplan.operators.segments import drop_stand_in, join_on, keys


def log_spend_vector(spend: Column) -> Column:
    """ln(1 + s) element-wise; null where s <= -1."""
    return F.transform(spend, lambda s: F.when(s > -1.0, F.log1p(s)))


def dot(a: Column, b: Column) -> Column:
    """Sum of the element-wise product of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda u, v: u * v), F.lit(0.0), lambda acc, v: acc + v)


def segment_table(cells: DataFrame, by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(periods, segments): per-period cells and per-segment fit inputs.

    segments: keys..., channels, n_channels, n_periods, n_invalid_cells,
    fit_ok, y_shift (mean revenue), y_constant.
    """
    k = keys(by)
    periods = period_cells(cells, by)
    stats = periods.groupBy(*k).agg(
        F.count(F.lit(1)).alias("n_periods"),
        F.sum("n_invalid").alias("n_invalid_cells"),
        F.avg("revenue").alias("y_shift"),
        (F.min("revenue") == F.max("revenue")).alias("y_constant"),
    )
    segments = join_on(stats, segment_channels(cells, by), k).withColumn(
        "fit_ok", F.col("n_invalid_cells") == 0
    )
    return periods, segments


def design_rows(periods: DataFrame, segments: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per period of a fittable segment: keys, period, x, revenue, shift."""
    k = keys(by)
    ok = segments.filter("fit_ok").select(*k, "channels", "y_shift", "y_constant")
    joined = join_on(periods, ok, k)
    spend = F.transform(
        "channels",
        lambda c: F.coalesce(F.try_element_at(F.col("spend_by_channel"), c), F.lit(0.0)),
    )
    return joined.select(
        *k, "period", "revenue", "channels", log_spend_vector(spend).alias("x"), "y_shift", "y_constant"
    )


_CDF_TERMS = 24  # Poisson(1) probabilities up to where their sum is 1 in double precision
_POISSON_CDF = np.cumsum([math.exp(-1.0) / math.factorial(n) for n in range(_CDF_TERMS)])
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix64(z: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a well-mixed 64-bit hash of each element."""
    with np.errstate(over="ignore"):
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def poisson_weights(row_seeds: np.ndarray, replicates: int) -> np.ndarray:
    """(rows x replicates) Poisson(1) draws, a pure function of each row's seed and the replicate."""
    seeds = row_seeds.astype(np.int64).view(np.uint64)[:, None]
    with np.errstate(over="ignore"):
        counters = seeds + _GOLDEN * (np.arange(1, replicates + 1, dtype=np.uint64)[None, :])
    u = (_mix64(counters) >> np.uint64(11)).astype(np.float64) * (1.0 / (1 << 53))
    return np.searchsorted(_POISSON_CDF, u, side="right").astype(np.float64)


def _moment_rows(X: np.ndarray, yc: np.ndarray) -> np.ndarray:
    """Per row: [1, x, y~, y~^2, x*y~, x_i*x_j for i <= j]."""
    n, K = X.shape
    iu, ju = np.triu_indices(K)
    return np.hstack([np.ones((n, 1)), X, yc[:, None], (yc * yc)[:, None], X * yc[:, None], X[:, iu] * X[:, ju]])


def partial_sums(batches: Iterable[pd.DataFrame], unit: Sequence[str], names: Sequence[str], replicates: int,
                 flush_units: int) -> Iterator[pd.DataFrame]:
    """Summed moment vectors of design rows, a few at a time.

    At most ``flush_units`` sums are held, each replicate's counted, but always those of one unit.
    """
    held = max(1, flush_units // max(replicates, 1))
    acc: dict = {}

    def flush():
        out = []
        for key, (channels, shift, constant, m) in acc.items():
            base = {**dict(zip(unit, key)), "channels": channels, "y_shift": shift, "y_constant": constant}
            out.extend({**base, "replicate": r, "m": m[r]} for r in range(replicates)) if replicates else out.append({**base, "m": m})
        acc.clear()
        return pd.DataFrame(out, columns=names)

    for pdf in batches:
        for key, g in pdf.groupby(unit, dropna=False, sort=False):
            key = key if isinstance(key, tuple) else (key,)
            key = tuple(None if (isinstance(v, float) and np.isnan(v)) else v for v in key)
            if key not in acc and len(acc) >= held:
                yield flush()
            X = np.vstack(g["x"].to_numpy()).astype(np.float64)
            yc = (g["revenue"] - g["y_shift"]).to_numpy(dtype=np.float64)
            Z = _moment_rows(X, yc)
            part = poisson_weights(g["_seed"].to_numpy(), replicates).T @ Z if replicates else Z.sum(axis=0)
            first = g.iloc[0]
            if key in acc:
                acc[key][3] += part
            else:
                acc[key] = [list(first["channels"]), float(first["y_shift"]), bool(first["y_constant"]), part]
    if acc:
        yield flush()


def sufficient_statistics(design: DataFrame, unit: Sequence[str], replicates: int = 0, seed: int = 17,
                          flush_units: int = 256) -> DataFrame:
    """Per fitting unit: summed moment vector ``m`` plus the unit's channels and shift.

    Each task sums the moment vectors of its rows per unit with NumPy (one
    matrix product per batch), so what leaves a task is one partial row per
    unit; the partials are merged on the JVM by ``Summarizer``. With
    ``replicates`` > 0 every row also gets Poisson(1) bootstrap weights per
    replicate (derived from a hash of its unit, period and ``seed``), and the
    unit gains a ``replicate`` column.
    """
    unit = list(unit)
    rows = design.select(
        *unit, "channels", "x", "revenue", "y_shift", "y_constant",
        F.xxhash64(*[F.col(c) for c in unit], F.col("period").cast("string"), F.lit(seed)).alias("_seed"),
    )
    key_fields = [rows.schema[c] for c in unit]
    extra = [T.StructField("replicate", T.IntegerType())] if replicates else []
    schema = T.StructType(
        key_fields
        + extra
        + [
            T.StructField("channels", T.ArrayType(T.StringType())),
            T.StructField("y_shift", T.DoubleType()),
            T.StructField("y_constant", T.BooleanType()),
            T.StructField("m", T.ArrayType(T.DoubleType())),
        ]
    )
    names = schema.fieldNames()

    def partials_of(batches):
        return partial_sums(batches, unit, names, replicates, flush_units)

    partials = rows.mapInPandas(partials_of, schema)
    group = [*unit, *(["replicate"] if replicates else [])]
    return partials.groupBy(*group).agg(
        vector_to_array(Summarizer.sum(array_to_vector(F.col("m")))).alias("m"),
        F.first("channels").alias("channels"),
        F.first("y_shift").alias("y_shift"),
        F.first("y_constant").alias("y_constant"),
    )


def _solve_one(m: np.ndarray, K: int, shift: float, constant: bool, alpha: float):
    n = m[0]
    sx = m[1 : 1 + K]
    sy, syy = m[1 + K], m[2 + K]
    sxy = m[3 + K : 3 + 2 * K]
    upper = m[3 + 2 * K :]
    sxx = np.zeros((K, K))
    iu = np.triu_indices(K)
    sxx[iu] = upper
    sxx = sxx + np.triu(sxx, 1).T
    xbar = sx / n
    my = sy / n
    S = sxx - n * np.outer(xbar, xbar)
    S = (S + S.T) / 2.0
    c = sxy - n * xbar * my
    sst = 0.0 if constant else max(syy - n * my * my, 0.0)
    beta = nonnegative_quadratic_solve(S + alpha * np.eye(K), c)
    intercept = shift + my - float(xbar @ beta)
    sse = max(sst - 2.0 * float(beta @ c) + float(beta @ S @ beta), 0.0)
    if n < 2:
        r2 = None
    elif sst == 0.0:
        r2 = 1.0
    else:
        r2 = 1.0 - sse / sst
    return beta, intercept, r2, sst, sse, n


def solve_units(stats: DataFrame, unit: Sequence[str], alphas: Sequence[float]) -> DataFrame:
    """Solve every unit's non-negative ridge problem for each penalty in ``alphas``.

    Output: unit..., alpha, channels, beta (aligned with channels), intercept,
    r2, sst, sse, weight (number of periods, or summed weights).
    """
    alphas = [float(a) for a in alphas]
    unit = list(unit)
    key_fields = [stats.schema[c] for c in unit]
    schema = T.StructType(
        key_fields
        + [
            T.StructField("alpha", T.DoubleType()),
            T.StructField("channels", T.ArrayType(T.StringType())),
            T.StructField("beta", T.ArrayType(T.DoubleType())),
            T.StructField("intercept", T.DoubleType()),
            T.StructField("r2", T.DoubleType()),
            T.StructField("sst", T.DoubleType()),
            T.StructField("sse", T.DoubleType()),
            T.StructField("weight", T.DoubleType()),
        ]
    )

    def solve(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                channels = list(rec["channels"])
                m = np.asarray(rec["m"], dtype=float)
                for a in alphas:
                    beta, b0, r2, sst, sse, n = _solve_one(
                        m, len(channels), float(rec["y_shift"]), bool(rec["y_constant"]), a
                    )
                    out.append(
                        {**{c: rec[c] for c in unit}, "alpha": a, "channels": channels,
                         "beta": beta.tolist(), "intercept": b0, "r2": r2, "sst": sst,
                         "sse": sse, "weight": float(n)}
                    )
            yield pd.DataFrame(out, columns=schema.fieldNames())

    cols = [*unit, "m", "channels", "y_shift", "y_constant"]
    return stats.select(*cols).mapInPandas(solve, schema)


def predictions(design: DataFrame, solutions: DataFrame, unit: Sequence[str]) -> DataFrame:
    """Design rows with fitted = intercept + beta . x from the unit's solution."""
    sol = solutions.select(*unit, F.col("beta"), F.col("intercept"))
    joined = join_on(design, sol, unit)
    return joined.withColumn("fitted", F.col("intercept") + dot(F.col("x"), F.col("beta")))


@dataclass
class ResponseFit:
    """The fitted models of all segments.

    segments      keys..., channels, n_channels, n_periods, n_invalid_cells, fit_ok, ...
    solutions     keys..., channels, beta, intercept, r2 (fittable segments only)
    by            the segment key columns
    """

    segments: DataFrame
    solutions: DataFrame
    design: DataFrame
    by: tuple[str, ...]

    @property
    def coefficients(self) -> DataFrame:
        """(by..., channel, coefficient, intercept): one row per channel of a fitted segment."""
        k = keys(self.by)
        return drop_stand_in(
            self.solutions.select(
                *k, "intercept", F.explode(F.arrays_zip("channels", "beta")).alias("z")
            ).select(
                *k,
                F.col("z.channels").alias("channel"),
                F.col("z.beta").alias("coefficient"),
                "intercept",
            )
        )

    @property
    def status(self) -> DataFrame:
        """One row per segment with clean rows, failed ones included."""
        k = keys(self.by)
        sol = self.solutions.select(*k, "intercept", "r2")
        joined = join_on(self.segments, sol, k, how="left")
        return drop_stand_in(
            joined.select(
                *k,
                F.col("n_periods").cast("long"),
                F.col("n_channels").cast("long"),
                F.col("n_invalid_cells").cast("long"),
                "fit_ok",
                F.when(F.col("fit_ok"), F.col("intercept")).alias("intercept"),
                F.when(F.col("fit_ok") & (F.col("n_periods") >= 2), F.col("r2")).alias("r2"),
                F.when(F.col("n_invalid_cells") > 0, F.lit("invalid_log"))
                .when(F.col("n_periods") < 2, F.lit("single_period"))
                .otherwise(F.lit("ok"))
                .alias("status"),
            )
        )

    def residuals(self) -> DataFrame:
        """(by..., period, revenue, fitted, residual) for every period of a fitted segment."""
        k = keys(self.by)
        pred = predictions(self.design, self.solutions, k)
        return drop_stand_in(
            pred.select(
                *k,
                "period",
                "revenue",
                "fitted",
                (F.col("revenue") - F.col("fitted")).alias("residual"),
            )
        )


def fit_response_model(cells: DataFrame, by: Sequence[str] = ("brand",), alpha: float = DEFAULT_ALPHA) -> ResponseFit:
    """Fit every segment's response model from its cells."""
    k = keys(by)
    cells_k = cells if by else cells.withColumn(k[0], F.lit(0))
    periods, segments = segment_table(cells_k, k)
    design = design_rows(periods, segments, k)
    stats = sufficient_statistics(design, k)
    solutions = solve_units(stats, k, [alpha]).drop("alpha")
    return ResponseFit(segments=segments, solutions=solutions, design=design, by=tuple(by))
