"""Out-of-sample checks, penalty choice, drift and uncertainty of the model.

All of them reuse the distributed fit of ``model``: a *fitting unit* is a
segment together with a subset of its periods (a training split, a fold
complement, a trailing window, a bootstrap replicate). Period rows are
tagged or exploded into units, their moment vectors are summed per unit on
the JVM, and only one O(K^2) row per unit reaches the NumPy solve.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendplan.config import DEFAULT_ALPHA
from spendplan.operators.model import (
    design_rows,
    dot,
    segment_table,
    solve_units,
    sufficient_statistics,
)
from spendplan.operators.lineage import materialize
from spendplan.operators.segments import drop_stand_in, join_on, keys, with_keys


def period_positions(design: DataFrame, k: Sequence[str]) -> DataFrame:
    """Add ``pos`` (0-based rank of the period within its segment) and ``n_total``.

    Ranked in two steps so no task sorts a whole segment: periods are counted
    per calendar day (a window over at most one row per day), then ranked
    within their day.
    """
    k = list(k)
    with_day = design.withColumn("_day", F.to_date("period"))
    days = with_day.groupBy(*k, "_day").agg(F.count(F.lit(1)).alias("_n_day"))
    by_day = Window.partitionBy(*k).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.coalesce(F.sum("_n_day").over(by_day), F.lit(0))).withColumn(
        "n_total", F.sum("_n_day").over(Window.partitionBy(*k))
    )
    within = Window.partitionBy(*k, "_day").orderBy("period")
    ranked = with_day.withColumn("_in_day", F.row_number().over(within) - 1)
    joined = join_on(ranked, days.select(*k, "_day", "_before", "n_total"), [*k, "_day"], null_safe=k)
    return joined.withColumn("pos", (F.col("_before") + F.col("_in_day")).cast("long")).drop(
        "_day", "_in_day", "_before"
    )


def _design(cells: DataFrame, by: Sequence[str]) -> tuple[DataFrame, DataFrame, list[str]]:
    k = keys(by)
    cells_k = with_keys(cells, by)
    periods, segments = segment_table(cells_k, k)
    return design_rows(periods, segments, k), segments, k


def _r2(sse, sst):
    return F.when(sst > 0, F.lit(1.0) - sse / sst)


def holdout_r2(cells: DataFrame, by: Sequence[str] = ("brand",), alpha: float = DEFAULT_ALPHA,
               test_share: int = 5) -> DataFrame:
    """Fit on each segment's earlier periods, score on its latest 1/test_share of periods."""
    design, _, k = _design(cells, by)
    pos = period_positions(design, k)
    n_test = F.floor(F.col("n_total") / test_share)
    tagged = materialize(pos.withColumn("is_test", F.col("pos") >= F.col("n_total") - n_test))
    train = tagged.filter(~F.col("is_test"))
    sol = solve_units(sufficient_statistics(train, k), k, [alpha]).select(*k, "beta", "intercept")
    pred = join_on(tagged, sol, k).withColumn("fitted", F.col("intercept") + dot(F.col("x"), F.col("beta")))
    err = F.pow(F.col("revenue") - F.col("fitted"), 2)

    def part(flag):
        return F.when(F.col("is_test") == flag, F.col("revenue"))

    scores = pred.groupBy(*k).agg(
        F.count(F.when(~F.col("is_test"), F.lit(1))).alias("n_train"),
        F.count(F.when(F.col("is_test"), F.lit(1))).alias("n_test"),
        F.sum(F.when(~F.col("is_test"), err)).alias("_sse_train"),
        F.sum(F.when(F.col("is_test"), err)).alias("_sse_test"),
        (F.var_pop(part(False)) * F.count(part(False))).alias("_sst_train"),
        (F.var_pop(part(True)) * F.count(part(True))).alias("_sst_test"),
    )
    return drop_stand_in(
        scores.filter((F.col("n_train") >= 2) & (F.col("n_test") >= 2)).select(
            *k,
            F.col("n_train").cast("long"),
            F.col("n_test").cast("long"),
            _r2(F.col("_sse_train"), F.col("_sst_train")).alias("train_r2"),
            _r2(F.col("_sse_test"), F.col("_sst_test")).alias("test_r2"),
        )
    )


ALPHA_GRID = (0.01, 0.1, 1.0, 10.0, 100.0)  # ridge penalties compared by cross-validation
N_FOLDS = 5


def alpha_cross_validation(cells: DataFrame, by: Sequence[str] = ("brand",),
                           alphas: Sequence[float] = ALPHA_GRID, folds: int = N_FOLDS) -> DataFrame:
    """Blocked, time-ordered cross-validated error of each ridge penalty per segment."""
    design, _, k = _design(cells, by)
    pos = period_positions(design, k).filter(F.col("n_total") >= folds)
    pos = materialize(pos.withColumn("fold", F.floor(F.lit(folds) * F.col("pos") / F.col("n_total")).cast("int")))
    # every period trains the folds it is not in
    train = pos.withColumn(
        "train_fold",
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda f: f != F.col("fold"))),
    )
    sol = solve_units(sufficient_statistics(train, [*k, "train_fold"]), [*k, "train_fold"], alphas)
    sol = sol.select(*k, F.col("train_fold").alias("fold"), "alpha", "beta", "intercept")
    held = join_on(pos, sol, [*k, "fold"], null_safe=k)
    err = F.pow(F.col("revenue") - (F.col("intercept") + dot(F.col("x"), F.col("beta"))), 2)
    cv = held.groupBy(*k, "alpha").agg((F.sum(err) / F.first("n_total")).alias("cv_mse"))
    best = Window.partitionBy(*k).orderBy(F.asc("cv_mse"), F.asc("alpha"))
    return drop_stand_in(
        cv.withColumn("best", F.row_number().over(best) == 1).select(*k, "alpha", "cv_mse", "best")
    )


WINDOW_DAYS = 365  # trailing window of the drift refits, end day included


def quarter_end(day, quarters_later: int = 0):
    """Last day of the calendar quarter ``quarters_later`` quarters after ``day``'s."""
    return F.last_day(F.add_months(F.trunc(day, "quarter"), 2 + 3 * quarters_later))


def rolling_coefficients(cells: DataFrame, by: Sequence[str] = ("brand",), alpha: float = DEFAULT_ALPHA,
                         window_days: int = WINDOW_DAYS) -> DataFrame:
    """Coefficients refitted at every quarter end on the trailing ``window_days`` days.

    Each cell is copied to the (at most five) quarter-end windows holding its
    day; a (segment, window_end) pair is then fitted as a segment of its own,
    with the grid rebuilt inside the window.
    """
    from spendplan.operators.model import fit_response_model

    k = keys(by)
    c = with_keys(cells, by).withColumn("_day", F.to_date("period"))
    last = c.groupBy(*k).agg(quarter_end(F.max("_day"), 0).alias("_last_end"))
    c = join_on(c, last, k)
    span = math.ceil(window_days / 90) + 1
    ends = F.filter(
        F.array(*[quarter_end(F.col("_day"), q) for q in range(span)]),
        lambda e: (F.date_diff(e, F.col("_day")) <= window_days - 1) & (e <= F.col("_last_end")),
    )
    windowed = c.withColumn("window_end", F.explode(ends)).drop("_day", "_last_end")
    unit = [*k, "window_end"]
    fit = fit_response_model(materialize(windowed), unit, alpha)
    fit.solutions = materialize(fit.solutions)
    coefs = fit.coefficients
    sizes = fit.status.filter(F.col("fit_ok") & (F.col("n_periods") >= 2)).select(*unit, "n_periods")
    out = join_on(coefs, sizes, unit)
    return drop_stand_in(out.select(*unit, "channel", "coefficient", "intercept", "n_periods"))


N_REPLICATES = 200  # bootstrap refits per segment
PERIODS_TOGETHER = 20_000  # about so many periods of a segment are resampled in one task
INTERVAL = (0.025, 0.975)  # two-sided 95 % percentile interval


def side_by_side(design: DataFrame, k: Sequence[str], periods: int = PERIODS_TOGETHER) -> DataFrame:
    """The same rows with a segment's periods next to each other, those of a long segment in several tasks.

    Sums of a segment then leave one task or a few, not every one.
    """
    sizes = design.groupBy(*k).agg(F.ceil(F.count(F.lit(1)) / periods).alias("_parts"))
    parted = join_on(design, sizes, k).withColumn("_part", F.pmod(F.xxhash64("period"), F.col("_parts")))
    return parted.repartition(*k, "_part").sortWithinPartitions(*k, "_part").drop("_part", "_parts")


def bootstrap_coefficient_intervals(cells: DataFrame, by: Sequence[str] = ("brand",), alpha: float = DEFAULT_ALPHA,
                                    replicates: int = N_REPLICATES, seed: int = 17,
                                    interval: tuple[float, float] = INTERVAL) -> DataFrame:
    """Percentile intervals of each channel coefficient from Poisson-bootstrap refits.

    Resampling periods with replacement is done the distributed way (the
    Poisson bootstrap): every (period, replicate) gets an independent
    Poisson(1) multiplicity derived from a hash of its keys, used as a weight
    in the replicate's moment sums. The same seed gives the same intervals on
    any partitioning.
    """
    design, _, k = _design(cells, by)
    design = materialize(design)
    unit = [*k, "replicate"]
    stats = sufficient_statistics(side_by_side(design, k), k, replicates=replicates, seed=seed)
    sol = solve_units(stats, unit, [alpha])
    draws = sol.select(*k, "replicate", F.explode(F.arrays_zip("channels", "beta")).alias("z")).select(
        *k, F.col("z.channels").alias("channel"), F.col("z.beta").alias("coefficient")
    )
    lo, hi = interval
    base = solve_units(sufficient_statistics(design, k), k, [alpha])
    point = base.select(*k, F.explode(F.arrays_zip("channels", "beta")).alias("z")).select(
        *k, F.col("z.channels").alias("channel"), F.col("z.beta").alias("coefficient")
    )
    spread = draws.groupBy(*k, "channel").agg(
        F.percentile("coefficient", F.array(F.lit(lo), F.lit(hi))).alias("_q"),
        F.stddev_samp("coefficient").alias("std_error"),
        F.count(F.lit(1)).alias("n_replicates"),
    )
    out = join_on(point, spread, [*k, "channel"], null_safe=k)
    return drop_stand_in(
        out.select(
            *k,
            "channel",
            "coefficient",
            F.col("_q")[0].alias("lower"),
            F.col("_q")[1].alias("upper"),
            "std_error",
            F.col("n_replicates").cast("long"),
        )
    )
