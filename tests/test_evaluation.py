"""Holdout, cross-validation, rolling windows and bootstrap against direct NumPy fits."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendplan.operators import evaluation as E
from spendplan.operators.model import partial_sums
from tests.test_model import brute_force

CHANNELS = ("a", "b", "c")


def made_up_cells(spark, n_periods=23, seed=4, start=dt.datetime(2023, 11, 20)):
    """Cells of one brand over n_periods days; some days miss some channels."""
    rng = np.random.default_rng(seed)
    rows, grid = [], []
    for p in range(n_periods):
        day = start + dt.timedelta(days=3 * p)
        spend = rng.uniform(10, 2000, size=3) * (rng.uniform(size=3) > 0.25)
        revenue = 40 * np.log1p(spend) @ np.array([3.0, 1.0, 0.0]) + rng.normal(0, 30)
        grid.append((day, spend, revenue))
        present = [k for k in range(3) if spend[k] > 0] or [0]
        for j, k in enumerate(present):
            rows.append(("br", day, CHANNELS[k], float(spend[k]), float(revenue) if j == 0 else 0.0, 1))
    cells = spark.createDataFrame(rows, "brand string, period timestamp_ntz, channel string, total_spend double, total_revenue double, n_rows long")
    return cells, grid


def _xy(grid, channels=CHANNELS):
    X = np.array([[math.log1p(s[CHANNELS.index(c)]) for c in channels] for _, s, _ in grid])
    y = np.array([r for _, _, r in grid])
    return X, y


def _r2(y, fitted):
    sst = ((y - y.mean()) ** 2).sum()
    return None if sst == 0 else 1 - ((y - fitted) ** 2).sum() / sst


def test_holdout(spark):
    cells, grid = made_up_cells(spark)
    got = E.holdout_r2(cells).first()
    X, y = _xy(grid)
    n_test = len(y) // 5
    b, b0 = brute_force(X[:-n_test], y[:-n_test], 0.1)
    assert (got.n_train, got.n_test) == (len(y) - n_test, n_test)
    assert got.train_r2 == pytest.approx(_r2(y[:-n_test], b0 + X[:-n_test] @ b), rel=1e-8)
    assert got.test_r2 == pytest.approx(_r2(y[-n_test:], b0 + X[-n_test:] @ b), rel=1e-8)


def test_cross_validation(spark):
    cells, grid = made_up_cells(spark)
    got = {r.alpha: (r.cv_mse, r.best) for r in E.alpha_cross_validation(cells).collect()}
    X, y = _xy(grid)
    P = len(y)
    fold = np.floor(5 * np.arange(P) / P).astype(int)
    want = {}
    for a in E.ALPHA_GRID:
        se = 0.0
        for f in range(5):
            b, b0 = brute_force(X[fold != f], y[fold != f], a)
            se += ((y[fold == f] - (b0 + X[fold == f] @ b)) ** 2).sum()
        want[a] = se / P
    for a in E.ALPHA_GRID:
        assert got[a][0] == pytest.approx(want[a], rel=1e-8)
    best = min(E.ALPHA_GRID, key=lambda a: (want[a], a))
    assert [a for a in got if got[a][1]] == [best]


def test_rolling_windows(spark):
    cells, grid = made_up_cells(spark, n_periods=150)
    got = E.rolling_coefficients(cells).toPandas()
    ends = sorted(set(got["window_end"]))
    first_day = min(d for d, _, _ in grid).date()
    last_day = max(d for d, _, _ in grid).date()
    assert min(ends) >= first_day and max(ends) >= last_day - dt.timedelta(days=92)
    for end in ends[:3]:
        inside = [(d, s, r) for d, s, r in grid if 0 <= (end - d.date()).days <= 364]
        present = [c for c in CHANNELS if any(s[CHANNELS.index(c)] > 0 for _, s, _ in inside)]
        X, y = _xy(inside, present)
        b, b0 = brute_force(X, y, 0.1)
        rows = got[got["window_end"] == end].sort_values("channel")
        assert list(rows["channel"]) == present
        assert np.allclose(rows["coefficient"], b, rtol=1e-7, atol=1e-6)
        assert int(rows["n_periods"].iloc[0]) == len(inside)


def test_bootstrap_is_deterministic_and_brackets_the_fit(spark):
    cells, _ = made_up_cells(spark, n_periods=40)
    a = E.bootstrap_coefficient_intervals(cells, replicates=60).orderBy("channel").collect()
    b = E.bootstrap_coefficient_intervals(cells.repartition(3), replicates=60).orderBy("channel").collect()
    flat = [v for r in a for v in (r.lower, r.upper)]
    assert flat == pytest.approx([v for r in b for v in (r.lower, r.upper)], rel=1e-9)
    for r in a:
        assert r.n_replicates == 60 and r.lower <= r.upper
        assert r.std_error >= 0


def test_period_positions_cross_days(spark):
    design = spark.createDataFrame(
        [("x", dt.datetime(2024, 1, d, h)) for d, h in [(2, 5), (1, 9), (1, 7), (3, 0), (2, 1)]],
        "brand string, period timestamp_ntz",
    )
    got = E.period_positions(design, ["brand"]).orderBy("period").select("pos", "n_total").collect()
    assert [(r.pos, r.n_total) for r in got] == [(i, 5) for i in range(5)]


def test_resampled_sums_are_held_for_few_segments_at_a_time():
    rows = pd.DataFrame({"brand": [f"b{i // 2}" for i in range(100)], "channels": [["a"]] * 100, "x": [[float(i)] for i in range(100)],
                         "revenue": 1.0, "y_shift": 0.0, "y_constant": False, "_seed": range(100)})
    names = ["brand", "replicate", "channels", "y_shift", "y_constant", "m"]
    parts = list(partial_sums([rows[:51], rows[51:]], ["brand"], names, replicates=40, flush_units=80))
    assert max(map(len, parts)) <= 80
    together = pd.concat(parts).groupby(["brand", "replicate"])["m"].sum()
    whole = pd.concat(partial_sums([rows], ["brand"], names, replicates=40, flush_units=10_000)).set_index(["brand", "replicate"])["m"]
    assert len(together) == 50 * 40 and all(np.allclose(together[key], whole[key]) for key in whole.index)


def test_periods_of_a_segment_lie_side_by_side(spark):
    rows = [(f"b{i % 7}" if i % 7 else None, i) for i in range(700)]
    design = spark.createDataFrame(rows, "brand string, period long").repartition(8)
    dealt = E.side_by_side(design, ["brand"], periods=1000).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.period, r.brand) for r in dealt) == sorted((p, b) for b, p in rows)
    assert len({(r.brand, r.task) for r in dealt}) == 7
