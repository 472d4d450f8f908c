"""Pooled channel effects against slow alternation, and implausible costs against plain medians (numbers are made up)."""

import datetime as dt
import statistics

import numpy as np
import pytest
from spendplan.operators.nnls import nonnegative_quadratic_solve
from spendplan.operators.plausibility import implausible_costs
from spendplan.operators.pooling import pooled_channel_effects

CELLS = "brand string, region string, period date, channel string, total_spend double, total_revenue double"


def slow_pool(tables, strength):
    """(coefficients, intercepts) by fitting all segments and averaging, over and over."""
    mean = np.zeros(tables[0][0].shape[1])
    for _ in range(4000 if strength else 1):
        fits = []
        for x, z in tables:
            xc, zc = x - x.mean(axis=0), z - z.mean()
            fits.append(nonnegative_quadratic_solve(xc.T @ xc + (0.1 + strength) * np.eye(len(mean)), xc.T @ zc + strength * mean))
        mean = np.mean(fits, axis=0)
    return fits, [z.mean() - x.mean(axis=0) @ c for c, (x, z) in zip(fits, tables)]


def test_pooled_effects_match_slow_alternation(spark):
    draw, rows, tables, names = np.random.default_rng(3), [], [], [("a", "r"), ("a", None), (None, "r"), ("b", "s")]
    for (brand, region), weeks in zip(names, (40, 12, 7, 3)):
        spend = draw.uniform(0, 300, (weeks, 3)) * (draw.random((weeks, 3)) < 0.7)
        spend[:, 2] *= brand == "a"
        revenue = 200 + np.log1p(spend) @ [30, 5, 12] + draw.normal(size=weeks) * 10
        for week in range(weeks):
            day = dt.date(2024, 1, 1) + dt.timedelta(7 * week)
            rows += [(brand, region, day, c, float(s), float(revenue[week]) if c == "x" else 0.0) for c, s in zip("xyz", spend[week])]
        tables.append((np.log1p(spend), revenue / revenue.mean(), revenue.mean()))
    rows += [("credit", "r", dt.date(2024, 1, 1), "x", -1.0, 5.0), ("loss", "r", dt.date(2024, 1, 1), "x", 1.0, 0.0)]
    got = pooled_channel_effects(spark.createDataFrame(rows, CELLS), strengths=(0.0, 10.0, 100.0)).collect()
    assert len(got) == 12
    cuts = [len(z) - len(z) // 5 for _, z, _ in tables]

    def error(strength):
        fits = slow_pool([(x[:n], z[:n]) for (x, z, _), n in zip(tables, cuts)], strength)
        return sum(float(((z[n:] - d - x[n:] @ c) ** 2).sum()) for c, d, (x, z, _), n in zip(*fits, tables, cuts))

    best = min((0.0, 10.0, 100.0), key=error)
    fits = slow_pool([t[:2] for t in tables], best)
    by_key = {(r.brand, r.region, r.channel): r for r in got}
    for name, c, d, (_, _, scale) in zip(names, *fits, tables):
        own = [by_key[*name, channel] for channel in "xyz"]
        assert [r.coefficient for r in own] == pytest.approx(c * scale, rel=1e-6, abs=1e-7 * scale) and own[0].intercept == pytest.approx(d * scale)
        assert own[0].strength == best
    assert pooled_channel_effects(spark.createDataFrame([], CELLS)).count() == 0


def test_lines_far_from_the_median_are_found(spark):
    draw, rows = np.random.default_rng(6), []
    for i in range(900):
        brand, channel = [("a", "x"), (None, "x"), ("b", "y")][i % 3]
        rows.append((i, brand, channel, float(draw.lognormal(3, 1.5)), int(draw.integers(1, 2000))))
    rows += [(i, "even", "x", float(c), 1000) for i, c in enumerate((1, 2, 30, 40), 2000)] + [(i, "same", "x", 5.0, 1000) for i in range(3000, 3050)]
    odd = [(5000, "a", "x", 0.0, 5), (5001, "a", "x", 5.0, 0), (5002, "a", "x", None, 5), (5003, "a", "x", 5.0, None)]
    table = spark.createDataFrame(rows + odd, "record_id long, brand string, channel string, cost double, impressions long")
    price = {r[0]: 1000 * r[3] / r[4] for r in rows}
    typical = {k: statistics.median(price[r[0]] for r in rows if r[1:3] == k) for k in {r[1:3] for r in rows}}
    want = {r[0]: typical[r[1:3]] for r in rows if price[r[0]] > 10 * typical[r[1:3]] or price[r[0]] < typical[r[1:3]] / 10}
    got = {r.record_id: r.typical_cpm for r in implausible_costs(table).collect()}
    assert got == pytest.approx(want) and 2000 in got and typical["even", "x"] == 16.0
