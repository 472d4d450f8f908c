"""Breaks, saturation curves, launch effects and attribution against exhaustive or plain computations (numbers are made up)."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from spendplan.operators.attribution import attribute_conversions
from spendplan.operators.breaks import best_spans, response_breaks, span_fits
from spendplan.operators.carryover import fit_at
from spendplan.operators.launch_effect import mix_weights, regional_launch_effect
from spendplan.operators.saturation import STARTS, fit_curves, plan_saturating_spend, split_spend

CELLS = "brand string, region string, period date, channel string, total_spend double, total_revenue double"
MONDAY = dt.date(2023, 1, 2)


@pytest.mark.parametrize("seed", range(6))
def test_spans_are_the_cheapest_of_all_cuts(seed):
    draw = np.random.default_rng(seed)
    months = int(draw.integers(4, 15))
    month = np.sort(draw.integers(0, months, 60))
    month[[0, -1]] = 0, months - 1
    x = draw.uniform(0, 8, (60, 2))
    y = 1e6 + np.where(month < months // 2, x @ [500, 20], x @ [10, 300]) + draw.normal(size=60) * 20
    price = 0.05 * float(((y - y.mean()) ** 2).sum())

    def total(cuts):
        spans = list(zip((0, *cuts), (*cuts, months)))
        if len(spans) > 1 and min(b - a for a, b in spans) < 3:
            return np.inf
        inside = [(month >= a) & (month < b) for a, b in spans]
        return sum(fit_at(x[own], y[own], 0.1)[0] + price if own.any() else np.inf for own in inside)

    want = min((c for n in range(months // 3 + 1) for c in combinations(range(1, months), n)), key=total)
    fit = span_fits(x, y, month, 0.1)
    got = best_spans(fit, months, price, least=3)
    assert tuple(a for a, _ in got[1:]) == want
    own = (month >= got[0][0]) & (month < got[0][1])
    loss, beta, intercept, _ = fit_at(x[own], y[own], 0.1)
    assert fit(*got[0])[0] == pytest.approx(loss, rel=1e-6) and fit(*got[0])[1] == pytest.approx(beta, rel=1e-6, abs=1e-6) and fit(*got[0])[2] == pytest.approx(intercept)


def test_a_planted_break_is_found(spark):
    draw, rows = np.random.default_rng(1), []
    for week in range(104):
        day, spend = MONDAY + dt.timedelta(7 * week), float(draw.uniform(10, 5000))
        rows.append((None, "r", day, "x", spend, float((100 if day < dt.date(2024, 2, 1) else 900) * np.log1p(spend) + draw.normal())))
        rows.append(("short", "r", day, "x", spend, 5.0) if week < 5 else ("credit", "r", day, "x", -2.0, 5.0))
    got = response_breaks(spark.createDataFrame(rows, CELLS)).collect()
    spans = {(r.brand, r.span): (r.first_month, r.last_month, round(r.coefficient / 100)) for r in got}
    assert spans == {(None, 1): (dt.date(2023, 1, 1), dt.date(2024, 1, 1), 1), (None, 2): (dt.date(2024, 2, 1), dt.date(2024, 12, 1), 9),
                     ("short", 1): (dt.date(2023, 1, 1), dt.date(2023, 1, 1), 0)}


@pytest.mark.parametrize("seed", range(5))
def test_curves_fit_at_least_as_well_as_their_starts(seed):
    draw = np.random.default_rng(seed)
    spend = draw.uniform(0, 1000, (90, 3)) * (draw.random((90, 3)) < 0.8)
    half, ceiling = draw.uniform(50, 900, 3), draw.uniform(1e3, 1e5, 3)
    revenue = 500 + spend / (spend + half) @ ceiling
    got_half, got_ceiling, _, _ = fit_curves(spend, revenue)
    usual = np.array([s[s > 0].mean() for s in spend.T])
    loss = fit_at(spend / (spend + got_half), revenue, 0.1)[0]
    assert loss <= min(fit_at(spend / (spend + f * usual), revenue, 0.1)[0] for f in STARTS) and (got_half > 0).all()
    free_half, free_ceiling, intercept, r2 = fit_curves(spend, revenue, 1e-9)  # the usual penalty lowers the ceilings
    assert r2 > 0.99999 and free_half == pytest.approx(half, rel=0.02) and free_ceiling == pytest.approx(ceiling, rel=0.02) and intercept == pytest.approx(500, abs=0.01 * ceiling.max())
    split = split_spend(got_half, got_ceiling, 700.0)
    assert split.sum() == pytest.approx(700) and (split >= 0).all()
    for _ in range(200):
        other = np.maximum(split + draw.normal(size=3) * 30, 0)
        other *= 700 / other.sum()
        assert (got_ceiling * other / (other + got_half)).sum() <= (got_ceiling * split / (split + got_half)).sum() * (1 + 1e-12)


def test_saturating_plan_of_odd_segments(spark):
    rows = [("one", "r", MONDAY, "x", 5.0, 9.0), (None, "r", MONDAY, "x", -5.0, 9.0), (None, "r", MONDAY + dt.timedelta(7), "y", 4.0, 9.0)]
    got = {(r.brand, r.channel): r for r in plan_saturating_spend(spark.createDataFrame(rows, CELLS)).collect()}
    assert got["one", "x"].r2 is None and got["one", "x"].recommended_spend == 5.0
    assert [got[None, c].avg_weekly_spend for c in "xy"] == [0.0, 2.0] and [got[None, c].recommended_spend for c in "xy"] == [1.0, 1.0]


def test_weights_are_the_best_mix():
    draw = np.random.default_rng(4)
    for scale in (1.0, 1e6):
        others, own = draw.uniform(0, scale, (26, 3)), draw.uniform(0, scale, 26)
        weights = mix_weights(own, others)
        assert weights.sum() == pytest.approx(1) and (weights >= 0).all()

        def loss(w):
            return float(((own - others @ w) ** 2).sum() + 0.001 * (1 + (others**2).sum()) * (w @ w))

        assert loss(weights) <= min(loss(w) for w in draw.dirichlet(np.ones(3), 3000)) + 1e-9 * loss(weights)


def test_a_planted_launch_effect_is_recovered(spark):
    draw, rows = np.random.default_rng(5), []
    for week in range(60):
        level = draw.uniform(1000, 2000, 5)
        launch = 0.5 * level[0] + 0.5 * level[1] + (400 if 40 <= week < 50 else 0)
        for region, revenue in zip("abcdeR", [*level, launch]):
            rows.append(("B", region, MONDAY + dt.timedelta(7 * week), "x", 1.0, float(revenue)))
    rows += [("two", region, MONDAY, "x", 1.0, 1.0) for region in "ab"] + [("B", None, MONDAY, "x", 1.0, 1e9)]
    day = [MONDAY + dt.timedelta(7 * w + 3) for w in range(80)]
    campaigns = [(1, "B", "R", "launch", day[40], day[49]), (2, "B", "R", "launch", day[59], None), (3, "B", "R", "launch", day[25], day[30]), (4, "B", "R", "launch", day[60], None),
                 (5, "two", "a", "launch", day[40], None), (6, "B", "R", None, day[40], None), (7, "B", "new", "launch", day[40], day[41])]
    table = spark.createDataFrame(campaigns, "campaign_id long, brand string, region string, objective string, start_date date, end_date date")
    got = {r.campaign_id: r for r in regional_launch_effect(spark.createDataFrame(rows, CELLS), table).collect()}
    assert set(got) == {1, 2, 7} and got[7].revenue == 0 and got[7].expected_revenue > 0
    assert got[1].effect == pytest.approx(4000, rel=0.1) and got[1].p_value == pytest.approx(1 / 6)
    assert got[1].effect == pytest.approx(got[1].revenue - got[1].expected_revenue)


def test_attribution_matches_plain_journeys(spark):
    draw = random.Random(7)
    start = dt.datetime(2024, 1, 1)
    rows = [(i, start + dt.timedelta(hours=draw.randint(0, 400)), draw.choice([1, 1, 1, 2, 3]), draw.choice(["ad", "mail", "shop", "purchase"])) for i in range(600)]
    table = spark.createDataFrame([*rows, rows[0], (1, None, 1, "ad"), (1, start, None, "ad"), (1, start, 1, None)], "event_id long, ts timestamp, user_id long, event_type string")
    journeys, by_user = [], defaultdict(list)
    for event_id, ts, user, kind in sorted(rows, key=lambda r: (r[1], r[0], r[3])):
        by_user[user].append(kind)
    for kinds in by_user.values():
        parts = " ".join(kinds).split("purchase")
        journeys += [[*p.split(), "won"] for p in parts[:-1] if p.split()] + [[*parts[-1].split(), "lost"]] * bool(parts[-1].split())
    steps = Counter(pair for j in journeys for pair in zip(["start", *j], j))

    def chance(without=None):
        now, won = {"start": 1.0}, 0.0
        for _ in range(400):
            after = Counter()
            for state, share in now.items():
                total = sum(n for (a, _), n in steps.items() if a == state)
                for (a, b), n in steps.items():
                    if a == state and b != without:
                        after[b] += share * n / total
            won += after.pop("won", 0)
            after.pop("lost", None)
            now = after
        return won

    got = {r.channel: r for r in attribute_conversions(table).collect()}
    effects = {c: 1 - chance(c) / chance() for c in ("ad", "mail", "shop")}
    converting = sum(j[-1] == "won" for j in journeys)
    assert {c: r.removal_effect for c, r in got.items()} == pytest.approx(effects)
    assert {c: r.conversions for c, r in got.items()} == pytest.approx({c: converting * e / sum(effects.values()) for c, e in effects.items()})
    assert {c: r.touches for c, r in got.items()} == Counter(k for j in journeys for k in j[:-1])
    nothing = attribute_conversions(table.where("event_type = 'ad'")).collect()
    assert [(r.touches > 0, r.removal_effect, r.conversions) for r in nothing] == [(True, 0.0, 0.0)] and attribute_conversions(table.limit(0)).count() == 0
