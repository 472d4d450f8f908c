"""Approximate summaries stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

import pandas as pd

from spendplan import jobs


def _exact_clean(spark, folder):
    return jobs.clean_campaign_records(spark, folder).toPandas()


def test_quantiles_distinct_and_top_campaigns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    clean = _exact_clean(spark, folder)
    def key(df):
        return list(zip(df["brand"].fillna("\0"), df["channel"]))

    q = jobs.approx_cost_quantiles(spark, folder).toPandas()
    clean["k"] = key(clean)
    groups = {k: sorted(g["cost"]) for k, g in clean.groupby("k")}
    for row, k in zip(q.itertuples(), key(q)):
        costs = groups[k]
        n = len(costs)
        assert row.n_rows == n
        for qq, v in ((0.5, row.p50_cost), (0.9, row.p90_cost)):
            target = math.ceil(qq * n)
            positions = [i + 1 for i, c in enumerate(costs) if c == v]
            assert positions and min(abs(p - target) for p in positions) <= max(0.01 * n, 1)
    d = jobs.approx_distinct_campaigns(spark, folder).toPandas()
    exact = {k: g["campaign_id"].nunique() for k, g in clean.groupby("k")}
    for row, k in zip(d.itertuples(), key(d)):
        assert abs(row.campaigns - exact[k]) <= max(1, 0.05 * exact[k])
    top = jobs.approx_top_campaigns_by_spend(spark, folder).toPandas()
    spend = clean.assign(b=clean["brand"].fillna("\0")).groupby(["b", "campaign_id"])["cost"].sum()
    for b, s in spend.groupby(level=0):
        values = sorted(s.to_numpy(), reverse=True)
        v = values[min(9, len(values) - 1)]
        returned = top[top["brand"].fillna("\0") == b]
        assert len(returned) <= 10
        got_ids = set(returned["campaign_id"])
        for (_, cid), total in s.items():
            if total > 1.02 * v:
                assert cid in got_ids
            if total < 0.98 * v:
                assert cid not in got_ids
        for r in returned.itertuples():
            assert abs(r.spend_estimate - s[(b, r.campaign_id)]) <= 0.01 * abs(s[(b, r.campaign_id)])
    assert isinstance(top, pd.DataFrame)
