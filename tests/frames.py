"""Helpers to compare query results with reference results as unordered tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("campaign_records", "budget_scenarios", "campaigns", "spend_plans")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _normal(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = [tuple(_normal(v) for v in r) for r in df[list(columns)].itertuples(index=False, name=None)]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, columns, keys=None, rel=1e-9):
    """Rows of ``got`` and ``want`` agree as multisets (doubles to ``rel``)."""
    assert list(got.columns) == list(columns), (list(got.columns), list(columns))
    assert len(got) == len(want), (len(got), len(want))
    if keys:
        g = {tuple(_normal(v) for v in k): r for k, r in zip(got[list(keys)].itertuples(index=False, name=None),
                                                             got[list(columns)].itertuples(index=False, name=None))}
        w = {tuple(_normal(v) for v in k): r for k, r in zip(want[list(keys)].itertuples(index=False, name=None),
                                                             want[list(columns)].itertuples(index=False, name=None))}
        assert set(g) == set(w), sorted(set(g) ^ set(w), key=str)[:5]
        for k in g:
            for c, a, b in zip(columns, g[k], w[k]):
                assert _close(_normal(a), _normal(b), rel), (k, c, a, b)
        return
    for a_row, b_row in zip(rows(got, columns), rows(want, columns)):
        for c, a, b in zip(columns, a_row, b_row):
            assert _close(a, b, rel), (c, a_row, b_row)
