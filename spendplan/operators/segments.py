"""Segment keys and null-safe joins.

Every operator takes the segment key columns ``by`` (brand, region, ...).
A null key is a value of its own (unattributed spend is one segment), so
joins on segment keys use null-safe equality. ``by=()`` means one segment;
internally a constant key column stands in, so windows and joins keep a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE = "_whole_"  # stand-in key column for the unsegmented case


def keys(by: Sequence[str]) -> list[str]:
    """Key columns to group on: ``by`` itself, or the stand-in column."""
    return list(by) if by else [WHOLE]


def with_keys(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the stand-in key column when ``by`` is empty."""
    return df if by else df.withColumn(WHOLE, F.lit(0))


def drop_stand_in(df: DataFrame) -> DataFrame:
    return df.drop(WHOLE) if WHOLE in df.columns else df


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: Sequence[str] | None = None,
) -> DataFrame:
    """Equi-join on the columns ``on``, where nulls in ``null_safe`` match nulls.

    The result keeps one copy of each key column (coalesced for outer joins),
    like ``left.join(right, on, how)`` does.
    """
    on = list(on)
    null_safe = set(on if null_safe is None else null_safe)
    renamed = {k: f"__right_{k}" for k in on}
    r = right.select(
        *[F.col(k).alias(renamed[k]) for k in on],
        *[c for c in right.columns if c not in on],
    )
    conds: list[Column] = []
    for k in on:
        if k in null_safe:
            conds.append(left[k].eqNullSafe(r[renamed[k]]))
        else:
            conds.append(left[k] == r[renamed[k]])
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    joined = left.join(r, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    if how in ("right", "right_outer", "rightouter"):
        exprs = [F.col(renamed[k]).alias(k) for k in on]
    elif how in ("full", "outer", "full_outer", "fullouter"):
        exprs = [F.coalesce(left[k], F.col(renamed[k])).alias(k) for k in on]
    else:
        exprs = [left[k] for k in on]
    rest_left = [left[c] for c in left.columns if c not in on]
    rest_right = [F.col(c) for c in r.columns if c not in renamed.values()]
    return joined.select(*exprs, *rest_left, *rest_right)
