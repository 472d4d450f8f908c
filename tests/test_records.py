"""Record versions, duplicates and late arrivals on hand-built lines (all made up)."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from spendplan.operators import records as R


def line(rid, cost, loaded, source="f.csv", date="2024-01-01", brand="Acme", roi="1.0", channel="Email"):
    return (rid, 7, brand, "North", date, channel, cost, roi, 1, 1, 1, None, source, loaded)


T0 = dt.datetime(2024, 1, 2, 8, 0, 0)
T1 = dt.datetime(2024, 3, 1, 8, 0, 0)


def test_duplicates_differ_in_nulls_and_where_fields_end(spark):
    made_up = [("a", "b1:c", None), ("ab", "1:c", None), ("a", None, "b"), ("a", "b", None), ("a", "", "b"), ("a", None, "b"), (None, "-", "b"), ("-", None, "b")]
    rows = spark.createDataFrame(made_up, "Source_File string, Notes string, Brand string")
    assert [tuple(r) for r in R.duplicate_records(rows).collect()] == [("a", 1, 1)]


def exchanged(df):
    """The parts of the plan before (below) and after its first exchange of rows."""
    after, _, before = df._jdf.queryExecution().executedPlan().toString().partition("Exchange hashpartitioning")
    return before, after
