"""Landing export files and streaming records, checked against batch results.

All rows here are made up for the tests, including the deliberately awkward
text (quotes, commas, line breaks, empty strings).
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from spendplan.operators.history import channel_period_totals
from spendplan.streaming.changelog import latest_rows


def _folder(scratch, name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir=scratch)


def test_latest_numbers_are_chosen_without_sorting(spark):
    log = spark.createDataFrame([("a", 1.0, 5, 0), ("a", None, 7, 2), (None, 2.0, 1, 1), ("a", 3.0, 6, 1)],
                                "brand string, spend double, n_rows long, batch_id int")
    latest = latest_rows(log, ["brand"])
    assert {tuple(r) for r in latest.collect()} == {("a", None, 7), (None, 2.0, 1)}
    assert "SortAggregate" not in latest._jdf.queryExecution().toString()
