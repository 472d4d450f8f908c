"""Reading the export text: missing tokens, currency, ROI, dates, revenue."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from spendplan.config import MISSING_TOKENS
from spendplan.functions.parsing import cost_text_to_number, is_missing, parse_period, read_decimal, revenue_from
from spendplan.operators.cleaning import parse_acquisition_cost


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("token", MISSING_TOKENS)
def test_every_token_is_missing(spark, token):
    assert _one(spark, is_missing, token) is True


@pytest.mark.parametrize("text", [" NA", "na", "NA ", "n.a.", "-", "0"])
def test_near_tokens_are_not_missing(spark, text):
    assert _one(spark, is_missing, text) is False


@pytest.mark.parametrize(
    "text,value",
    [
        ("-$1,234.50", -1234.5),
        ("$1,000.00", 1000.0),
        ("1.234,56", 1.23456),
        ("250", 250.0),
        ("1234.5", 1234.5),
        ("-$40.00", -40.0),
        (" $5 ", 5.0),
        ("$ 7.5", 7.5),
        ("1e3", 1000.0),
        (".5", 0.5),
        ("+2", 2.0),
        ("€12.00", None),
        ("(45.00)", None),
        ("USD 80", None),
        (" NA", None),
        ("$", None),
        ("1_000", None),
        ("12d", None),
        ("0x10", None),
        ("inf", None),
        ("5\n", 5.0),
    ],
)
def test_cost_text(spark, text, value):
    assert _one(spark, cost_text_to_number, text) == value


@pytest.mark.parametrize("text,value", [("2.00", 2.0), ("-3", -3.0), ("135%", None), ("1,5", None), ("high", None)])
def test_roi_text(spark, text, value):
    assert _one(spark, read_decimal, text) == value


@pytest.mark.parametrize(
    "text,value",
    [
        ("2024-03-05", datetime.datetime(2024, 3, 5)),
        ("2024-03-05 14:07:31", datetime.datetime(2024, 3, 5, 14, 7, 31)),
        ("2024-02-29", datetime.datetime(2024, 2, 29)),
        ("2024-02-30", None),
        ("2023-02-29", None),
        ("2024-03-05 24:00:00", None),
        ("05/03/2024", None),
        ("20240305", None),
        ("2024-3-5", None),
        (" 2024-03-05", None),
        ("2024-03-05\n", None),
        ("2024-03-05T10:00:00", None),
        ("TBD", None),
        ("NaT", None),
    ],
)
def test_period(spark, text, value):
    assert _one(spark, parse_period, text) == value


def test_revenue_floor_and_missing_roi(spark):
    df = spark.createDataFrame([(100.0, 2.0), (100.0, -3.0), (100.0, -1.0), (100.0, None)], "c double, r double")
    got = [r[0] for r in df.select(revenue_from("c", "r")).collect()]
    assert got == [300.0, 0.0, 0.0, None]


def test_typed_input_reads_like_text(spark):
    df = spark.createDataFrame([(1234.5, 2.0)], "c double, r double")
    assert df.select(cost_text_to_number("c"), read_decimal("r")).first() == (1234.5, 2.0)
