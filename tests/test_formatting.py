"""Report formats: exact half-even fixed point, money, cents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from spendplan.functions.formatting import fixed_text, money_text, round_cents


def _texts(spark, values, fn):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@pytest.mark.parametrize(
    "value,digits,text",
    [(0.0005, 3, "0.001"), (1.015, 2, "1.01"), (2.675, 2, "2.67"), (0.125, 2, "0.12"), (0.375, 2, "0.38"),
     (-0.125, 2, "-0.12"), (2.5, 0, "2"), (3.5, 0, "4"), (1234567.891, 2, "1234567.89"), (0.0, 3, "0.000")],
)
def test_fixed_text_matches_exact_rounding(spark, value, digits, text):
    assert _texts(spark, [value], lambda c: fixed_text(c, digits)) == [text]


def test_fixed_text_agrees_with_python_on_random_values(spark):
    rng = random.Random(7)
    values = [rng.uniform(-1e6, 1e6) for _ in range(300)] + [rng.randint(0, 10**6) / 1000 + 0.0005 for _ in range(300)]
    for digits in (2, 3):
        got = _texts(spark, values, lambda c: fixed_text(c, digits))
        assert got == [format(v, f".{digits}f") for v in values]


def test_money_text(spark):
    got = _texts(spark, [-1234.5, 1e6, 0.005, 1234567.125], money_text)
    assert got == ["$-1,234.50", "$1,000,000.00", "$0.01", "$1,234,567.12"]
    assert got == ["$" + format(v, ",.2f") for v in [-1234.5, 1e6, 0.005, 1234567.125]]


def test_round_cents_is_half_even_on_the_scaled_value(spark):
    got = _texts(spark, [1.005, 2.675, 0.125, 10.0 / 3], round_cents)
    assert got == [round(v * 100) / 100 for v in [1.005, 2.675, 0.125, 10.0 / 3]]
