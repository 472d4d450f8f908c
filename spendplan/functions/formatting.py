"""Text and rounding formats of the planning report.

Fixed-point text is rounded half-even on the *exact* binary value of the
double, as ``format(x, ',.2f')`` does in Python. Spark's ``format_number``
rounds the shortest decimal form instead (0.0005 becomes 0.000 although the
double lies just above the tie), so the rounding step is done here with an
error-free product, in plain column arithmetic that stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1, Dekker's splitting constant for doubles


def _split(a: Column) -> tuple[Column, Column]:
    c = F.lit(_SPLITTER) * a
    hi = c - (c - a)
    return hi, a - hi


def _two_product(a: Column, b: float) -> tuple[Column, Column]:
    """p = fl(a*b) and the exact rounding error e, so that a*b = p + e."""
    bc = F.lit(float(b))
    p = a * bc
    a_hi, a_lo = _split(a)
    b_hi, b_lo = _split(bc)
    err = ((a_hi * b_hi - p) + a_hi * b_lo + a_lo * b_hi) + a_lo * b_lo
    return p, err


def round_half_even_exact(x: Column, digits: int) -> Column:
    """Round x to ``digits`` decimals, half to even on the exact value.

    Returns a decimal(38, digits) column, so later text formatting is exact.
    """
    scale = 10.0**digits
    p, err = _two_product(x, scale)
    fl = F.floor(p).cast("double")
    frac = p - fl
    odd = F.pmod(fl, F.lit(2.0)) == 1.0
    up = (frac > 0.5) | ((frac == 0.5) & ((err > 0) | ((err == 0) & odd)))
    units = fl + F.when(up, F.lit(1.0)).otherwise(F.lit(0.0))
    return (units.cast("decimal(38,0)") / F.lit(scale).cast("decimal(38,0)")).cast(
        f"decimal(38,{digits})"
    )


def fixed_text(x: Column, digits: int, grouping: bool = False) -> Column:
    """x as text with exactly ``digits`` decimals; commas between thousands if asked.

    Null stays null; non-finite values have no fixed-point form and give null.
    """
    finite = ~(F.isnan(x) | (F.abs(x) == float("inf")))
    exact = round_half_even_exact(x, digits)
    text = F.format_number(exact, digits)
    if not grouping:
        text = F.regexp_replace(text, ",", "")
    return F.when(finite, text)


def money_text(x: Column) -> Column:
    """``$`` then the value with thousands separators and 2 decimals ($-1,234.50)."""
    return F.concat(F.lit("$"), fixed_text(x, 2, grouping=True))


def round_cents(x: Column) -> Column:
    """round(x * 100) half to even, then / 100, as displayed budgets use."""
    return F.rint(x * 100.0) / 100.0
