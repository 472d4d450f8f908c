"""Column expressions that read the text fields of campaign exports.

All of them are built-in Spark expressions (regex, try_cast), so they run
inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendplan.config import MISSING_TOKENS

# White space that may surround a number: ASCII white space plus the Unicode
# space separators (no-break space, en/em spaces, ideographic space, ...).
WHITESPACE_CLASS = (
    r"[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same white space as characters, for trimming.
WHITESPACE_CHARACTERS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits with an optional fraction or
# a leading point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The two accepted date layouts, checked before the calendar check. Patterns
# end in \z: a bare $ would also match before a trailing line break.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

# Characters removed from a cost before it is read: currency sign and commas.
CURRENCY_CHARACTERS = "$,"


def _col(c: Column | str) -> Column:
    """The column as text, so typed (numeric or date) input reads the same way."""
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def is_missing(c: Column | str) -> Column:
    """True when the text is null or exactly one of the missing tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def strip_outer_whitespace(c: Column | str) -> Column:
    """Remove white space (``WHITESPACE_CHARACTERS``) from both ends; a character-set trim, no regex."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARACTERS))


def is_decimal_text(c: Column | str) -> Column:
    """True when the text, white space stripped, is a plain decimal.

    Every such text reads as a number, so this alone says whether
    ``read_decimal`` gives a value, without paying for the conversion.
    """
    return strip_outer_whitespace(c).rlike(DECIMAL_PATTERN)


def read_decimal(c: Column | str) -> Column:
    """The number a text spells, or null when it is not a plain decimal."""
    stripped = strip_outer_whitespace(c)
    return F.when(stripped.rlike(DECIMAL_PATTERN), stripped.try_cast("double"))


def _without_currency(c: Column | str) -> Column:
    return F.translate(_col(c), CURRENCY_CHARACTERS, "")


def cost_text_to_number(c: Column | str) -> Column:
    """Cost text with every ``$`` and comma removed, read as a decimal."""
    return read_decimal(_without_currency(c))


def is_cost_text(c: Column | str) -> Column:
    """True when ``cost_text_to_number`` gives a value for the text."""
    return is_decimal_text(_without_currency(c))


def value_state(raw: Column | str, value: Column) -> Column:
    """``missing`` / ``ok`` / ``malformed`` for a raw text and its reading."""
    return (
        F.when(is_missing(raw), F.lit("missing"))
        .when(value.isNull(), F.lit("malformed"))
        .otherwise(F.lit("ok"))
    )


def parse_period(c: Column | str) -> Column:
    """``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` as a real calendar time.

    The layout is checked by pattern and the calendar by ``try_cast``, which
    rejects impossible days (2024-02-30) and times (24:00:00). Anything else,
    including surrounding white space, gives null. The time of day is kept.
    """
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("timestamp_ntz"))


def standard_date_text(c: Column | str, layouts: Sequence[str]) -> Column:
    """Date text rewritten to the layouts that :func:`parse_period` reads; null if it fits none of ``layouts``.

    A layout is made of yyyy, MM, dd, HH, mm and ss, each letter one digit,
    and of other characters as they are, e.g. ``dd/MM/yyyy``. The first that
    fits the whole text counts.
    """
    c = _col(c)
    text = F.when(F.lit(False), F.lit(""))
    for layout in layouts:
        parts = re.findall("yyyy|MM|dd|HH|mm|ss", layout)
        pattern = re.sub("yyyy|MM|dd|HH|mm|ss", lambda m: f"([0-9]{{{len(m[0])}}})", re.escape(layout))
        place = {part: f"${number}" for number, part in enumerate(parts, 1)}
        standard = f"{place['yyyy']}-{place['MM']}-{place['dd']}"
        if "HH" in place:
            standard += f" {place['HH']}:{place.get('mm', '00')}:{place.get('ss', '00')}"
        text = text.when(c.rlike(f"\\A{pattern}\\z"), F.regexp_replace(c, pattern, standard))
    return text


def _num(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floored_roi(roi: Column | str) -> Column:
    """ROI (a number) with a floor of -1; null stays null (unlike ``greatest``)."""
    roi = _num(roi)
    return F.when(roi < -1.0, F.lit(-1.0)).otherwise(roi)


def revenue_from(cost: Column | str, roi: Column | str) -> Column:
    """Revenue implied by a cost and its return ratio: cost x (1 + max(roi, -1))."""
    return _num(cost) * (F.lit(1.0) + floored_roi(roi))
