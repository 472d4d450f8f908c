"""The required-columns check of the raw campaign table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spendplan.config import REQUIRED_COLUMNS


class MissingColumnsError(ValueError):
    """The raw table lacks columns that planning needs."""

    def __init__(self, missing: Sequence[str], source: str = ""):
        self.missing = list(missing)
        super().__init__(f"{source}: " * bool(source) + "missing required columns: " + ", ".join(self.missing))


def missing_columns(columns: Sequence[str], required: Sequence[str] = REQUIRED_COLUMNS) -> list[str]:
    present = set(columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS, source: str = "") -> DataFrame:
    """Return ``df`` unchanged, or raise naming ``source`` and every absent required column."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise MissingColumnsError(missing, source)
    return df


def required_column_report(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per required name: column_name and whether it is present.

    Only the schema is inspected; no data is read.
    """
    spark = SparkSession.getActiveSession() or df.sparkSession
    present = set(df.columns)
    schema = T.StructType(
        [
            T.StructField("column_name", T.StringType(), False),
            T.StructField("present", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame([(c, c in present) for c in required], schema)


# Reference SQL (DuckDB): presence of each required column in the view campaign_records.
CHECK_REQUIRED_COLUMNS_SQL = (
    "SELECT r.column_name, r.column_name IN (SELECT column_name FROM information_schema.columns "
    "WHERE table_name = 'campaign_records') AS present FROM (VALUES "
    + ", ".join(f"('{c}')" for c in REQUIRED_COLUMNS)
    + ") AS r(column_name)"
)
