"""From raw campaign records to typed, usable rows.

A raw record carries its four planning fields as exported text. Reading them:

* Date, Channel_Used, Acquisition_Cost and ROI are missing when null or
  exactly a missing token;
* cost is Acquisition_Cost with ``$`` and commas removed, read as a decimal;
  ROI is read as a decimal with nothing removed; present but unreadable text
  is *malformed*;
* the period is the Date as ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` (time of
  day kept, so two times on one day are two periods);
* revenue = cost x (1 + max(roi, -1)).

A row is usable when none of the four is missing or malformed. Every raw row
gets exactly one status, so the rows with status ``ok`` are the clean rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendplan.config import MISSING_TOKENS as _TOKENS
from spendplan.functions.parsing import DATE_PATTERN as _DATE
from spendplan.functions.parsing import DECIMAL_PATTERN as _DEC
from spendplan.functions.parsing import WHITESPACE_CLASS as _WS
from spendplan.functions.parsing import (
    cost_text_to_number,
    is_cost_text,
    is_decimal_text,
    is_missing,
    parse_period,
    read_decimal,
    revenue_from,
    value_state,
)
from spendplan.sources.columns import require_columns

# Record statuses in the order they are tested; the first that applies wins.
STATUS_ORDER = (
    "malformed_cost",
    "malformed_roi",
    "missing_date",
    "bad_date",
    "missing_channel",
    "missing_cost",
    "missing_roi",
    "ok",
)


def _parsed(raw: DataFrame) -> DataFrame:
    """Raw rows plus the readings of the four planning fields."""
    require_columns(raw)
    return (
        raw.withColumn("_cost", cost_text_to_number("Acquisition_Cost"))
        .withColumn("_roi", read_decimal("ROI"))
        .withColumn("_period", parse_period("Date"))
    )


def _status(parsed: DataFrame) -> Column:
    cost_missing = is_missing("Acquisition_Cost")
    roi_missing = is_missing("ROI")
    date_missing = is_missing("Date")
    return (
        F.when(~cost_missing & F.col("_cost").isNull(), F.lit("malformed_cost"))
        .when(~roi_missing & F.col("_roi").isNull(), F.lit("malformed_roi"))
        .when(date_missing, F.lit("missing_date"))
        .when(F.col("_period").isNull(), F.lit("bad_date"))
        .when(is_missing("Channel_Used"), F.lit("missing_channel"))
        .when(cost_missing, F.lit("missing_cost"))
        .when(roi_missing, F.lit("missing_roi"))
        .otherwise(F.lit("ok"))
    )


def validate_records(raw: DataFrame) -> DataFrame:
    """Every raw row with its readings and one status (see ``STATUS_ORDER``)."""
    parsed = _parsed(raw)
    return parsed.withColumn("status", _status(parsed))


def record_status(raw: DataFrame) -> DataFrame:
    """record_id, source_file, loaded_at and status of every raw row."""
    return validate_records(raw).select(
        F.col("Record_ID").alias("record_id"),
        F.col("Source_File").alias("source_file"),
        F.col("Loaded_At").cast("timestamp_ntz").alias("loaded_at"),
        "status",
    )


def quarantine_summary(status: DataFrame) -> DataFrame:
    """Rows per (source_file, status) for statuses other than ok."""
    return (
        status.filter(F.col("status") != "ok")
        .groupBy("source_file", "status")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def usable() -> Column:
    """True exactly for the raw rows whose status is ``ok``.

    Stated with pattern checks only: a missing token never matches a number
    or date pattern, and a text that matches the number pattern always
    converts. Catalyst pushes a row filter below the projection that reads
    the fields, so filtering on the status itself would parse every kept
    field twice, once in the filter and once in the projection.
    """
    return (
        is_cost_text("Acquisition_Cost")
        & is_decimal_text("ROI")
        & parse_period("Date").isNotNull()
        & ~is_missing("Channel_Used")
    )


def _keep_usable(validated: DataFrame, strict: bool) -> DataFrame:
    if not strict:
        return validated.filter(usable())
    where = F.concat(F.lit(" text in record "), F.col("Record_ID").cast("string")) if "Record_ID" in validated.columns else F.lit(" text")
    # One CASE predicate: a malformed row raises before any other filter can
    # discard it.
    return validated.filter(
        F.when(
            F.col("status").startswith("malformed"),
            F.raise_error(
                F.concat(
                    F.lit("unreadable "),
                    F.regexp_replace("status", "malformed_", ""),
                    where,
                )
            ),
        ).otherwise(F.col("status") == "ok")
    )


#: Columns that clean records carry along, with their types where an export lacks them.
OPTIONAL_COLUMNS = {"Record_ID": "long", "Campaign_ID": "long", "Brand": "string"}


def clean_records(raw: DataFrame, strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed usable rows: one per raw row that survives, repeats kept.

    Columns: record_id, campaign_id, brand, period, channel, cost, roi,
    revenue, plus any raw columns named in ``keep`` (e.g. Region, Loaded_At).
    Only the four planning columns must be there; absent ids and brands are null.
    With ``strict=True`` an unreadable cost or ROI fails the job instead of
    dropping its row.
    """
    validated = _keep_usable(validate_records(raw), strict)
    extra = [F.col(c) for c in keep]
    return validated.select(
        *[(F.col(c) if c in raw.columns else F.lit(None).cast(kind)).alias(c.lower()) for c, kind in OPTIONAL_COLUMNS.items()],
        F.col("_period").alias("period"),
        F.col("Channel_Used").alias("channel"),
        F.col("_cost").alias("cost"),
        F.col("_roi").alias("roi"),
        revenue_from("_cost", "_roi").alias("revenue"),
        *extra,
    )


def unusable_records(raw: DataFrame) -> DataFrame:
    """Raw rows that can't be planned from, unchanged, with the defect as ``status``."""
    return validate_records(raw).filter(F.col("status") != "ok").drop("_cost", "_roi", "_period")


def parse_acquisition_cost(raw: DataFrame) -> DataFrame:
    """record_id, the raw cost text, its number and its state (ok/missing/malformed)."""
    cost = cost_text_to_number("Acquisition_Cost")
    return raw.select(
        F.col("Record_ID").alias("record_id"),
        F.col("Acquisition_Cost").alias("acquisition_cost"),
        F.when(~is_missing("Acquisition_Cost"), cost).alias("cost"),
        value_state("Acquisition_Cost", cost).alias("cost_state"),
    )


# --- reference SQL (DuckDB) ---------------------------------------------------
# The same reading rules stated in SQL over a view named campaign_records, used
# to check the DataFrame operators. Built from the constants above so both
# sides share one token list and one set of patterns.

_TOKEN_LIST = ", ".join("'" + t + "'" for t in _TOKENS)
_DEC_RE2 = _DEC.replace("\\z", "$")
# a real clock time: hours 00-23, minutes and seconds 00-59
_DATE_RE2 = _DATE.replace("\\z", "$").replace(
    "[0-9]{2}:[0-9]{2}:[0-9]{2}", "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKEN_LIST}))"


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


VALIDATED_RECORDS_SQL = f"""
validated AS (
  SELECT *,
    CASE
      WHEN NOT {_missing_sql('Acquisition_Cost')} AND cost_value IS NULL THEN 'malformed_cost'
      WHEN NOT {_missing_sql('ROI')} AND roi_value IS NULL THEN 'malformed_roi'
      WHEN {_missing_sql('Date')} THEN 'missing_date'
      WHEN period_value IS NULL THEN 'bad_date'
      WHEN {_missing_sql('Channel_Used')} THEN 'missing_channel'
      WHEN {_missing_sql('Acquisition_Cost')} THEN 'missing_cost'
      WHEN {_missing_sql('ROI')} THEN 'missing_roi'
      ELSE 'ok'
    END AS status
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(cost_text, '{_DEC_RE2}') THEN TRY_CAST(cost_text AS DOUBLE) END AS cost_value,
      CASE WHEN regexp_full_match(roi_text, '{_DEC_RE2}') THEN TRY_CAST(roi_text AS DOUBLE) END AS roi_value,
      CASE WHEN regexp_full_match(Date, '{_DATE_RE2}') THEN TRY_CAST(Date AS TIMESTAMP) END AS period_value
    FROM (
      SELECT *,
        {_strip_sql("regexp_replace(Acquisition_Cost, '[$,]', '', 'g')")} AS cost_text,
        {_strip_sql('ROI')} AS roi_text
      FROM source_records
    )
  )
)"""

CLEAN_ROWS_SQL = VALIDATED_RECORDS_SQL + """,
clean AS (
  SELECT Record_ID AS record_id, Campaign_ID AS campaign_id, Brand AS brand, period_value AS period,
         Channel_Used AS channel, cost_value AS cost, roi_value AS roi,
         cost_value * (1 + CASE WHEN roi_value < -1 THEN -1 ELSE roi_value END) AS revenue,
         Region AS region, Impressions, Clicks, Conversions, Loaded_At
  FROM validated WHERE status = 'ok'
)"""


def with_clean(sql: str, ctes: tuple[str, ...] = (), source: str = "campaign_records") -> str:
    """Prefix ``sql`` with the CTEs ``validated`` and ``clean`` over ``source``, then ``ctes``."""
    more = "".join(",\n" + c for c in ctes)
    return f"WITH source_records AS (SELECT * FROM {source}), {CLEAN_ROWS_SQL}{more}\n{sql}"


CLEAN_CAMPAIGN_RECORDS_SQL = with_clean(
    "SELECT record_id, campaign_id, brand, period, channel, cost, roi, revenue FROM clean"
)

PARSE_ACQUISITION_COST_SQL = with_clean(
    f"""SELECT Record_ID AS record_id, Acquisition_Cost AS acquisition_cost,
       CASE WHEN {_missing_sql('Acquisition_Cost')} THEN NULL ELSE cost_value END AS cost,
       CASE WHEN {_missing_sql('Acquisition_Cost')} THEN 'missing'
            WHEN cost_value IS NULL THEN 'malformed' ELSE 'ok' END AS cost_state
FROM validated"""
)

VALIDATE_CAMPAIGN_RECORDS_SQL = with_clean(
    "SELECT Record_ID AS record_id, Source_File AS source_file, Loaded_At AS loaded_at, status FROM validated"
)

RECORD_QUARANTINE_COUNTS_SQL = with_clean(
    "SELECT Source_File AS source_file, status, count(*) AS n_rows FROM validated "
    "WHERE status <> 'ok' GROUP BY Source_File, status"
)
