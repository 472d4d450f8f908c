"""How source lines changed over time: their versions, and what was known in each month.

Both views shuffle the raw rows once, by Record_ID; the aggregation of equal
loads and the window over a line's loads then share that partitioning and
its sort order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendplan.operators.cleaning import clean_records, with_clean
from spendplan.operators.records import VERSION_ORDER, append_rows, published_rows

PLANNING_TEXTS = ("Date", "Channel_Used", "Acquisition_Cost", "ROI")


def distinct_loads(raw: DataFrame) -> DataFrame:
    """One row per (Record_ID, Loaded_At): of lines loaded together, the greatest by file, then texts."""
    by_line = raw.select("Record_ID", *VERSION_ORDER).repartition("Record_ID")
    return by_line.groupBy("Record_ID", "Loaded_At").agg(F.max(F.struct(*VERSION_ORDER[1:])).alias("_v")).select(
        "Record_ID", "Loaded_At", "_v.*")


def record_versions(loads: DataFrame) -> DataFrame:
    """Every version of every line with the time in which it was valid.

    A load opens a version if one of the planning texts differs from the load
    before; the last version has no ``valid_to``. ``loads`` as
    :func:`distinct_loads` gives them.
    """
    in_order = Window.partitionBy("Record_ID").orderBy("Loaded_At")
    texts = F.struct(*PLANNING_TEXTS)
    opened = loads.withColumn("_before", F.lag(texts).over(in_order)).where(~texts.eqNullSafe(F.col("_before")))
    valid_from = F.col("Loaded_At").cast("timestamp_ntz")
    return opened.select(
        F.col("Record_ID").alias("record_id"), F.row_number().over(in_order).alias("version"),
        *[F.col(c).alias(c.lower()) for c in PLANNING_TEXTS],
        valid_from.alias("valid_from"), F.lead(valid_from).over(in_order).alias("valid_to"))


def merge_version_history(batch: DataFrame, folder: str) -> None:
    """Add a batch of raw lines to the history table; loads may come late, in any order and repeatedly."""
    append_rows(distinct_loads(batch), folder)


def read_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`record_versions` of all lines merged so far."""
    return record_versions(distinct_loads(published_rows(spark, folder)))


def spend_development(raw: DataFrame) -> DataFrame:
    """Per brand, activity month and month of knowledge: lines, spend and revenue as known at that month's end.

    A line's newest load of a month counts until a later month brings another.
    Lines are summed by the months in which they count first; only these sums
    are repeated for every month.
    """
    month = F.trunc(F.col("Loaded_At").cast("date"), "month")
    by_line = raw.where("Loaded_At is not null").select("Record_ID", "Brand", *VERSION_ORDER, month.alias("_from")).repartition("Record_ID")
    newest = by_line.groupBy("Record_ID", "_from").agg(F.max(F.struct(*VERSION_ORDER, "Brand")).alias("_v")).select("Record_ID", "_from", "_v.*")
    last = raw.agg(F.max("Loaded_At").cast("date")).first()[0]
    end = F.add_months(F.trunc(F.lit(last).cast("date"), "month"), 1)
    until = F.coalesce(F.lead("_from").over(Window.partitionBy("Record_ID").orderBy("_from")), end)
    clean = clean_records(newest.withColumn("_until", until), keep=("_from", "_until"))
    spans = clean.groupBy("brand", F.trunc(F.col("period").cast("date"), "month").alias("activity_month"), "_from", "_until").agg(
        F.count("*").alias("n"), F.sum("cost").alias("cost"), F.sum("revenue").alias("revenue"))
    known = F.explode(F.sequence("_from", F.add_months("_until", -1), F.expr("interval 1 month")))
    return spans.withColumn("known_month", known).groupBy("brand", "activity_month", "known_month").agg(
        F.sum("n").alias("n_records"), F.sum("cost").alias("spend"), F.sum("revenue").alias("revenue"))


# --- reference SQL (DuckDB) over the view campaign_records ------------------------

_NEWEST_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in (*VERSION_ORDER, "Brand"))

RECORD_VERSION_HISTORY_SQL = f"""WITH loads AS (
  SELECT * FROM campaign_records
  QUALIFY row_number() OVER (PARTITION BY Record_ID, Loaded_At ORDER BY {_NEWEST_SQL}) = 1),
opened AS (
  SELECT * FROM loads
  WINDOW line AS (PARTITION BY Record_ID ORDER BY Loaded_At NULLS FIRST)
  QUALIFY row_number() OVER line = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER line" for c in PLANNING_TEXTS)})
SELECT Record_ID AS record_id, CAST(row_number() OVER line AS INTEGER) AS version, Date AS date, Channel_Used AS channel_used,
       Acquisition_Cost AS acquisition_cost, ROI AS roi, Loaded_At AS valid_from, lead(Loaded_At) OVER line AS valid_to
FROM opened WINDOW line AS (PARTITION BY Record_ID ORDER BY Loaded_At NULLS FIRST)"""

SPEND_DEVELOPMENT_SQL = with_clean(
    """SELECT Brand AS brand, CAST(date_trunc('month', period_value) AS DATE) AS activity_month, known_month, count(*) AS n_records,
       sum(cost_value) AS spend, sum(cost_value * (1 + greatest(roi_value, -1))) AS revenue
FROM validated WHERE status = 'ok' GROUP BY ALL""",
    source=f"""(
  SELECT r.*, known_month
  FROM campaign_records r JOIN (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(Loaded_At)), max(Loaded_At), INTERVAL 1 MONTH)) AS DATE) AS known_month
    FROM campaign_records) ON Loaded_At < known_month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY known_month, Record_ID ORDER BY {_NEWEST_SQL}) = 1)""",
)
