"""Record versions and delivery quality of the raw export lines.

A source line (Record_ID) can arrive more than once: re-sent identically, or
restated later with a corrected cost and ROI. The *current* version of a line
is its latest load; ties on Loaded_At are broken by Source_File, Date,
Channel_Used, Acquisition_Cost and ROI compared as text (null lowest), the
greatest kept. The choice is a ``max`` of a struct per Record_ID, so it is a
plain aggregation with map-side combining and the same answer in any row
order or batch split.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendplan.operators.cleaning import clean_records, with_clean

RAW_COLUMNS = (
    "Record_ID",
    "Campaign_ID",
    "Brand",
    "Region",
    "Date",
    "Channel_Used",
    "Acquisition_Cost",
    "ROI",
    "Impressions",
    "Clicks",
    "Conversions",
    "Notes",
    "Source_File",
    "Loaded_At",
)

# Order of preference between versions of one Record_ID, most significant first.
VERSION_ORDER = ("Loaded_At", "Source_File", "Date", "Channel_Used", "Acquisition_Cost", "ROI")


def current_records(raw: DataFrame) -> DataFrame:
    """The current version of every Record_ID, with the raw columns unchanged.

    Choosing the greatest struct sorts the rows, so they are dealt out by line
    first: tasks then sort a share that doesn't depend on how files are split.
    """
    rest = [c for c in raw.columns if c not in VERSION_ORDER and c != "Record_ID"]
    version = F.struct(*[F.col(c) for c in VERSION_ORDER], *[F.col(c) for c in rest])
    latest = raw.repartition("Record_ID").groupBy("Record_ID").agg(F.max(version).alias("_v"))
    return latest.select("Record_ID", *[F.col(f"_v.{c}").alias(c) for c in (*VERSION_ORDER, *rest)]).select(
        *raw.columns
    )


def curated_view(current: DataFrame) -> DataFrame:
    """The curated table's columns: raw values, lower-case names."""
    return current.select(
        F.col("Record_ID").alias("record_id"),
        F.col("Campaign_ID").alias("campaign_id"),
        F.col("Brand").alias("brand"),
        F.col("Date").alias("date"),
        F.col("Channel_Used").alias("channel_used"),
        F.col("Acquisition_Cost").alias("acquisition_cost"),
        F.col("ROI").alias("roi"),
        F.col("Source_File").alias("source_file"),
        F.col("Loaded_At").cast("timestamp_ntz").alias("loaded_at"),
    )


def append_rows(rows: DataFrame, folder: str, replaces: bool = False) -> None:
    """Append ``rows`` to the table in ``folder``, or let them replace all that it holds.

    The rows are written first and published afterwards, so a write that stops
    half-way changes nothing for readers. One writer at a time.
    """
    spark, name = rows.sparkSession, f"rows-{uuid.uuid4().hex}"
    log = _published(spark, folder)
    number = 0 if log is None else log.agg(F.max("version")).first()[0] + 1
    rows.write.parquet(f"{folder}/{name}")
    spark.range(1).select(F.lit(number).alias("version"), F.lit(name).alias("rows"), F.lit(replaces).alias("replaces")).write.mode("append").parquet(
        f"{folder}/published")


def _published(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{folder}/published")
    except AnalysisException:
        return None


def published_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All rows that :func:`append_rows` published since the table was last replaced."""
    log = _published(spark, folder)
    if log is None:
        raise FileNotFoundError(f"no table under {folder}")
    start = log.where("replaces").agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
    return spark.read.parquet(*[f"{folder}/{r.rows}" for r in log.where(F.col("version") >= start).collect()])


def upsert_current_records(batch: DataFrame, curated_dir: str) -> None:
    """Merge a batch of raw lines into the curated table of current versions.

    Only the batch's own current versions are written; readers choose between
    them and the earlier ones. Merging the same input again, or in another
    order, gives the same content. Call :func:`compact_current_records` now and then.
    """
    append_rows(current_records(batch.select(*RAW_COLUMNS)), curated_dir)


def compact_current_records(spark: SparkSession, curated_dir: str) -> None:
    """Rewrite the curated table with one row per line, so that reading it needn't choose between many merges."""
    append_rows(read_curated(spark, curated_dir), curated_dir, replaces=True)


def read_curated(spark: SparkSession, curated_dir: str) -> DataFrame:
    """The current version of every line merged into the curated table."""
    return current_records(published_rows(spark, curated_dir).select(*RAW_COLUMNS))


def line_digest(raw: DataFrame) -> Column:
    """SHA-256 of all values of a line, each with its length, so that lines have the same digest only if they are equal."""
    texts = [F.col(f"`{c}`").cast("string") for c in raw.columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def duplicate_records(raw: DataFrame) -> DataFrame:
    """Per export file: groups of lines equal in every column, and the extra copies.

    Lines are compared by their digests, so whole lines needn't be shuffled.
    """
    lines = raw.select(F.col("Source_File").alias("source_file"), line_digest(raw).alias("_line"))
    groups = lines.groupBy("_line", "source_file").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2)
    return groups.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("duplicate_groups"),
        F.sum(F.col("_n") - 1).alias("extra_rows"),
    )


LATE_AFTER_DAYS = 7  # a row is late when it loads more than this many days after its period
_MICROS_PER_DAY = 86_400_000_000


def late_arrivals(raw: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per (brand, load month): clean rows, late rows, their spend and the largest delay."""
    clean = clean_records(raw, keep=("Loaded_At",))
    delay = F.expr("timestampdiff(MICROSECOND, period, CAST(Loaded_At AS TIMESTAMP_NTZ))")
    late = delay > F.lit(late_after_days * _MICROS_PER_DAY)
    return (
        clean.withColumn("_delay", delay)
        .groupBy("brand", F.trunc(F.col("Loaded_At").cast("date"), "month").alias("load_month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(late, F.lit(1))).alias("late_rows"),
            F.coalesce(F.sum(F.when(late, F.col("cost"))), F.lit(0.0)).alias("late_spend"),
            F.floor(F.max("_delay") / F.lit(_MICROS_PER_DAY)).cast("long").alias("max_delay_days"),
        )
    )


def restatement_impact(raw: DataFrame) -> DataFrame:
    """Per brand: clean spend and revenue over all lines against current versions only.

    The raw table is scanned once: every line is marked as current or not
    before cleaning, and one aggregation sums both.
    """
    newest_first = Window.partitionBy("Record_ID").orderBy(*[F.desc(c) for c in (*VERSION_ORDER, "Campaign_ID", "Brand")])
    marked = raw.select("Record_ID", "Campaign_ID", "Brand", *VERSION_ORDER).withColumn("_current", F.row_number().over(newest_first) == 1)
    is_current = F.col("_current")

    def current(c: str) -> Column:
        return F.coalesce(F.sum(F.when(is_current, F.col(c))), F.lit(0.0))

    return clean_records(marked, keep=("_current",)).groupBy("brand").agg(
        F.sum("cost").alias("all_spend"),
        F.sum("revenue").alias("all_revenue"),
        current("cost").alias("current_spend"),
        current("revenue").alias("current_revenue"),
        F.count(F.when(~is_current, F.lit(1))).alias("extra_rows"),
    )


# --- reference SQL (DuckDB) over the view campaign_records ------------------------

# versions compared field by field, null lowest; the remaining columns settle
# rows that tie on every version field, as the struct order of current_records does
_ORDER_SQL = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in (*VERSION_ORDER, *[c for c in RAW_COLUMNS if c not in VERSION_ORDER and c != "Record_ID"])
)

_CURRENT_SQL = f"""current_records AS (
  SELECT * EXCLUDE (_rank) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY Record_ID
      ORDER BY {_ORDER_SQL}) AS _rank
    FROM campaign_records) WHERE _rank = 1
)"""

MERGE_CAMPAIGN_CORRECTIONS_SQL = f"""WITH {_CURRENT_SQL}
SELECT Record_ID AS record_id, Campaign_ID AS campaign_id, Brand AS brand, Date AS date,
       Channel_Used AS channel_used, Acquisition_Cost AS acquisition_cost, ROI AS roi,
       Source_File AS source_file, Loaded_At AS loaded_at
FROM current_records"""

DUPLICATE_RECORDS_SQL = f"""SELECT Source_File AS source_file, count(*) AS duplicate_groups, sum(n - 1) AS extra_rows
FROM (SELECT Source_File, count(*) AS n FROM campaign_records
      GROUP BY {", ".join(RAW_COLUMNS)} HAVING count(*) >= 2)
GROUP BY Source_File"""

LATE_ARRIVALS_SQL = with_clean(
    """SELECT brand, CAST(date_trunc('month', Loaded_At) AS DATE) AS load_month, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(Loaded_At) - epoch_us(period) > 7 * 86400000000) AS late_rows,
       coalesce(sum(cost) FILTER (WHERE epoch_us(Loaded_At) - epoch_us(period) > 7 * 86400000000), 0) AS late_spend,
       CAST(floor(max(epoch_us(Loaded_At) - epoch_us(period)) / 86400000000) AS BIGINT) AS max_delay_days
FROM clean GROUP BY ALL"""
)


def _clean_sums(source: str) -> str:
    return with_clean(
        "SELECT brand, sum(cost) AS spend, sum(revenue) AS revenue, count(*) AS n FROM clean GROUP BY brand",
        source=source,
    )


RESTATEMENT_IMPACT_SQL = f"""WITH {_CURRENT_SQL},
a AS ({_clean_sums('campaign_records')}),
c AS ({_clean_sums('current_records')})
SELECT coalesce(a.brand, c.brand) AS brand,
       coalesce(a.spend, 0) AS all_spend, coalesce(a.revenue, 0) AS all_revenue,
       coalesce(c.spend, 0) AS current_spend, coalesce(c.revenue, 0) AS current_revenue,
       coalesce(a.n, 0) - coalesce(c.n, 0) AS extra_rows
FROM a FULL OUTER JOIN c ON a.brand IS NOT DISTINCT FROM c.brand"""
