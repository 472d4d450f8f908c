"""Streaming ingest: cells kept current and unusable records quarantined.

Records are read as a stream of landed files in arrival (load) order. No
watermark is set, so late records are never dropped: Spark's state store
keeps every cell's running totals (use the RocksDB state store provider for
large state), and each micro-batch upserts only the cells it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendplan.operators.cleaning import clean_records, unusable_records
from spendplan.operators.history import channel_period_totals
from spendplan.sources.landing import RAW_SCHEMA
from spendplan.streaming.changelog import latest_rows, read_log, write_batch

CELL_KEYS = ("brand", "period", "channel")
STATUS_KEYS = ("source_file", "status")


def record_stream(spark: SparkSession, folder: str, files_per_batch: int = 10) -> DataFrame:
    """Raw records of the landed files under ``folder``, a few files per micro-batch."""
    return spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_cell_totals(spark: SparkSession, records_folder: str, out: str, checkpoint: str,
                      files_per_batch: int = 10, available_now: bool = True) -> list[StreamingQuery]:
    """Keep ``<out>/cells`` current and quarantine unreadable rows in ``<out>/rejects``.

    Returns the two running queries (cells, rejects); each has its own
    checkpoint under ``checkpoint`` and resumes from it after a restart.
    """
    cells = channel_period_totals(clean_records(record_stream(spark, records_folder, files_per_batch)))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/cells", batch_id)

    cells_query = _trigger(
        cells.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", f"{checkpoint}/cells"),
        available_now,
    ).start()
    rejects = (
        unusable_records(record_stream(spark, records_folder, files_per_batch))
        .filter(F.col("status").startswith("malformed"))
    )
    rejects_query = _trigger(
        rejects.writeStream.format("parquet")
        .option("path", f"{out}/rejects")
        .option("checkpointLocation", f"{checkpoint}/rejects"),
        available_now,
    ).start()
    return [cells_query, rejects_query]


def current_cells(spark: SparkSession, out: str) -> DataFrame:
    """The cells table as of the last finished micro-batch."""
    log = read_log(spark, f"{out}/cells")
    if log is None:
        raise FileNotFoundError(f"no cells under {out}")
    return latest_rows(log, CELL_KEYS).select(*CELL_KEYS, "total_spend", "total_revenue", "n_rows")


def start_record_validation(spark: SparkSession, records_folder: str, out: str, checkpoint: str,
                            files_per_batch: int = 10, available_now: bool = True) -> list[StreamingQuery]:
    """Quarantine every unusable record, as it came, in ``<out>/quarantine`` and count defects per file.

    The quarantine is a file sink, which writes each row exactly once across
    restarts; the running counts per (source_file, status) are a stateful
    aggregation upserted into ``<out>/defect_counts``.
    """
    unusable = unusable_records(record_stream(spark, records_folder, files_per_batch))
    quarantine_query = _trigger(
        unusable.writeStream.format("parquet")
        .option("path", f"{out}/quarantine")
        .option("checkpointLocation", f"{checkpoint}/quarantine"),
        available_now,
    ).start()
    counts = unusable.withColumnRenamed("Source_File", "source_file").groupBy(*STATUS_KEYS).agg(F.count(F.lit(1)).alias("n_rows"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/defect_counts", batch_id)

    counts_query = _trigger(
        counts.writeStream.outputMode("update").foreachBatch(upsert)
        .option("checkpointLocation", f"{checkpoint}/defect_counts"),
        available_now,
    ).start()
    return [quarantine_query, counts_query]


def current_defect_counts(spark: SparkSession, out: str) -> DataFrame:
    """Rows per (source_file, status) over everything read so far."""
    log = read_log(spark, f"{out}/defect_counts")
    if log is None:
        return spark.createDataFrame([], "source_file string, status string, n_rows bigint")
    return latest_rows(log, STATUS_KEYS).select(*STATUS_KEYS, "n_rows")
