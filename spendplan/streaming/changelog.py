"""Idempotent per-batch change tables for streaming sinks.

A micro-batch writes its changed rows to ``<table>/batch_id=<id>``,
replacing that folder. A batch replayed after a failure has the same id and
the same input offsets, so it rewrites the same rows: nothing is lost and
nothing is counted twice. The current state of a key is its row from the
latest batch that changed it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendplan.operators.segments import join_on


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_log(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table)
    except AnalysisException:
        return None


def latest_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest batch (keys may be null).

    A batch writes a key once, so each column can be chosen by itself; numbers
    are then compared in a hash table, where whole rows would have to be sorted.
    """
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    return log.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])


def rows_of_latest_change(spark: SparkSession, table: str, changes: str, keys: Sequence[str]) -> DataFrame | None:
    """Per key, all rows of ``table`` from the latest batch that ``changes`` names for it; None before the first batch."""
    rows, changed = read_log(spark, table), read_log(spark, changes)
    if rows is None or changed is None:
        return None
    latest = changed.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return join_on(rows, latest, [*keys, "batch_id"], how="left_semi", null_safe=keys)
