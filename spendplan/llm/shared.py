"""Tables written once in the cluster's shared folder, and running totals without a hot task."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Ranges that one ordering is cut into; each is sorted by a task of its own.
BUCKETS = 4096


def fresh_path(spark: SparkSession, name: str) -> str:
    """An unused path in the folder that driver and executors share, ``spark.checkpoint.dir``.

    A local folder is made only where the session names none and everything
    runs on this machine; on a cluster each executor would write to its own
    disk, so there a missing setting is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = local_folder(spark.sparkContext.master)
        spark.sparkContext.setCheckpointDir(folder)
    return f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def local_folder(master: str) -> str:
    """A new folder on this machine, for a session whose executors are here too."""
    if not re.match(r"local(\[|$)", master):
        raise ValueError(f"set spark.checkpoint.dir to a folder that the driver and all executors of {master} share")
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read back.

    A lost executor then costs the tasks it was running, never the steps
    before. Spark also knows the size of what it reads, so it broadcasts only
    tables below its threshold.
    """
    path = fresh_path(df.sparkSession, "table")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quoted(name: str) -> Column:
    """The column of exactly that name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def hash_bucket(hashed: Column) -> Column:
    """The range of a 64-bit hash: its leading bits, so buckets keep the hash's (unsigned) order."""
    return F.shiftrightunsigned(hashed, 52).cast("int")


def running_total(df: DataFrame, by: Sequence[str], bucket: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows with the same ``by``.

    Rows run by ``bucket``, then by ``order``. Only one bucket of one group is
    sorted in a task; the totals of whole buckets, at most ``BUCKETS`` a
    group, give each its offset. Group columns must not be null.
    """
    keys = [*by, bucket]
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(*keys).agg(F.sum(value).alias("_total")).select(
        *keys, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    return (df.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(offsets, keys).withColumn(name, F.col(name) + F.col("_offset")).drop("_offset"))
