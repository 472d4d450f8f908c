"""Computing a shared intermediate once.

The planning outputs branch off a few small intermediates (the cells, the
per-segment solutions). Column pruning gives each branch a slightly
different plan, so Spark cannot reuse their exchanges and would recompute
them per branch. ``materialize`` computes such an intermediate once:

* with a checkpoint folder set on the session (``spark.checkpoint.dir``,
  a shared folder on a cluster) it writes a reliable checkpoint, which also
  cuts the lineage so a lost executor never forces a rescan of the raw data;
* otherwise it persists to executor memory and disk.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
    if sc.getCheckpointDir() is not None:
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
