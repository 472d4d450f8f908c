"""Lines whose cost doesn't fit their impressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendplan.operators.segments import join_on

#: Times the typical cost per thousand impressions, or a part of it, from which a line stands out.
FACTOR = 10.0


def exact_medians(rows: DataFrame, by: Sequence[str], value: str, name: str) -> DataFrame:
    """by..., ``name``: the median of the positive numbers ``value``, the mean of the middle two if their number is even.

    Values are counted in ranges of about a thousandth of their size, so only the
    ranges that hold the middle are sorted, and there each distinct value once.
    """
    by = list(by)
    spans = rows.select(*by, F.floor(F.ln(value) * 1000).alias("_range"), F.col(value).alias("_value"))
    upto = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = spans.groupBy(*by, "_range").agg(F.count("*").alias("_n")).withColumn("_upto", F.sum("_n").over(upto)).withColumn(
        "_all", F.sum("_n").over(Window.partitionBy(*by)))
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = counts.withColumn("_before", F.col("_upto") - F.col("_n")).where((F.col("_upto") >= low) & (F.col("_before") < high)).drop("_n", "_upto")
    within = Window.partitionBy(*by, "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = join_on(spans.groupBy(*by, "_range", "_value").agg(F.count("*").alias("_n")), middle, [*by, "_range"], null_safe=by).withColumn(
        "_upto", F.col("_before") + F.sum("_n").over(within))
    last = F.col("_upto") >= low, F.col("_upto") >= high
    return near.groupBy(*by).agg(((F.min(F.when(last[0], F.col("_value"))) + F.min(F.when(last[1], F.col("_value")))) / 2).alias(name))


def implausible_costs(history: DataFrame, factor: float = FACTOR) -> DataFrame:
    """record_id, brand, channel, cost, impressions, cpm, typical_cpm of lines far from their brand and channel's median.

    ``history``: record_id, brand, channel, cost, impressions. Lines without a
    positive cost and positive impressions have no price and are left out.
    """
    rows = history.where("cost > 0 AND impressions > 0").select("record_id", "brand", "channel", "cost", "impressions").withColumn(
        "cpm", 1000 * F.col("cost") / F.col("impressions"))
    keys = ["brand", "channel"]
    priced = join_on(rows, exact_medians(rows, keys, "cpm", "typical_cpm"), keys)
    odd = (F.col("cpm") > factor * F.col("typical_cpm")) | (F.col("cpm") < F.col("typical_cpm") / factor)
    return priced.where(odd).select("record_id", "brand", "channel", "cost", "impressions", "cpm", "typical_cpm")
