"""Connected components by iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendplan.llm.shared import stored


def components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach: node, component.

    ``links``: a, b of one orderable type; null ends link nothing. Rounds of
    star contraction (Kiveris et al., 2014) replace each node's neighbours by
    the smallest of them until every component is a star, which takes about
    the logarithm of its size. No node's neighbours are gathered in a task.
    """
    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.min("b").alias("least")))
        larger = stored(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = stored(larger.groupBy("a").agg(F.min("b").alias("least")))
        stars = stored(larger.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .unionByName(least.select("a", F.col("least").alias("b"))).distinct())
    return stars.unionByName(stars.select(F.col("b").alias("a"), "b").distinct()).toDF("node", "component")
