"""Sketch-based summaries for large histories.

Quantiles use Spark's Greenwald-Khanna ``percentile_approx`` and distinct
counts HyperLogLog++ (``approx_count_distinct``); both merge per-task
sketches of bounded size, so no group is ever gathered. The heavy-hitter
list is exact: per-campaign spend is a partial-aggregated sum and the top
10 per brand is cut in two rounds (``top_k_within``), which is as cheap as
a sketch here and leaves no error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendplan.operators.campaigns import top_k_within

QUANTILE_ACCURACY = 10_000  # rank error at most n / 10000
DISTINCT_RSD = 0.01  # relative standard deviation of the distinct-count sketch
TOP_SPENDERS = 10  # campaigns listed per brand


def approx_cost_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per (brand, channel): exact row count, approximate median and 90th percentile of cost."""
    q = F.percentile_approx("cost", [0.5, 0.9], accuracy)
    return clean.groupBy("brand", "channel").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")).select(
        "brand", "channel", "n_rows", F.col("_q")[0].alias("p50_cost"), F.col("_q")[1].alias("p90_cost")
    )


def approx_distinct_campaigns(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per (brand, channel): exact row count and approximate distinct campaigns."""
    return clean.groupBy("brand", "channel").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("campaign_id", rsd).cast("long").alias("campaigns"),
    )


def top_campaigns_by_spend(clean: DataFrame, k: int = TOP_SPENDERS) -> DataFrame:
    """Per brand, the k campaigns with the largest clean spend."""
    spend = clean.groupBy("brand", "campaign_id").agg(F.sum("cost").alias("spend_estimate"))
    top = top_k_within(
        spend, ["brand"], [F.desc("spend_estimate"), F.asc("campaign_id")], k, spread_key="campaign_id"
    )
    return top.select("brand", "campaign_id", "spend_estimate")
