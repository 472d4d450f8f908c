"""Campaign-level reports: performance, ranking, flight compliance, funnel.

Clean rows are aggregated to the campaign (or finer) level *before* they
meet the campaign master data, so the join sees one row per campaign rather
than one per delivery line, and an always-on campaign with a large share of
all lines is combined map-side first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendplan.operators.cleaning import with_clean
from spendplan.operators.history import net_roi

DELIVERY = ("Impressions", "Clicks", "Conversions")


def campaign_totals(clean: DataFrame) -> DataFrame:
    """Per campaign_id: spend, revenue and delivery sums of its clean rows."""
    return clean.groupBy("campaign_id").agg(
        F.sum("cost").alias("spend"),
        F.sum("revenue").alias("revenue"),
        *[F.sum(c).alias(c.lower()) for c in DELIVERY],
    )


def campaign_performance(clean: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign with clean rows: name, brand, spend, revenue, net ROI, delivery."""
    totals = campaign_totals(clean)
    master = campaigns.select("campaign_id", "campaign_name", "brand")
    joined = totals.join(master, "campaign_id", "inner")
    return joined.select(
        "campaign_id",
        "campaign_name",
        "brand",
        "spend",
        "revenue",
        net_roi("revenue", "spend").alias("roi"),
        F.col("impressions").cast("long"),
        F.col("clicks").cast("long"),
        F.col("conversions").cast("long"),
    )


def campaign_channel_mix(clean: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per (campaign, channel): its share of the campaign's spend, against the planned primary channel.

    ``drifted`` is true when another channel took more spend than the primary
    one. Shares are null where a campaign's spend is not positive.
    """
    cells = clean.groupBy("campaign_id", "channel").agg(F.sum("cost").alias("spend"))
    rows = cells.join(campaigns.select("campaign_id", "primary_channel"), "campaign_id")
    campaign = Window.partitionBy("campaign_id")
    total = F.sum("spend").over(campaign)
    is_primary = F.coalesce(F.col("channel") == F.col("primary_channel"), F.lit(False))
    primary = F.coalesce(F.max(F.when(is_primary, F.col("spend"))).over(campaign), F.lit(0.0))
    other = F.max(F.when(~is_primary, F.col("spend"))).over(campaign)
    return rows.select(
        "campaign_id", "channel", "spend", F.when(total > 0, F.col("spend") / total).alias("share"),
        "primary_channel", F.when(total > 0, primary / total).alias("primary_share"),
        F.coalesce(other > primary, F.lit(False)).alias("drifted"))


def brand_channel_saturation(clean: DataFrame, break_even: DataFrame) -> DataFrame:
    """Per (brand, channel) of ``break_even``: average daily spend, and whether it is past the break-even spend.

    The average runs over the dates on which the brand was active on any channel.
    """
    days = clean.groupBy("brand", F.to_date("period").alias("day"), "channel").agg(F.sum("cost").alias("spend"))
    active = days.groupBy("brand").agg(F.count_distinct("day").alias("days")).alias("a")
    spend = days.groupBy("brand", "channel").agg(F.sum("spend").alias("spend")).alias("s")
    b = break_even.alias("b")
    average = F.col("spend") / F.col("days")
    return (
        b.join(spend, F.col("b.brand").eqNullSafe(F.col("s.brand")) & (F.col("b.channel") == F.col("s.channel")))
        .join(active, F.col("b.brand").eqNullSafe(F.col("a.brand")))
        .select("b.brand", "b.channel", average.alias("avg_daily_spend"), "break_even_spend", (average > F.col("break_even_spend")).alias("saturated")))


def top_k_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                 rank: str = "rank", spread: int = 64, spread_key: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order), ranked 1..k.

    Done in two rounds so no task sorts a whole large group: rows are first
    ranked within (group, hash bucket) and cut to k, then the <= k * spread
    survivors of each group are ranked together. The result is exact.
    """
    group = list(group)
    bucket_of = F.pmod(F.xxhash64(F.col(spread_key) if spread_key else F.struct(*df.columns)), F.lit(spread))
    local = Window.partitionBy(*group, "_bucket").orderBy(*order)
    survivors = (
        df.withColumn("_bucket", bucket_of)
        .withColumn("_local", F.row_number().over(local))
        .filter(F.col("_local") <= k)
        .drop("_local", "_bucket")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank, F.row_number().over(final)).filter(F.col(rank) <= k)


TOP_CAMPAIGNS = 10  # campaigns listed per brand in the ROI ranking


def top_campaigns_by_roi(performance: DataFrame, k: int = TOP_CAMPAIGNS) -> DataFrame:
    """Best net ROI campaigns within each brand (spend > 0), ties by campaign_id."""
    eligible = performance.filter(F.col("spend") > 0).select("brand", "campaign_id", "spend", "roi")
    top = top_k_within(eligible, ["brand"], [F.desc("roi"), F.asc("campaign_id")], k, spread_key="campaign_id")
    return top.select("brand", F.col("rank").cast("int"), "campaign_id", "spend", "roi")


def campaign_flight_compliance(clean: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign: rows before its start, after its end, off its primary channel, and off-flight spend."""
    daily = clean.groupBy("campaign_id", F.to_date("period").alias("d"), "channel").agg(
        F.count(F.lit(1)).alias("n"), F.sum("cost").alias("cost")
    )
    master = campaigns.select("campaign_id", "brand", "start_date", "end_date", "primary_channel")
    j = daily.join(master, "campaign_id", "inner")
    before = F.col("d") < F.col("start_date")
    after = F.col("end_date").isNotNull() & (F.col("d") > F.col("end_date"))
    off_channel = ~F.col("channel").eqNullSafe(F.col("primary_channel"))
    return j.groupBy("campaign_id", "brand").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(before, F.col("n"))), F.lit(0)).cast("long").alias("before_start"),
        F.coalesce(F.sum(F.when(after, F.col("n"))), F.lit(0)).cast("long").alias("after_end"),
        F.coalesce(F.sum(F.when(off_channel, F.col("n"))), F.lit(0)).cast("long").alias("off_channel"),
        F.coalesce(F.sum(F.when(before | after, F.col("cost"))), F.lit(0.0)).alias("off_flight_spend"),
    ).select("campaign_id", "brand", F.col("n_rows").cast("long"), "before_start", "after_end",
             "off_channel", "off_flight_spend")


def channel_funnel(clean: DataFrame) -> DataFrame:
    """Per (brand, channel): spend, delivery sums (0 when all null) and funnel ratios."""
    agg = clean.groupBy("brand", "channel").agg(
        F.sum("cost").alias("spend"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c.lower()) for c in DELIVERY],
    )

    def ratio(num, den):
        return F.when(F.col(den) != 0, F.col(num) / F.col(den))

    return agg.select(
        "brand",
        "channel",
        "spend",
        "impressions",
        "clicks",
        "conversions",
        ratio("clicks", "impressions").alias("ctr"),
        ratio("conversions", "clicks").alias("cvr"),
        ratio("spend", "conversions").alias("cost_per_conversion"),
    )


# --- reference SQL (DuckDB) over the views campaign_records and campaigns ------------

CAMPAIGN_PERFORMANCE_SQL = with_clean(
    """SELECT m.campaign_id, m.campaign_name, m.brand, t.spend, t.revenue,
       CASE WHEN t.spend > 0 THEN (t.revenue - t.spend) / t.spend END AS roi,
       t.impressions, t.clicks, t.conversions
FROM (SELECT campaign_id, sum(cost) AS spend, sum(revenue) AS revenue,
             CAST(sum(Impressions) AS BIGINT) AS impressions, CAST(sum(Clicks) AS BIGINT) AS clicks,
             CAST(sum(Conversions) AS BIGINT) AS conversions
      FROM clean GROUP BY campaign_id) t
JOIN campaigns m ON m.campaign_id = t.campaign_id"""
)

TOP_CAMPAIGNS_BY_ROI_SQL = f"""SELECT brand, CAST(rank AS INTEGER) AS rank, campaign_id, spend, roi FROM (
  SELECT brand, campaign_id, spend, roi,
         row_number() OVER (PARTITION BY brand ORDER BY roi DESC, campaign_id) AS rank
  FROM ({CAMPAIGN_PERFORMANCE_SQL}) WHERE spend > 0)
WHERE rank <= {TOP_CAMPAIGNS}"""

CAMPAIGN_FLIGHT_COMPLIANCE_SQL = with_clean(
    """SELECT m.campaign_id, m.brand, count(*) AS n_rows,
       count(*) FILTER (WHERE CAST(c.period AS DATE) < m.start_date) AS before_start,
       count(*) FILTER (WHERE m.end_date IS NOT NULL AND CAST(c.period AS DATE) > m.end_date) AS after_end,
       count(*) FILTER (WHERE c.channel IS DISTINCT FROM m.primary_channel) AS off_channel,
       coalesce(sum(c.cost) FILTER (WHERE CAST(c.period AS DATE) < m.start_date
                   OR (m.end_date IS NOT NULL AND CAST(c.period AS DATE) > m.end_date)), 0) AS off_flight_spend
FROM clean c JOIN campaigns m ON m.campaign_id = c.campaign_id
GROUP BY m.campaign_id, m.brand"""
)

CHANNEL_FUNNEL_SQL = with_clean(
    """SELECT brand, channel, spend, impressions, clicks, conversions,
       CASE WHEN impressions <> 0 THEN clicks / impressions END AS ctr,
       CASE WHEN clicks <> 0 THEN conversions / clicks END AS cvr,
       CASE WHEN conversions <> 0 THEN spend / conversions END AS cost_per_conversion
FROM (SELECT brand, channel, sum(cost) AS spend,
             CAST(coalesce(sum(Impressions), 0) AS BIGINT) AS impressions,
             CAST(coalesce(sum(Clicks), 0) AS BIGINT) AS clicks,
             CAST(coalesce(sum(Conversions), 0) AS BIGINT) AS conversions
      FROM clean GROUP BY brand, channel)"""
)
