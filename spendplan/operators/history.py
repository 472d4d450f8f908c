"""Historical aggregates of clean campaign rows.

The central table is ``cells``: one row per (segment, period, channel) with
the summed spend and revenue. It is the only step that shuffles raw rows;
everything later reads aggregates. Spark's partial aggregation combines rows
map-side before the shuffle, so even a segment holding a large share of all
rows sends at most one partial row per (period, channel) per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendplan.operators.cleaning import with_clean
from spendplan.operators.segments import drop_stand_in, keys, with_keys


def channel_period_totals(clean: DataFrame, by: Sequence[str] = ("brand",)) -> DataFrame:
    """Cells: (by..., period, channel, total_spend, total_revenue, n_rows)."""
    k = keys(by)
    return drop_stand_in(
        with_keys(clean, by)
        .groupBy(*k, "period", "channel")
        .agg(
            F.sum("cost").alias("total_spend"),
            F.sum("revenue").alias("total_revenue"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def period_revenue(cells: DataFrame, by: Sequence[str] = ("brand",)) -> DataFrame:
    """Total revenue per (by..., period) over all channels: the model's target."""
    k = keys(by)
    return drop_stand_in(
        with_keys(cells, by).groupBy(*k, "period").agg(F.sum("total_revenue").alias("revenue"))
    )


def spend_revenue_trend(cells: DataFrame, by: Sequence[str] = ("brand",)) -> DataFrame:
    """Total spend and revenue per (by..., period): the data of the trend chart."""
    k = keys(by)
    return drop_stand_in(
        with_keys(cells, by)
        .groupBy(*k, "period")
        .agg(
            F.sum("total_spend").alias("total_spend"),
            F.sum("total_revenue").alias("total_revenue"),
        )
    )


def channel_list(cells: DataFrame, by: Sequence[str] = ("brand",)) -> DataFrame:
    """Distinct channels per segment, with the number of periods each appears in."""
    k = keys(by)
    return drop_stand_in(
        with_keys(cells, by).groupBy(*k, "channel").agg(F.count(F.lit(1)).alias("n_periods"))
    )


def historical_totals(cells: DataFrame, by: Sequence[str] = ("brand",)) -> DataFrame:
    """Grand totals of spend, revenue and clean rows per segment."""
    k = keys(by)
    return drop_stand_in(
        with_keys(cells, by)
        .groupBy(*k)
        .agg(
            F.sum("total_spend").alias("total_spend"),
            F.sum("total_revenue").alias("total_revenue"),
            F.sum("n_rows").alias("n_rows"),
        )
    )


def net_roi(revenue: str, spend: str):
    """(revenue - spend) / spend when spend > 0, else null."""
    return F.when(F.col(spend) > 0, (F.col(revenue) - F.col(spend)) / F.col(spend))


def historical_roi(totals: DataFrame, by: Sequence[str] = ("brand",)) -> DataFrame:
    """Net historical ROI per segment from ``historical_totals``."""
    return totals.select(
        *by,
        "total_spend",
        "total_revenue",
        net_roi("total_revenue", "total_spend").alias("historical_roi"),
    )


def channel_historical_roi(cells: DataFrame, by: Sequence[str] = ("brand",)) -> DataFrame:
    """Spend, revenue and net ROI per (segment, channel)."""
    k = keys(by)
    agg = (
        with_keys(cells, by)
        .groupBy(*k, "channel")
        .agg(F.sum("total_spend").alias("spend"), F.sum("total_revenue").alias("revenue"))
    )
    return drop_stand_in(agg.withColumn("roi", net_roi("revenue", "spend")))


def invalid_log_cells(cells: DataFrame, by: Sequence[str] = ("brand",)) -> DataFrame:
    """Cells whose total spend is -1 or less: log(1 + spend) is undefined there."""
    return cells.filter(F.col("total_spend") <= -1.0).select(*by, "period", "channel", "total_spend")


def data_profile(validated: DataFrame, raw_columns: int) -> DataFrame:
    """One row: raw rows and columns, clean rows, periods, channels and brands.

    ``validated`` is every raw row with its status (``validate_records``); a
    single aggregation pass counts everything, distinct counts exact.
    """
    ok = F.col("status") == "ok"
    stats = validated.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(ok, F.lit(1))).alias("clean_rows"),
        F.count_distinct(F.when(ok, F.col("_period"))).alias("n_periods"),
        F.count_distinct(F.when(ok, F.col("Channel_Used"))).alias("n_channels"),
        F.count_distinct(F.when(ok, F.col("Brand"))).alias("n_named_brands"),
        # a null brand among clean rows is one more brand
        F.max(F.when(ok & F.col("Brand").isNull(), F.lit(1)).otherwise(F.lit(0))).alias("null_brand"),
    )
    return stats.select(
        F.col("raw_rows").cast("long"),
        F.lit(raw_columns).cast("long").alias("raw_columns"),
        F.col("clean_rows").cast("long"),
        F.col("n_periods").cast("long"),
        F.col("n_channels").cast("long"),
        (F.col("n_named_brands") + F.coalesce(F.col("null_brand"), F.lit(0))).cast("long").alias("n_brands"),
    )


# --- reference SQL (DuckDB) over the view campaign_records ------------------------

CELLS_SQL = """cells AS (
  SELECT brand, period, channel, sum(cost) AS total_spend, sum(revenue) AS total_revenue,
         count(*) AS n_rows
  FROM clean GROUP BY brand, period, channel
)"""


def with_cells(sql: str, ctes: tuple[str, ...] = ()) -> str:
    """Prefix ``sql`` with the clean rows and the ``cells`` CTE, then ``ctes``."""
    return with_clean(sql, (CELLS_SQL, *ctes))


CHANNEL_PERIOD_TOTALS_SQL = with_cells("SELECT * FROM cells")

PERIOD_REVENUE_SQL = with_cells(
    "SELECT brand, period, sum(total_revenue) AS revenue FROM cells GROUP BY brand, period"
)

SPEND_REVENUE_TREND_SQL = with_cells(
    "SELECT brand, period, sum(total_spend) AS total_spend, sum(total_revenue) AS total_revenue "
    "FROM cells GROUP BY brand, period"
)

CHANNEL_LIST_SQL = with_cells(
    "SELECT brand, channel, count(DISTINCT period) AS n_periods FROM cells GROUP BY brand, channel"
)

HISTORICAL_TOTALS_SQL = with_clean(
    "SELECT brand, sum(cost) AS total_spend, sum(revenue) AS total_revenue, count(*) AS n_rows "
    "FROM clean GROUP BY brand"
)

HISTORICAL_ROI_SQL = with_clean(
    "SELECT brand, sum(cost) AS total_spend, sum(revenue) AS total_revenue, "
    "CASE WHEN sum(cost) > 0 THEN (sum(revenue) - sum(cost)) / sum(cost) END AS historical_roi "
    "FROM clean GROUP BY brand"
)

CHANNEL_HISTORICAL_ROI_SQL = with_clean(
    "SELECT brand, channel, sum(cost) AS spend, sum(revenue) AS revenue, "
    "CASE WHEN sum(cost) > 0 THEN (sum(revenue) - sum(cost)) / sum(cost) END AS roi "
    "FROM clean GROUP BY brand, channel"
)

INVALID_LOG_CELLS_SQL = with_cells(
    "SELECT brand, period, channel, total_spend FROM cells WHERE total_spend <= -1"
)

DATA_PROFILE_SQL = with_clean(
    """SELECT (SELECT count(*) FROM campaign_records) AS raw_rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'campaign_records') AS raw_columns,
       count(*) AS clean_rows, count(DISTINCT period) AS n_periods, count(DISTINCT channel) AS n_channels,
       count(DISTINCT brand) + max(CASE WHEN brand IS NULL THEN 1 ELSE 0 END) AS n_brands
FROM clean"""
)
