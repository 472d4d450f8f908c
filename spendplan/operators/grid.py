"""The zero-filled period x channel spend grid of each segment.

Per segment, P = its periods and K = its channels among the cells; the grid
holds every (period, channel) pair, spend 0 where no cell exists, plus the
period's total revenue. Periods without a clean row are not added.

The grid is built without pairing rows: each period collects its own cells
(at most K of them) into a map, joins the segment's sorted channel list (one
row per segment), and reads a dense spend vector off the map. The long grid
is that vector exploded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendplan.operators.history import with_cells
from spendplan.operators.segments import drop_stand_in, join_on, keys, with_keys


def invalid_spend(c):
    """Spend where log(1 + spend) is undefined: -1 or less, or not finite."""
    return (c <= -1.0) | F.isnan(c) | (F.abs(c) == float("inf"))


def segment_channels(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """(keys..., channels, n_channels): each segment's channels sorted by code point."""
    k = keys(by)
    return (
        with_keys(cells, by)
        .groupBy(*k)
        .agg(F.sort_array(F.collect_set("channel")).alias("channels"))
        .withColumn("n_channels", F.size("channels").cast("long"))
    )


def period_cells(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """(keys..., period, revenue, spend_by_channel, n_invalid): one row per period."""
    k = keys(by)
    return (
        with_keys(cells, by)
        .groupBy(*k, "period")
        .agg(
            F.sum("total_revenue").alias("revenue"),
            F.map_from_entries(F.collect_list(F.struct("channel", "total_spend"))).alias(
                "spend_by_channel"
            ),
            F.count(F.when(invalid_spend(F.col("total_spend")), F.lit(1))).alias("n_invalid"),
        )
    )


def period_vectors(cells: DataFrame, by: Sequence[str], channels: DataFrame | None = None) -> DataFrame:
    """(keys..., period, revenue, channels, spend, n_invalid): dense spend per period.

    ``spend`` is aligned with the segment's sorted ``channels``; absent cells
    are 0. ``channels`` may be given (from ``segment_channels``) to fix the
    channel list, e.g. to the whole history when fitting on a subset.
    """
    k = keys(by)
    if channels is None:
        channels = segment_channels(cells, by)
    periods = period_cells(cells, by)
    joined = join_on(periods, channels.select(*k, "channels"), k)
    return joined.select(
        *k,
        "period",
        "revenue",
        "channels",
        F.transform(
            "channels",
            lambda c: F.coalesce(F.try_element_at(F.col("spend_by_channel"), c), F.lit(0.0)),
        ).alias("spend"),
        "n_invalid",
    )


def model_grid(cells: DataFrame, by: Sequence[str] = ("brand",)) -> DataFrame:
    """Long grid: (by..., period, channel, spend, revenue) over every P x K pair."""
    k = keys(by)
    vec = period_vectors(cells, by)
    return drop_stand_in(
        vec.select(*k, "period", "revenue", F.explode(F.arrays_zip("channels", "spend")).alias("z")).select(
            *k,
            "period",
            F.col("z.channels").alias("channel"),
            F.col("z.spend").alias("spend"),
            "revenue",
        )
    )


def log_features(grid: DataFrame, by: Sequence[str] = ("brand",)) -> DataFrame:
    """(by..., period, channel, spend, log_spend): log_spend = ln(1 + spend), null if spend <= -1."""
    return grid.select(
        *by,
        "period",
        "channel",
        "spend",
        F.when(F.col("spend") > -1.0, F.log1p("spend")).alias("log_spend"),
    )


def channel_columns(names: Sequence[str], taken: Sequence[str] = ()) -> dict[str, str]:
    """A column name per exact channel text.

    Tables can't hold names that differ only in case. Of such texts the first
    by code point keeps its name and the others get the suffix `` (2)``,
    `` (3)``, ...; so does a channel named like a column in ``taken``.
    """
    used = {c.lower() for c in taken}
    columns = {}
    for name in sorted(names):
        column, n = name, 1
        while column.lower() in used:
            n += 1
            column = f"{name} ({n})"
        used.add(column.lower())
        columns[name] = column
    return columns


def spend_pivot(grid: DataFrame, by: Sequence[str] = ("brand",)) -> DataFrame:
    """Wide spend matrix: one row per (segment, period), one column per channel, 0 where nothing was spent.

    The column list is the distinct channel texts, read to the driver. A
    column's metadata holds its exact text under ``channel``. Every task puts
    its part of a period into one wide row before anything is shuffled.
    """
    names = [r[0] for r in grid.select("channel").distinct().collect()]
    k = [*by, "period"]
    columns = channel_columns(names, k)
    if not columns:
        return grid.select(*k).distinct()
    return grid.groupBy(*k).agg(*[
        F.coalesce(F.max(F.when(F.col("channel") == name, F.col("spend"))), F.lit(0.0)).alias(column, metadata={"channel": name})
        for name, column in columns.items()])


# --- reference SQL (DuckDB) over the view campaign_records ------------------------

GRID_SQL = """grid AS (
  SELECT p.brand, p.period, ch.channel, coalesce(c.total_spend, 0.0) AS spend, p.revenue
  FROM (SELECT brand, period, sum(total_revenue) AS revenue FROM cells GROUP BY brand, period) p
  JOIN (SELECT DISTINCT brand, channel FROM cells) ch ON p.brand IS NOT DISTINCT FROM ch.brand
  LEFT JOIN cells c ON c.brand IS NOT DISTINCT FROM p.brand AND c.period = p.period AND c.channel = ch.channel
)"""

PREPARE_MODEL_MATRIX_SQL = with_cells("SELECT brand, period, channel, spend, revenue FROM grid", (GRID_SQL,))

LOG_FEATURES_SQL = with_cells(
    "SELECT brand, period, channel, spend, CASE WHEN spend > -1 THEN ln(1 + spend) END AS log_spend FROM grid",
    (GRID_SQL,),
)

SEGMENT_FIT_STATUS_SQL = with_cells(
    """SELECT p.brand, p.n_periods, ch.n_channels, p.n_invalid_cells,
       CASE WHEN p.n_invalid_cells > 0 THEN 'invalid_log' WHEN p.n_periods < 2 THEN 'single_period' ELSE 'ok' END AS status
FROM (SELECT brand, count(DISTINCT period) AS n_periods,
             count(*) FILTER (WHERE total_spend <= -1) AS n_invalid_cells FROM cells GROUP BY brand) p
JOIN (SELECT brand, count(DISTINCT channel) AS n_channels FROM cells GROUP BY brand) ch
  ON p.brand IS NOT DISTINCT FROM ch.brand"""
)
