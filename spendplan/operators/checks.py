"""Pre-planning checks: budget rows and channel spellings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendplan.operators.cleaning import with_clean
from spendplan.operators.segments import join_on


def validate_budget_scenarios(budgets: DataFrame, clean: DataFrame) -> DataFrame:
    """One status per budget row: missing_budget, negative_budget, no_history or ok."""
    brands = clean.select("brand").distinct().withColumn("_history", F.lit(True))
    joined = join_on(budgets, brands, ["brand"], how="left")
    status = (
        F.when(F.col("budget").isNull(), F.lit("missing_budget"))
        .when(F.col("budget") < 0, F.lit("negative_budget"))
        .when(F.col("_history").isNull(), F.lit("no_history"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("scenario_id", "brand", "scenario", status.alias("status"))


@F.pandas_udf(T.StringType())
def normalize_channel(names: pd.Series) -> pd.Series:
    """Case-folded, white space trimmed and inner runs collapsed to one space."""
    return names.map(lambda s: None if s is None else " ".join(s.casefold().split()))


def channel_name_clashes(channels: DataFrame) -> DataFrame:
    """Channels of a brand whose normalized spelling another of its channels shares.

    ``channels`` is the distinct (brand, channel) list, so the Python step
    sees one row per spelling, never per record.
    """
    named = channels.select("brand", "channel").withColumn("normalized", normalize_channel("channel"))
    w = Window.partitionBy("brand", "normalized")
    return (
        named.withColumn("_spellings", F.count(F.lit(1)).over(w))
        .filter(F.col("_spellings") >= 2)
        .select("brand", "channel", "normalized")
    )


# --- reference SQL (DuckDB) over the views budget_scenarios and campaign_records -----

VALIDATE_BUDGET_SCENARIOS_SQL = with_clean(
    """SELECT b.scenario_id, b.brand, b.scenario,
       CASE WHEN b.budget IS NULL THEN 'missing_budget'
            WHEN b.budget < 0 THEN 'negative_budget'
            WHEN NOT EXISTS (SELECT 1 FROM clean c WHERE c.brand IS NOT DISTINCT FROM b.brand) THEN 'no_history'
            ELSE 'ok' END AS status
FROM budget_scenarios b"""
)
