"""Curated campaign history: current lines, filled from master data, with standard channel names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendplan.operators.cleaning import clean_records


def _letters_and_digits(text: str) -> str:
    plain = unicodedata.normalize("NFD", text).casefold()
    return "".join(c for c in plain if unicodedata.category(c) in ("Lu", "Ll", "Lt", "Lm", "Lo", "Nd"))


@F.pandas_udf(T.StringType())
def folded(texts: pd.Series) -> pd.Series:
    """What spellings of one name have in common: its letters and digits without case and accents."""
    return texts.map(_letters_and_digits, na_action="ignore")


#: Computed where it stands: Spark would move conditions on its result below the grouping of names, and so fold the name of every row.
folded = folded.asNondeterministic()


def campaign_attributes(campaigns: DataFrame) -> DataFrame:
    """brand, region, objective and primary_channel per campaign_id; of repeated ids, the greatest row counts."""
    row = F.max(F.struct("brand", "region", "objective", "primary_channel")).alias("_c")
    return campaigns.where("campaign_id is not null").groupBy("campaign_id").agg(row).select("campaign_id", "_c.*")


def channel_names(spellings: DataFrame, attributes: DataFrame) -> DataFrame:
    """Every ``channel`` spelling with its ``standard`` name, null where none fits.

    Standard names are the campaigns' primary channels. Where these are spelled
    in several ways, the spelling on most campaigns counts, then the least.
    Names are folded once per distinct spelling, not per row.
    """
    spelled = attributes.where("primary_channel is not null").groupBy("primary_channel").agg((-F.count("*")).alias("rarity"))
    standard = spelled.withColumn("_fold", folded("primary_channel")).where("_fold <> ''").groupBy("_fold").agg(
        F.min_by("primary_channel", F.struct("rarity", "primary_channel")).alias("standard"))
    return spellings.select("channel").distinct().withColumn("_fold", folded("channel")).join(standard, "_fold", "left").select(
        "channel", "standard")


def curated_history(current: DataFrame, attributes: DataFrame, names: DataFrame, keep: tuple[str, ...] = (), carry: tuple[str, ...] = ()) -> DataFrame:
    """Clean rows of the ``current`` lines with brand and region filled from their campaign and standard channel names.

    ``keep`` adds attributes of the campaign, such as its objective, ``carry`` other columns of the line, in lower case.
    """
    filled = attributes.select("campaign_id", F.col("brand").alias("_brand"), F.col("region").alias("_region"), *keep)
    rows = clean_records(current, keep=("Region", *carry)).join(filled, "campaign_id", "left").join(names, "channel", "left")
    return rows.select(
        "record_id", "campaign_id", F.coalesce("brand", "_brand").alias("brand"), F.coalesce("Region", "_region").alias("region"),
        "period", F.coalesce("standard", "channel").alias("channel"), "cost", "roi", "revenue", *keep, *[F.col(c).alias(c.lower()) for c in carry])
