"""Parquet tables of a planning workspace: one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def campaign_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "campaign_records")


def budget_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "budget_scenarios")


def campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "campaigns")


def spend_plans(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "spend_plans")


def region_budgets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "region_budgets")
