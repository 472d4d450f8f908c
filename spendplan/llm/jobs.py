"""Ready-made jobs over a folder of corpus tables; each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendplan.llm import (
    merkle, mixing, packing, pivot_index, quality_ranking, quality_rules, secret_scan, sharding, simhash, url_reputation, vector_codes, warc)
from spendplan.llm.shared import fresh_path
from spendplan.sources.tables import read_table


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3, ... takes."""
    return mixing.mixture_shares(read_table(spark, folder, "documents"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in packed sequences of 1024."""
    return packing.packed_pieces(read_table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of equal bytes that keep equal texts together."""
    return sharding.document_shards(read_table(spark, folder, "documents"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by rules and by its host's reputation; a page's outcome is the quality label of its id."""
    outcomes = read_table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    return url_reputation.judge_urls(read_table(spark, folder, "pages"), outcomes)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and report what reading them back gives."""
    return warc.archived_pages(read_table(spark, folder, "pages"), fresh_path(spark, "archives"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of passwords, keys and other secrets in every document."""
    return secret_scan.secret_spans(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document by SimHash."""
    return simhash.simhash_classes(read_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether quality rules keep it."""
    return quality_rules.judged_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every embedding at a cosine of 0.9."""
    return pivot_index.embedding_classes(read_table(spark, folder, "embeddings"))


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of eight bytes for every embedding, with their errors."""
    return vector_codes.vector_codes(read_table(spark, folder, "embeddings"))


def rank_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from which of two labelled ones is better."""
    return quality_ranking.scored_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A digest of the whole table, and for every document the proof that it belongs there."""
    return merkle.verified_documents(read_table(spark, folder, "documents"))
