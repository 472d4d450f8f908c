"""SimHash near-duplicates: exact search of fingerprints that differ in few bits.

Fingerprints are compared in tiles with numpy's exclusive-or and bit counts.
Tiles whose population counts differ by more than the radius can't hold a
link and are skipped. To keep tiles few, only fingerprints that agree in one
of ``radius + 1`` bit blocks meet: any two within the radius agree in at
least one, so the search stays exact. Equal fingerprints are searched once,
and a tile reports a link only if it joins two groups, so a group of many
near copies gives no more links than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendplan.llm.components import components
from spendplan.llm.shared import quoted, stored

#: Rows of a tile, and shingles hashed at a time.
TILE, BLOCK = 4096, 65_536


def fingerprint(text: str | None, width: int = 3, seed: int = 42) -> int:
    """64-bit SimHash over shingles of ``width`` words: a bit is 1 if set in over half the shingles' XXH64."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: ASCII case and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    shingles = max(1, len(words) - width + 1)
    stops = ends[width - 1:] if len(words) >= width else ends[-1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, shingles, BLOCK):
        spans = zip(starts[at:at + BLOCK].tolist(), stops[at:at + BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<i8")[0])


def fingerprinted(docs: DataFrame, width: int = 3) -> DataFrame:
    """doc_id, ``row_key`` (a hash of id and text) and the signed 64-bit ``fingerprint`` of every whole text; null counts as empty, whose fingerprint is 0."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, width) for text in texts], dtype="int64")

    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), compute("text").alias("fingerprint"))


def joining_links(cells: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of links within cells that join two groups not joined before.

    Rows are sorted by cell, then population count. Row i meets row i + 1,
    i + 2, ... while their cells agree and their counts differ by the radius at most.
    """
    counts = np.bitwise_count(prints).astype(np.int64)
    group = np.arange(len(prints))
    found: list[tuple[int, int]] = []
    at, step = np.arange(len(prints)), 0
    while True:
        step += 1
        at = at[at + step < len(prints)]
        at = at[(cells[at] == cells[at + step]) & (counts[at + step] - counts[at] <= radius)]
        if not len(at):
            return tuple(np.array(found, np.int64).reshape(-1, 2).T)
        near = at[(np.bitwise_count(prints[at] ^ prints[at + step]) <= radius) & (group[at] != group[at + step])]
        for i in near.tolist():
            a, b = i, i + step
            while group[a] != a:
                a = group[a]
            while group[b] != b:
                b = group[b]
            if a != b:
                group[max(a, b)] = min(a, b)
                found.append((i, i + step))
        while len(near) and (group != group[group]).any():
            group = group[group]


def near_links(prints: DataFrame, radius: int = 3, tile: int = TILE) -> DataFrame:
    """Links a, b between distinct 64-bit ``fingerprint`` values that connect all within ``radius`` bits."""
    blocks = radius + 1
    width = 64 // blocks
    value = [F.shiftrightunsigned("fingerprint", i * width).bitwiseAND((1 << width) - 1 if i < blocks - 1 else -1) for i in range(blocks)]
    rows = prints.select("fingerprint", F.bit_count("fingerprint").alias("ones"), F.posexplode(F.array(*value)).alias("block", "value"))
    # A cell with many rows is cut into tiles by population count and hash. Each pair of tiles within the radius meets in a task of its own.
    crowded = stored(rows.groupBy("block", "value").count().where(F.col("count") > tile).select(
        "block", "value", F.ceil(F.col("count") / tile).cast("int").alias("parts")))
    rows = rows.join(crowded, ["block", "value"], "left").withColumn("own", F.struct(
        "ones", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int").alias("part")))
    others = F.flatten(F.transform(
        F.sequence(F.col("ones") - radius, F.col("ones") + radius),
        lambda ones: F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda part: F.struct(ones.alias("ones"), part.alias("part")))))
    met = rows.withColumn("other", F.explode(F.when(F.col("parts").isNull(), F.array(F.col("own"))).otherwise(others)))
    tiles = F.when(F.col("parts").isNotNull(), F.struct(F.least("own", "other"), F.greatest("own", "other")))
    cell = F.xxhash64("block", "value", tiles)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            whole = int(np.searchsorted(batch["cell"].to_numpy(), batch["cell"].iloc[-1]))
            held = batch.iloc[whole:]
            yield links_of(batch.iloc[:whole])
        if held is not None:
            yield links_of(held)

    def links_of(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fingerprint"].to_numpy()
        i, j = joining_links(rows["cell"].to_numpy(), values.view(np.uint64), radius)
        return pd.DataFrame({"a": values[i], "b": values[j]})

    met = met.select(cell.alias("cell"), "ones", "fingerprint")
    return met.repartition("cell").sortWithinPartitions("cell", "ones").drop("ones").mapInPandas(compare, "a long, b long")


def classified(docs: DataFrame, width: int, radius: int) -> DataFrame:
    """Rows of :func:`fingerprinted` with ``component_id``, the smallest doc_id of their component."""
    rows = stored(fingerprinted(docs, width))
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = components(stored(near_links(distinct, radius)))
    classes = stored(
        distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = stored(classes.groupBy("component").agg(F.min("first_id").alias("component_id")))
    return rows.join(stored(classes.join(smallest, "component").select("fingerprint", "component", "component_id")), "fingerprint")


def simhash_classes(docs: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hex digits), component_id (the smallest doc_id it is linked with, at any remove).

    ``docs``: doc_id, text; other columns are ignored. Repeated rows are
    returned each. Null and empty texts share the fingerprint 0 and are linked
    like any other. A null doc_id is never a component's id unless all are.
    """
    return classified(docs, width, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` without near copies: of every component one row stays, that with the smallest doc_id.

    Rows without an id come last, and rows that share the id in the order of a
    hash. Columns are kept, whatever their names.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    keep = stored(classified(docs, width, radius).groupBy("component").agg(first).select("first.row_key"))
    keyed = docs.select(F.struct(*map(quoted, docs.columns)).alias("doc"), F.xxhash64("doc_id", "text").alias("row_key"))
    return keyed.join(keep, "row_key", "left_semi").dropDuplicates(["row_key"]).select("doc.*")
