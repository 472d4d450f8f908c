"""Merkle manifests: one digest for a whole table, and a short proof for every row.

Each row's digest is a leaf. The leaves of one key (a language, a partition)
are hashed two by two, level by level, into one subroot; the subroots, in key
order, are hashed the same way into the root. Whoever holds the root can check
any row with the siblings on its way up.

Only every ``SPAN``-th level is kept. When proofs are drawn, each aligned
subtree rebuilds the levels between from its stored nodes, hands out the
siblings and forgets the rest, so a task never holds more than 2 ** ``SPAN``
nodes and their ancestors.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendplan.llm.shared import stored

#: Levels of a tree between two that are kept.
SPAN = 10
#: Name of the tree above all subroots; those of keys start with "=" or are empty.
TOP = "top"


def row_digest(*values: Column) -> Column:
    """Lowercase hex SHA-256 of a row: per value its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``position``, from 0 in each ``tree`` by ``order``, and ``size``, the rows of the tree.

    One sort over all partitions; a large tree spreads over many of them.
    """
    order = ("tree", *order)
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
                  .withColumn("part", F.shiftright("row", 33)))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = stored(rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("count")).select(
        "tree", "part", (F.coalesce(F.sum("count").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("count").over(tree).alias("size")))
    return stored(rows.join(runs, ["tree", "part"]).withColumn("position", F.col("row") + F.col("shift")).drop("part", "row", "shift"))


def subtree(leaves: list[str], size: int) -> list[list[str]]:
    """Levels of an aligned subtree from its stored nodes up: ``SPAN`` of them, or as many as a tree of ``size`` nodes has."""
    levels = [leaves]
    for _ in range(min(SPAN, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([digest("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return levels


def in_order(nodes: pa.Table) -> tuple[pa.Table, list[str], int]:
    nodes = nodes.sort_by("position")
    return nodes, nodes["digest"].to_pylist(), nodes["size"][0].as_py()


def next_kept_level(nodes: DataFrame) -> DataFrame:
    """The nodes (tree, position, size, digest) ``SPAN`` levels higher; a finished tree keeps its one node."""

    def top(group: pa.Table) -> pa.Table:
        group, leaves, size = in_order(group)
        return pa.table({"tree": group["tree"][:1], "position": [group["position"][0].as_py() >> SPAN],
                         "size": [-(-size >> SPAN)], "digest": subtree(leaves, size)[-1]})

    return nodes.select("tree", "position", "size", "digest").groupBy("tree", F.shiftright("position", SPAN)).applyInArrow(
        top, "tree string, position long, size long, digest string")


def kept_levels(leaves: DataFrame) -> list[DataFrame]:
    """The numbered ``leaves`` and every kept level above them, up to one node a tree, each written once."""
    levels = [leaves]
    while len(levels) < 2 or (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        levels.append(stored(next_kept_level(levels[-1])))
    return levels


def with_paths(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """``nodes`` of one kept level with their siblings on the way to the root, ``left`` and ``right`` by level.

    ``parents``: tree, position, left, right of the next kept level. A level
    has a left or a right sibling, or neither where the last node is alone;
    the others are empty texts.
    """
    columns = nodes.columns
    path = [T.StructField(side, T.ArrayType(T.StringType())) for side in ("left", "right")]

    def descend(group: pa.Table, above: pa.Table) -> pa.Table:
        group, leaves, size = in_order(group)
        at, sides = np.arange(len(leaves)), ([], [])
        for level in subtree(leaves, size)[:-1]:
            level = np.array(["", *level, ""], object)  # node i stands at i + 1
            odd = at & 1 == 1
            sides[0].append(np.where(odd, level[at], ""))
            sides[1].append(np.where(odd, "", level[at + 2]))
            at = at >> 1
        for side, name in zip(sides, ("left", "right")):
            side += [np.full(len(leaves), sibling, object) for sibling in above[name][0].as_py()]
            flat = np.stack(side, axis=1).ravel() if side else []
            offsets = np.arange(len(leaves) + 1, dtype=np.int32) * len(side)
            group = group.append_column(name, pa.ListArray.from_arrays(offsets, pa.array(flat, pa.string())))
        return group.select([*columns, "left", "right"])

    return nodes.groupBy("tree", F.shiftright("position", SPAN)).cogroup(parents.groupBy("tree", "position")).applyInArrow(
        descend, T.StructType([*nodes.schema, *path]))


def manifest(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Proofs for all ``rows``: their columns, subroot, root, and the siblings ``left`` and ``right`` up to the root.

    ``rows`` hold the leaf in ``digest``, its tree in the text column ``key``
    and its place there in ``order``; rows equal in both go by digest. Null
    keys are a tree of their own, which comes first. The names tree, position,
    size and those of the results are taken; put other columns in a struct.
    An empty table has no proofs.
    """
    trees = kept_levels(numbered(rows.withColumn("tree", F.coalesce(F.concat(F.lit("="), key), F.lit(""))), order, "digest"))
    subroots = trees[-1].select("tree", F.col("digest").alias("subroot"))
    above = kept_levels(numbered(trees[-1].select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "digest"), "name"))
    root = above[-1].select("digest").first()
    none = F.array().cast("array<string>")
    paths = above[-1].select("tree", "position", none.alias("left"), none.alias("right"))
    for nodes in reversed(above[:-1]):
        paths = with_paths(nodes, paths)
    paths = stored(paths.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "left", "right"))
    for nodes in [*reversed(trees[1:-1]), trees[0].join(subroots, "tree")]:
        paths = with_paths(nodes, paths)
    return paths.withColumn("root", F.lit(root and root["digest"]).cast("string")).drop("tree", "position", "size")


def folded(leaf: Column, left: Column, right: Column) -> Column:
    """The root that ``leaf`` leads to with the given siblings."""
    return F.aggregate(F.arrays_zip(left.alias("left"), right.alias("right")), leaf, lambda below, by: F.sha2(F.concat(by["left"], below, by["right"]), 256))


def verified_documents(docs: DataFrame) -> DataFrame:
    """Proof and check of every document: doc_id, leaf, subroot, root, proof_sha256, folded_root, verified.

    ``docs``: doc_id, text, lang, source, n_chars. Trees are languages, by
    doc_id. To show that a proof catches changes, the documents whose id has a
    CRC-32 divisible by 7 are checked with n_chars raised by one (null stays).
    """
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(1)).otherwise(0)
    leaves = docs.select(
        "doc_id", "lang", row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text"))).alias("digest"),
        F.when((changed == 1) & F.col("n_chars").isNotNull(), row_digest(
            F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars") + 1, F.col("text"))).alias("claim"))
    found = manifest(stored(leaves), "lang", "doc_id")
    siblings = F.array_join(F.zip_with("left", "right", lambda a, b: F.concat(a, b)), "")
    return found.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("claim", "digest"), F.col("left"), F.col("right")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
