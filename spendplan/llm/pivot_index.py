"""Near-duplicate embeddings by a pivot-permutation index.

Every vector is described by its nearest reference points (pivots). Similar
vectors see the same pivots nearby, so candidates are found through inverted
lists, one per pivot: two vectors that share at least ``SHARED`` pivots are
compared exactly, in the list of the first one they share. Long lists are cut
into tiles, and each pair of tiles is compared by a task of its own.

Real embeddings often share a direction, which would make every vector see the
same pivots. So the mean is subtracted before pivots are chosen and ordered;
cosines are verified with the vectors as they came. How many pivots describe a
vector is fitted too: just enough for pairs at the least cosine to meet.

No two pivots are close to each other. Several pivots inside one group of near
copies would be ordered almost at random by its members, which then share none.

Equal vectors are indexed once. A task returns the number of links of each
vector and only those links that join two groups, so a clique of near copies
isn't written out pair by pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendplan.llm.components import components
from spendplan.llm.shared import stored

#: Pivots that similar vectors have in common, and the cosine that no two pivots exceed.
SHARED, APART = 2, 0.6
#: Share of trial pairs that must meet in the index.
MET = 0.98
#: Vectors from which the pivots are chosen, and rows of a tile.
SAMPLE, TILE = 4096, 1024


def usable(vector: Column) -> Column:
    """Whether a vector is not null, has only finite components and isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of extreme components finite
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def choose_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """At most ``count`` unit vectors far from each other: each next pivot is the one least similar to those chosen."""
    chosen, closest = [0], vectors @ vectors[0]
    while len(chosen) < min(count, len(vectors)) and closest.min() <= APART:
        chosen.append(int(closest.argmin()))
        closest = np.maximum(closest, vectors @ vectors[chosen[-1]])
    return vectors[chosen]


def nearness(vectors: np.ndarray, centre: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Pivot numbers, nearest first, of each unit vector as seen from ``centre``."""
    return np.argsort(-((vectors - centre) @ pivots.T), axis=1, kind="stable")


def description_length(vectors: np.ndarray, centre: np.ndarray, pivots: np.ndarray, least: float) -> int:
    """How many nearest pivots must describe a vector so that similar ones share ``SHARED`` of them.

    Tried on pairs of sampled unit vectors: those that are similar, and for
    the others the point between them that is just similar to the first.
    """
    shared = min(SHARED, len(pivots))
    a, b = vectors, np.roll(vectors, 1, axis=0)
    cosine = (a * b).sum(axis=1, keepdims=True)
    similar = cosine[:, 0] >= least
    across = b - cosine * a
    across /= np.maximum(np.sqrt((across * across).sum(axis=1, keepdims=True)), 1e-300)
    b = np.where(similar[:, None], b, least * a + (1 - least * least) ** 0.5 * across)
    ranks = [np.argsort(nearness(side, centre, pivots), axis=1) for side in (a, b)]
    enough = np.partition(np.maximum(*ranks), shared - 1, axis=1)[:, shared - 1] + 1
    return int(max(np.quantile(enough[kind], MET, method="higher") for kind in (similar, ~similar) if kind.any()))


def tile_links(rows: pd.DataFrame, pivot: int, shared: int, least: float) -> pd.DataFrame:
    """Verified links among ``rows`` (node, copies, vector, pivots, side) of one list.

    Links need ``shared`` common pivots, the first of which is ``pivot``. Sides 0 and 1 are two tiles and only meet each other; a single tile, side 0, meets itself.
    """
    node, copies, side = (rows[c].to_numpy() for c in ("node", "copies", "side"))
    vectors = unit(rows["vector"])
    a = np.flatnonzero(side == 0)
    b = np.flatnonzero(side == 1) if side.any() else a
    near = vectors[a] @ vectors[b].T >= least
    near &= node[a][:, None] != node[b][None, :]
    some_a, some_b = near.any(axis=1), near.any(axis=0)
    near, a, b = near[np.ix_(some_a, some_b)], a[some_a], b[some_b]
    if near.any():
        seen, place = np.unique(np.stack(rows["pivots"]), return_inverse=True)
        sees = np.zeros((len(rows), len(seen)), np.float32)
        np.put_along_axis(sees, place.reshape(len(rows), -1), 1, axis=1)
        earlier = sees[:, seen < pivot]
        near &= (sees[a] @ sees[b].T >= shared) & (earlier[a] @ earlier[b].T == 0)
    links = np.zeros(len(rows), np.int64)
    np.add.at(links, a, near @ copies[b])
    if side.any():
        np.add.at(links, b, near.T @ copies[a])
    # Spread the smallest row number through the links: who takes a new number from a neighbour keeps that link.
    group, joins = np.arange(len(rows)), []
    while near.any():
        from_b = np.where(near, group[b][None, :], len(rows))
        from_a = np.where(near, group[a][:, None], len(rows))
        best_b, best_a = from_b.argmin(axis=1), from_a.argmin(axis=0)
        lower_a = np.flatnonzero(from_b.min(axis=1) < group[a])
        lower_b = np.flatnonzero(from_a.min(axis=0) < group[b])
        if not len(lower_a) and not len(lower_b):
            break
        new = group.copy()
        np.minimum.at(new, a[lower_a], group[b[best_b[lower_a]]])
        np.minimum.at(new, b[lower_b], group[a[best_a[lower_b]]])
        joins += [*zip(a[lower_a], b[best_b[lower_a]]), *zip(b[lower_b], a[best_a[lower_b]])]
        group = new
    i, j = np.array(joins, np.int64).reshape(-1, 2).T
    counted = np.flatnonzero(links)
    return pd.DataFrame({
        "node": np.concatenate([node[counted], node[i]]), "links": np.concatenate([links[counted], np.zeros(len(i), np.int64)]),
        "other": pd.array(np.concatenate([node[counted], node[j]]), "Int64")})


def similar_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Links between distinct vectors: node, links (copies of other vectors it is linked with), other (a linked node, or itself).

    ``vectors``: node (long, unique), vector (usable, all of one length), copies.
    """
    count = vectors.count()
    if not count:
        return vectors.sparkSession.createDataFrame([], "node long, links long, other long")
    sample = vectors.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").toPandas()
    known = unit(sample["vector"])
    centre = known.mean(axis=0)
    seen = known - centre
    seen /= np.maximum(np.sqrt((seen * seen).sum(axis=1, keepdims=True)), 1e-300)
    # lists grow as fast as their number
    pivots = choose_pivots(seen, max(16, int(count**0.5)))
    nearest, shared = description_length(known, centre, pivots, least), min(SHARED, len(pivots))

    @F.pandas_udf("array<int>")
    def permutation(batch: pd.Series) -> pd.Series:
        return pd.Series(list(np.sort(nearness(unit(batch), centre, pivots)[:, :nearest], axis=1).astype(np.int32)))

    # The first of several shared pivots is never among a vector's last ones, so those need no entry.
    entries = F.explode(F.slice("pivots", 1, nearest - shared + 1)).alias("pivot")
    described = stored(vectors.withColumn("pivots", permutation("vector")))
    lengths = stored(described.select(entries).groupBy("pivot").count().select(
        "pivot", F.ceil(F.col("count") / TILE).cast("int").alias("tiles")))
    listed = described.select("*", entries).join(lengths, "pivot").withColumn(
        "tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
    met = listed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "pivot", F.least("tile", "with").alias("low"), F.greatest("tile", "with").alias("high"),
        (F.col("tile") > F.col("with")).cast("int").alias("side"), "node", "copies", "vector", "pivots")

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        if key[1] != key[2] and rows["side"].nunique() < 2:
            return pd.DataFrame({"node": [], "links": [], "other": []}, dtype="int64")
        return tile_links(rows, int(key[0]), shared, least)

    return met.groupBy("pivot", "low", "high").applyInPandas(compare, "node long, links long, other long")


def embedding_classes(embeddings: DataFrame, least: float = 0.9) -> DataFrame:
    """Per vector: vec_id, n_links (other vectors with a cosine of at least ``least``), component_id, kept.

    ``embeddings``: vec_id, embedding; other columns are ignored. A component
    is named by its smallest vec_id, whose row is kept. Null, zero and
    non-finite vectors link with nothing; vectors of another length than most
    are compared among themselves. Repeated rows are vectors each.
    """
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector"), usable(F.col("embedding")).alias("usable"))
    distinct = stored(rows.where("usable").groupBy("vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id")).withColumn(
        "node", F.monotonically_increasing_id()))
    found = None
    for (length,) in distinct.select(F.size("vector")).distinct().collect():
        part = similar_vectors(distinct.where(F.size("vector") == length).select("node", "vector", "copies"), least)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = stored(found)
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = components(found.where("node <> other").select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = stored(distinct.join(links, "node", "left").join(classes, "node", "left").select(
        "vector", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")))
    smallest = stored(named.groupBy("component").agg(F.min("first_id").alias("component_id")))
    named = stored(named.join(smallest, "component").select("vector", "n_links", "component_id"))
    linked = rows.where("usable").join(named, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
