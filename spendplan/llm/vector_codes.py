"""Compressing vectors to short codes: product quantization in exact integers.

Vectors become integers and are cut into parts. Every part position has a
codebook, learned by k-means over all vectors, and a vector's code is the index
of the nearest entry for each part. All arithmetic is exact, so the same table
gives the same codes on any cluster, however its rows are spread.

The dot products behind the distances run as float64 matrix products (BLAS).
Integers too large for that are broken into limbs small enough for every sum of
products to stay below 2 ** 53, where float64 is exact; the products of limbs
are put together again as 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendplan.llm.shared import stored

#: Integer steps in a component of 1.
SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """``values`` as float64 digits in base 2 ** ``bits``, lowest first, the last one signed; one digit if they are small."""
    digits = []
    while np.abs(values).max(initial=0) >= 1 << bits:
        digits.append((values & (1 << bits) - 1).astype(np.float64))
        values = values >> bits
    return [*digits, values.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of integer matrices, exact where the results fit 64 bits; ``a`` and ``b`` may be stacks of matrices."""
    bits = (53 - int(a.shape[-1]).bit_length()) // 2
    total = np.zeros((*a.shape[:-1], b.shape[-1]), np.int64)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(limbs(b, bits)):
            total += (x @ y).astype(np.int64) << bits * (i + j)
    return total


def nearest(parts: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry, the first of equally near ones, and its squared distance.

    ``parts``: (position, vector, component); ``books``: (position, entry, component).
    """
    largest = max(int(np.abs(parts).max(initial=0)), int(np.abs(books).max(initial=0)))
    if parts.shape[0] * parts.shape[2] * (2 * largest) ** 2 >= 2**63:
        raise ValueError(f"squared distances of components up to {largest / SCALE:g} don't fit 64 bits; rescale the vectors")
    distance = (books * books).sum(axis=2)[:, None, :] - 2 * exact_products(parts, books.transpose(0, 2, 1))
    index = distance.argmin(axis=2)
    return index, np.take_along_axis(distance, index[:, :, None], 2)[:, :, 0] + (parts * parts).sum(axis=2)


def in_parts(rows: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as (position, vector, component); the last part is filled up with zeros."""
    values = np.zeros((len(rows), PARTS * width), np.int64)
    if len(rows):
        given = rows.flatten().to_numpy().reshape(len(rows), -1)
        values[:, :given.shape[1]] = given
    return values.reshape(len(rows), PARTS, width).transpose(1, 0, 2)


def part_sums(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task: position, entry, component, and the sum and number of the parts that are nearest to that entry."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            parts = in_parts(batch["vector"], books.shape[2])
            index, _ = nearest(parts, books)
            chosen = (index[:, None, :] == np.arange(books.shape[1])[None, :, None]).astype(np.int64)
            sums += exact_products(chosen, parts)
            counts += chosen.sum(axis=2)
        position, entry, component = (x.ravel() for x in np.indices(books.shape))
        yield pa.RecordBatch.from_pydict({
            "position": position, "entry": entry, "component": component, "total": sums.ravel(), "count": np.repeat(counts.ravel(), books.shape[2])})

    return add_up


def learn_codebooks(vectors: DataFrame, length: int) -> np.ndarray:
    """Codebooks (position, entry, component) of stored integer ``vectors`` (vec_id, vector) of one ``length``.

    They start as the parts of the smallest ids' vectors, and each round moves
    every entry to the floored mean of the parts nearest to it. All vectors
    count; only sums reach the driver.
    """
    first = vectors.groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy(F.asc_nulls_last("vec_id")).limit(ENTRIES)
    books = in_parts(pa.array([r["vector"] for r in first.collect()], pa.list_(pa.int64())), -(-length // PARTS))
    for _ in range(ROUNDS):
        sums = vectors.select("vector").mapInArrow(part_sums(books), "position long, entry long, component long, total long, count long")
        books = books.copy()
        for row in sums.groupBy("position", "entry", "component").agg(F.sum("total").alias("total"), F.sum("count").alias("count")).where("count > 0").collect():
            books[row["position"], row["entry"], row["component"]] = row["total"] // row["count"]
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` (vec_id, label, vector) as vec_id, label, ``code`` (two hex digits a part) and ``error``, the squared distance to what the code stands for."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index, error = nearest(in_parts(batch["vector"], books.shape[2]), books)
            codes = [row.tobytes().hex() for row in index.T.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(codes, pa.string()), pa.array(error.sum(axis=0))], names=["vec_id", "label", "code", "error"])

    kept = vectors.select("vec_id", "label", "vector")
    return kept.mapInArrow(coded, kept.drop("vector").schema.add("code", "string").add("error", "long"))


def vector_codes(embeddings: DataFrame) -> DataFrame:
    """Per vector: vec_id, code, error, label_error (errors summed over its label) and codebooks_sha256.

    ``embeddings``: vec_id, embedding, label; other columns are ignored.
    Vectors that are null or hold null or non-finite components are left out;
    zero vectors count. Repeated rows are coded each. Vectors of
    another length have codebooks of their own, and a length that 8 doesn't
    divide is filled up with zeros. An empty table has no codes.
    """
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    vectors = stored(embeddings.where(finite).select("vec_id", "label", vector.alias("vector")))
    found = None
    for (length,) in vectors.select(F.size("vector")).distinct().collect():
        same = vectors.where(F.size("vector") == length)
        books = learn_codebooks(same, length)
        listed = ",".join(map(str, books.ravel().tolist()))
        part = encode(same, books).withColumn("codebooks_sha256", F.lit(hashlib.sha256(listed.encode()).hexdigest()))
        found = part if found is None else found.unionByName(part)
    if found is None:
        return vectors.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("code", "string"), ("error", "long"), ("label_error", "long"), ("codebooks_sha256", "string"))])
    found = stored(found)
    key = (F.col("label").isNull().alias("unlabelled"), F.coalesce(F.col("label").cast("string"), F.lit("")).alias("name"))
    totals = stored(found.groupBy(*key).agg(F.sum("error").alias("label_error")))
    return found.select("*", *key).join(totals, ["unlabelled", "name"]).select("vec_id", "code", "error", "label_error", "codebooks_sha256")
