"""Packing documents into training sequences: concatenate, then cut.

All documents form one stream of tokens, each document ended by a separator.
The stream is cut every ``length`` tokens, so only the very last sequence can
need padding. Two passes make the stream without a global sort. The first
tokenises each input partition and stores the ids with running counts; sums
over the partition totals then give every document its place in the stream,
and the second pass cuts there. A document that crosses a cut gives one
piece per sequence.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendplan.llm.shared import stored

#: How the vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The text that stands for the vocabulary's one added token, whose id follows those of the merged bytes.
ADDED = "<|endoftext|>"
#: Three white-space characters with a space in the middle: there a space may belong to either side.
WIDE_GAP = re.compile(r"\s \s")
#: A worker remembers the ids of chunks up to this length, and of so many, before it starts afresh.
SHORT, REMEMBERED = 14, 600_000


class ChunkIds(dict):
    """Ids (uint32 bytes) of text chunks that follow a space.

    The vocabulary splits text before every single space, so the ids of a
    text are those of its space-separated chunks in a row. Short chunks recur
    and are encoded once.
    """

    def __init__(self, ranks: str):
        super().__init__()
        with open(ranks, "rb") as lines:
            merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})

        self.added = np.array([len(merges)], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        ids = self.encode(f" {chunk}")
        if len(chunk) <= SHORT:
            self[chunk] = ids
        return ids

    def of(self, text: str) -> bytes:
        return self.added.join(map(self.between, text.split(ADDED)))

    def between(self, text: str) -> bytes:
        if WIDE_GAP.search(text):
            return self.encode(text)
        if len(self) > REMEMBERED:
            self.clear()
        first, *rest = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


@functools.lru_cache(maxsize=2)
def chunk_ids(ranks: str) -> ChunkIds:
    return ChunkIds(ranks)


def tokenized(docs: DataFrame, tokenizer: str, separator: int = 0) -> DataFrame:
    """Per document: doc_id, ``ids`` (uint32 bytes, separator last), input ``part`` and the ids ``before`` it there."""
    end = np.array([separator], "<u4").tobytes()

    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("part", T.IntegerType()), T.StructField("before", T.LongType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, before = chunk_ids(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [known.of(text or "") + end for text in batch["text"].to_pylist()]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            ends = before + sizes.cumsum()
            before += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.full(len(ids), part, np.int32)), pa.array(ends - sizes), pa.array(sizes), pa.array(ids, pa.binary())],
                names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = 1024) -> DataFrame:
    """Pieces of the packed sequences: doc_id, start, doc_tokens, sequence_id, offset, ids.

    ``docs``: doc_id, text; other columns are ignored. ``tokenizer`` is
    the path, on every executor, of a byte-level vocabulary's rank file; by
    default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``. ``<|endoftext|>`` in
    a text is the one id that the vocabulary has for it. ``ids`` are the piece's token ids as little-endian
    unsigned 32-bit integers (``numpy.frombuffer(ids, "<u4")``), ``start`` the
    ids of the document before the piece, ``offset`` its place in the
    sequence. A null or empty text is its separator alone; repeated rows are
    packed each. An empty table gives no pieces.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = stored(tokenized(docs, tokenizer))
    earlier = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(tokens.groupBy("part").agg(F.sum("doc_tokens").alias("tokens")).select(
        "part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("part_start")))
    at = F.col("part_start") + F.col("before")
    placed = tokens.join(parts, "part").withColumn("at", at).withColumn("end", at + F.col("doc_tokens"))
    pieces = placed.withColumn("sequence_id", F.explode(F.sequence(
        F.floor(F.col("at") / length), F.floor((F.col("end") - 1) / length))))
    window = F.col("sequence_id") * length
    first, last = F.greatest("at", window), F.least("end", window + length)
    return pieces.select(
        "doc_id", (first - F.col("at")).alias("start"), "doc_tokens", "sequence_id", (first - window).alias("offset"),
        F.substring("ids", ((first - F.col("at")) * 4 + 1).cast("int"), ((last - first) * 4).cast("int")).alias("ids"))


def packed_pieces(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pieces of 1024-token sequences with their length and a checksum in place of the ids."""
    return pack_documents(docs, tokenizer).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")
