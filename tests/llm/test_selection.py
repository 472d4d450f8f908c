"""Mixing, sharding and packing."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendplan.llm.mixing import key_range, mix_documents, mixture_shares
from spendplan.llm.packing import pack_documents, packed_pieces
from spendplan.llm.sharding import document_shards
from tests.llm.rows import SCHEMA, documents, empty


def shared_by_weight(sizes: dict, most: float = 3.0) -> dict:
    """Targets by repeated sharing: sources above their limit stop there and the others share the rest."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    fixed: dict = {}
    while True:
        rest = sum(sizes.values()) - sum(fixed.values())
        open_weight = sum(weights[s] for s in order if s not in fixed)
        targets = fixed | {s: rest * weights[s] / open_weight for s in order if s not in fixed}
        above = [s for s in order if s not in fixed and targets[s] > most * sizes[s]]
        if not above:
            return targets
        fixed |= {s: most * sizes[s] for s in above}


def test_mix_meets_shared_targets_and_repeats(spark):
    docs = documents(spark)
    rows = mixture_shares(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r["size"])
        assert r.taken <= 3 * r["size"]
    want = shared_by_weight(sizes)
    for r in rows:
        assert r.target == pytest.approx(want[r.source])
        assert r.source_size == sizes[r.source]
    for source, target in want.items():
        assert abs(taken[source] - target) <= largest[source] / 2
    assert sorted(map(str, rows)) == sorted(map(str, mixture_shares(docs.repartition(5)).collect()))


def test_mixed_corpus_holds_the_counted_copies(spark):
    docs = documents(spark)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in mixture_shares(docs).collect())
    assert mix_documents(empty(spark)).count() == 0


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    docs = documents(spark, 300)
    rows = document_shards(docs, 4).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert len(rows) == docs.count()
    load, slots, by_text = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        assert (r["size"], r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]))
        load[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        by_text[r.text_crc32].add(r.shard)
    assert set(load) == {0, 1, 2, 3}
    assert max(load.values()) - min(load.values()) <= 2 * max(map(len, texts.values()))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) > 1 for s in by_text.values()) <= 1
    assert document_shards(empty(spark)).count() == 0


def test_a_group_larger_than_a_shard_fills_as_few_as_it_needs(spark):
    rows = [(i, "same text", "a", "x") for i in range(2000)] + [(5000 + i, f"text {i:04}", "a", "x") for i in range(2000)]
    shards = document_shards(spark.createDataFrame(rows, SCHEMA), 8).where("doc_id < 5000").groupBy("shard").count().collect()
    assert len(shards) <= 5  # half of all rows need four


def test_links_stay_whole_where_every_document_has_one(spark):
    pairs = spark.range(8000).selectExpr("id as doc_id", "concat('text of pair ', id div 2) as text")
    rows = document_shards(pairs, 8).groupBy("text_crc32").agg(F.count_distinct("shard").alias("shards"))
    assert rows.where("shards > 1").count() <= 20  # of 4000
    loads = [r[0] for r in document_shards(pairs, 8).groupBy("shard").agg(F.sum("size")).select("sum(size)").collect()]
    assert len(loads) == 8 and max(loads) - min(loads) <= 100
    few = spark.range(1600).selectExpr("id as doc_id", "concat('one of sixteen texts ', id % 16 + 10) as text", "1 as shard", "'x' as mass")
    assert document_shards(few, 8).groupBy("text_crc32").agg(F.count_distinct("shard").alias("shards")).where("shards > 1").count() == 0


def test_packed_sequences_hold_every_token_once(spark):
    docs = documents(spark)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = spark.createDataFrame([(9000, "  wide   gaps \n \n and  more  ", "a", "x"), (9001, "<|endoftext|> 'tis", "a", "x"),
                                 (9002, "end  <|endoftext|><|endoftext|>  \n <|endoftext| >", "a", "x")], docs.schema)
    docs = docs.unionByName(odd)
    want = defaultdict(list)
    for r in docs.collect():
        want[r.doc_id].append([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0])
    pieces = sorted(pack_documents(docs, length=64).collect(), key=lambda p: (p.sequence_id, p.offset))
    stream, at = [], 0
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert (p.sequence_id, p.offset) == divmod(at, 64) and len(ids) <= 64 - p.offset
        assert any(ids == d[p.start:p.start + len(ids)] and p.doc_tokens == len(d) for d in want[p.doc_id])
        at += len(ids)
        stream += ids
    assert len(stream) == sum(len(d) for ds in want.values() for d in ds)
    assert packed_pieces(empty(spark)).count() == 0


@pytest.mark.parametrize("quality", [0.1, 0.35, 1.0])
def test_no_key_range_holds_much_of_a_source(spark, quality):
    keys = spark.range(100_000).select((-F.ln((F.col("id") + 0.5) / 100_000) / quality).alias("key"))
    ranges = keys.groupBy(key_range(F.col("key")).alias("range")).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).orderBy("range").collect()
    assert max(r.n for r in ranges) < 1000 and all(a.high <= b.low for a, b in zip(ranges, ranges[1:]))
