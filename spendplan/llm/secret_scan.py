"""Finding secrets: fixed patterns, and random-looking strings by character Markov models.

The patterns find assignments of passwords and keys, access key ids and long
hexadecimal strings. Two first-order Markov models then judge every long token
in the text outside these: one of random strings, one of ordinary identifiers.
A token is a secret if its characters' transitions are much likelier under the
first. The models are counted from labelled tokens. By default what the
patterns found and a set of drawn strings are random, every other long token is
ordinary.

Everything is a Spark expression over whole texts. Positions are code points,
the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendplan.llm.shared import quoted, stored

#: An assigned value counts from 6 characters on. The look at one letter first spares trying every name at every place.
ASSIGN = r"""(?=[AaPpSsTt])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which spans that start together are listed.
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
#: Tokens that the models learn from, and the length from which they judge; characters run from "+" to "z".
TOKEN, JUDGED = "[A-Za-z0-9+/_=-]{16,}", 20
#: Random strings that are drawn to complete the training samples.
DRAWN = 2000
FIRST, WIDTH = ord("+"), ord("z") - ord("+") + 1
#: Log-likelihood ratio that a token must reach, in all and for each transition.
EVIDENCE, EVIDENCE_EACH = 12.0, 0.35

#: Transitions that a model's fallback counts for, from each character.
FALLBACK = 200.0

#: List elements or characters that are handled together, which keeps the time for long texts in proportion to their length.
BLOCK = 512
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used.

    Inside a higher-order function an expression is computed again for every element, an argument of one only once.
    """
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of the integers ``values``, all before it combined, from 0 on.

    Adding to a list copies it, so the values are taken in blocks, and the blocks' totals likewise.
    """
    def step(so_far: Column, total: Column) -> Column:
        return F.struct(combine(so_far["total"], total).alias("total"), F.concat(so_far["list"], F.array(so_far["total"])).alias("list"))

    start = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("list"))
    numbers = F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int"))
    blocks = F.transform(numbers, lambda n: F.aggregate(F.slice(values, n * BLOCK + 1, BLOCK), start, step))
    return bound(blocks, lambda parts: F.flatten(F.zip_with(
        parts, F.aggregate(parts, start, lambda so_far, part: step(so_far, part["total"]))["list"],
        lambda part, before: F.transform(part["list"], lambda total: combine(total, before)))))


def located(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """All leftmost, non-overlapping matches as spans, by the lengths of matches and of the text between them."""
    def span(piece: Column, before: Column) -> Column:
        start = before + F.length(piece["between"])
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(piece["value"])).alias("end"), F.lit(kind).alias("kind"), piece["value"].alias("value"))

    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    # the text behind the last match has no value
    spans = bound(F.filter(pieces, lambda piece: piece["value"].isNotNull()), lambda own: bound(
        F.transform(own, lambda piece: F.length(piece["between"]) + F.length(piece["value"])), lambda each: F.zip_with(own, running(each, lambda a, b: a + b), span)))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPAN))  # most texts have no match and are read once


def pattern_spans(text: Column) -> Column:
    spans = [located(text, pattern, kind, rank) for rank, (kind, pattern) in enumerate(PATTERNS.items())]
    spans[0] = F.filter(spans[0], lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 6)
    return F.array_sort(F.concat(*spans))


def excerpt(blocks: Column, start: Column, end: Column) -> Column:
    """Characters from ``start`` up to ``end`` of a text cut into blocks, without counting from its beginning."""
    first, last = F.floor(start / BLOCK).cast("int"), F.floor((end - 1) / BLOCK).cast("int")
    part = F.substring(F.array_join(F.slice(blocks, first + 1, last - first + 1), ""), start % BLOCK + 1, end - start)
    return F.when(end > start, part).otherwise("")


def around(text: Column, spans: Column, instead: Callable[[Column, Column], Column]) -> Column:
    """``text`` with ``instead(span, reach)`` in place of its ``spans``, which run by start; ``reach`` is where the earlier ones end."""
    length = F.length(text).alias("start"), F.length(text).alias("end")
    ends = F.concat(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))), F.array(F.struct(*length)))
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    parts = bound(blocks, lambda cut: bound(ends, lambda own: bound(F.transform(own, lambda s: s["end"]), lambda each: F.zip_with(
        own, running(each, lambda a, b: F.greatest(a, b)),
        lambda s, reach: F.concat(excerpt(cut, reach, s["start"]), F.when(s["end"] > s["start"], instead(s, reach)).otherwise(""))))))
    return F.when(F.size(spans) > 0, F.array_join(parts, "")).otherwise(text)


def blanked(text: Column, spans: Column) -> Column:
    """``text`` with spaces in place of ``spans`` (by start), so that all else keeps its position."""
    return around(text, spans, lambda span, reach: F.repeat(F.lit(" "), F.greatest(span["end"] - F.greatest(span["start"], reach), F.lit(0))))


def scanned(docs: DataFrame) -> DataFrame:
    """Each row as struct ``doc`` beside its pattern spans and the ``tokens`` outside them.

    A token that a span touches is cut there; what is left of it counts like any other token.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct(*map(quoted, docs.columns)).alias("doc"), pattern_spans(text).alias("base"))
    rows = rows.select("doc", "base", blanked(F.coalesce("doc.text", F.lit("")), F.col("base")).alias("outside"))
    return rows.select("doc", "base", located(F.col("outside"), TOKEN, "markov", len(PATTERNS)).alias("tokens"))


def labelled_tokens(rows: DataFrame) -> DataFrame:
    """Training samples from scanned rows: token, random."""
    secret = F.transform("base", lambda s: F.when(
        s["kind"] == "assign", F.regexp_extract(s["value"], ASSIGN, 1)).otherwise(s["value"]))
    return rows.select(F.explode(secret).alias("token"), F.lit(True).alias("random")).unionByName(
        rows.select(F.explode("tokens.value").alias("token"), F.lit(False).alias("random")))


def random_strings(spark: SparkSession, count: int = DRAWN) -> DataFrame:
    """Samples of random base64 text, from hashes, so they are the same each time: token, random."""
    drawn = F.regexp_replace(F.base64(F.unhex(F.sha2(F.col("id").cast("string").cast("binary"), 256))), "=", "")
    return spark.range(count).select(drawn.alias("token"), F.lit(True).alias("random"))


def character_codes(token: Column) -> Column:
    """The models' codes of a token's characters; outside 0 to WIDTH - 1 for characters that they don't know."""
    return F.transform(F.split(token, ""), lambda c: F.ascii(c) - FIRST)


def transition(a: Column, b: Column) -> Column:
    """The code of a step from character ``a`` to ``b``; null where the models don't know one of them."""
    return F.when(a.between(0, WIDTH - 1) & b.between(0, WIDTH - 1), a * WIDTH + b)


def fit_markov(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of every transition (row by first character).

    ``samples``: token, random. Transitions are counted on Spark; at most
    2 × 80² counts reach the driver. Where a model has seen little, random
    strings fall back on equal chances for all characters and ordinary ones on
    how often each character occurs; without samples nothing looks random.
    """
    codes = character_codes(F.col("token"))
    steps = F.zip_with(codes, F.slice(codes, 2, F.length("token")), transition)
    counted = samples.where(F.length("token") > 1).select("random", F.explode(steps).alias("step")).where("step is not null").groupBy("random", "step").count().collect()
    counts = np.zeros((2, WIDTH, WIDTH))
    for row in counted:
        counts[int(row["random"])][divmod(row["step"], WIDTH)] = row["count"]
    characters = counts[0].sum(axis=0) + 1
    fallback = np.stack([characters / characters.sum(), np.full(WIDTH, 1 / WIDTH)])
    chances = (counts + FALLBACK * fallback[:, None, :]) / (counts.sum(axis=2, keepdims=True) + FALLBACK)
    return np.log(chances[1] / chances[0]).round(4).ravel().tolist()


def looks_random(token: Column, ratios: list[float]) -> Column:
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("total"))
    evidence = F.aggregate(character_codes(token), start, lambda so_far, code: F.struct(
        code.alias("last"), (so_far["total"] + F.coalesce(F.get(table, transition(so_far["last"], code)), F.lit(0.0))).alias("total")),
        lambda x: x["total"])
    return (F.length(token) >= JUDGED) & (evidence >= F.greatest(F.lit(EVIDENCE), EVIDENCE_EACH * (F.length(token) - 1)))


def judged(rows: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """Stored :func:`scanned` ``rows`` with ``spans``, the patterns' and the models', in place of the tokens."""
    if samples is None:
        samples = labelled_tokens(rows).unionByName(random_strings(rows.sparkSession))
    ratios = fit_markov(samples)
    return rows.withColumn("spans", F.array_sort(F.concat("base", F.filter("tokens", lambda t: looks_random(t["value"], ratios))))).drop("tokens")


def find_secrets(docs: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """Each row as struct ``doc`` beside ``base``, the patterns' spans, and ``spans``, these and the models', by start.

    A span has start, end, kind and value. ``docs``: text and any other
    columns; a null text has no spans. ``samples`` (token, random) train the
    models in place of the corpus's own tokens and the drawn strings. Repeated rows are scanned each.
    """
    return judged(stored(scanned(docs)), samples)


def redact_secrets(docs: DataFrame, samples: DataFrame | None = None, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; ``n_chars``, if there, follows. Other rows stay as they are."""

    clean = around(F.col("doc.text"), F.col("spans"), lambda span, reach: F.when(span["start"] >= reach, F.lit(mark)).otherwise(""))
    rows = find_secrets(docs, samples).withColumn("text", clean)
    changed = {"text": F.col("text"), "n_chars": F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("doc.n_chars")) if "n_chars" in docs.columns else None}
    return rows.select(*[changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else F.col("doc")[c].alias(c) for c in docs.columns])


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, counts of each pattern's spans, a digest of those spans, and all spans as kind:start:end."""
    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    rows = stored(scanned(docs).select("doc.doc_id", "base", "tokens"))
    return judged(rows).select(
        "doc_id", *map(count, PATTERNS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
