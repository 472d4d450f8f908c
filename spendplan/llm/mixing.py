"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key, scaled by its quality weight
(Efraimidis and Spirakis): the documents with the smallest keys of a source
are a weighted sample of it. A source whose target exceeds its size is
repeated in whole epochs first; only what is left of the target is sampled.

The sample is the keys up to a cut. The cut is found from the totals of 4096
key ranges per source; only the range that holds it is sorted. One more
document of a fitting size closes the gap to the target. Choosing the
documents is then one comparison per row, so texts are never shuffled and a
source with a third of all rows needs no task of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendplan.llm.shared import BUCKETS, quoted, stored

#: Qualities whose keys the key ranges are made for; between them ranges are at most twice as full.
RATES = (1.0, 0.5, 0.25, 0.125, 0.0625)
#: ASCII white space separates words.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_weight(text: Column) -> Column:
    """Quality weight from 0.1 to 1: the square of the share of characters that aren't digits or symbols."""
    noise = F.length(text) - F.length(F.regexp_replace(text, r"[0-9#*$%&|<>{}=_\\/@+^~\[\]]+", ""))
    share = 1 - F.coalesce(noise / F.greatest(F.length(text), F.lit(1)), F.lit(0.0))
    return F.greatest(share * share, F.lit(0.1))


def drawn(docs: DataFrame, source: str, size: Column, quality: Column, identity: list[str], seed: int = 0) -> DataFrame:
    """Each row as struct ``doc`` beside its ``source``, ``size``, key range ``bucket`` and sampling key ``draw``.

    The key depends on the ``identity`` columns and the seed alone, so reruns
    agree; rows equal in all of them are chosen or left together.
    """
    hashed = F.xxhash64(F.lit(seed), *identity)
    uniform = (F.shiftrightunsigned(hashed, 11) + F.lit(0.5)) / F.lit(2.0**53)
    draw = -F.ln(uniform) / quality
    return docs.select(
        F.struct(*map(quoted, docs.columns)).alias("doc"), F.col(source).alias("source"), size.alias("size"),
        F.struct(draw.alias("key"), hashed.alias("tie")).alias("draw"),
    ).withColumn("bucket", key_range(F.col("draw.key")))


def key_range(key: Column) -> Column:
    """One of ``BUCKETS`` ranges in the order of the keys, none with more than about 1 % of a large source.

    Keys of documents of quality q are exponential with rate q. The mean of the
    distribution functions of all ``RATES`` spreads each of them.
    """
    share = sum((1 - F.exp(-key * rate) for rate in RATES), F.lit(0.0)) / len(RATES)
    return F.least(F.floor(share * BUCKETS), F.lit(BUCKETS - 1)).cast("int")


def sampled() -> Column:
    """Whether a document's key lies before the cut of its source."""
    return F.coalesce((F.col("bucket") < F.col("cut_bucket")) | (
        (F.col("bucket") == F.col("cut_bucket")) & (F.col("draw") <= F.col("cut_draw"))), F.lit(False))


def mixing_plan(rows: DataFrame, weights: DataFrame, most: float = 3.0) -> DataFrame:
    """One row per source: ``target``, whole ``epochs`` and the cut of the sampled rest.

    ``rows``: source, size, draw, bucket as :func:`drawn` gives them.
    ``weights``: source (unique), weight > 0. The sources share the size of
    all rows by weight; no target exceeds ``most`` times its source's size,
    and the excess goes to the others by weight.
    """
    cells = stored(rows.groupBy("source", "bucket").agg(F.sum("size").alias("size")))
    sources = cells.groupBy("source").agg(F.sum("size").alias("source_size")).alias("s").join(
        weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source"))).select("s.*", "w.weight")
    # Sources in the order in which they reach their limit: with the earlier ones at theirs,
    # the others get `level` per unit of weight. The level peaks where the limits stop binding.
    limit = F.col("source_size") * F.lit(float(most))
    every = Window.partitionBy(F.lit(0))
    earlier = every.orderBy(limit / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    targets = (
        sources.withColumn("level", left / open_weight)
        .withColumn("target", F.least(limit, F.col("weight") * F.max("level").over(every)))
        .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .select("source", "source_size", "target", "epochs", "rest"))
    targets = stored(targets)

    before = F.coalesce(F.sum("size").over(
        Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cut = (
        cells.withColumn("before", before).alias("c")
        .join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("size") >= F.col("rest")))
        .select("c.source", "c.bucket", "before", "rest"))
    cut = stored(cut)
    inside = F.coalesce(F.sum("size").over(
        Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    last = (
        rows.alias("r").join(cut.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")) & (F.col("r.bucket") == F.col("c.bucket")))
        .select("r.source", "r.size", "r.draw", "before", "rest")
        .withColumn("filled", F.col("before") + inside).where("filled <= rest")
        .groupBy("source").agg(F.max("draw").alias("cut_draw"), F.max("filled").alias("filled")))
    plan = stored(
        targets.alias("t").join(cut.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
        .join(last.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left")
        .select("t.*", F.col("c.bucket").alias("cut_bucket"), "cut_draw",
                (F.col("t.rest") - F.coalesce("filled", "before")).alias("gap")))
    # What the next document in line would overshoot, the left-out document of the most fitting size fills.
    filler = (
        rows.alias("r").join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
        .where(~sampled() & (F.col("size") > 0) & (F.col("size") < 2 * F.col("gap")))
        .groupBy("r.source").agg(F.min_by("draw", F.struct(F.abs(F.col("size") - F.col("gap")), "draw")).alias("filler")))
    return stored(plan.alias("p").join(filler.alias("f"), F.col("p.source").eqNullSafe(F.col("f.source")), "left").select("p.*", "filler"))


def mixed(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with their source's ``source_size`` and ``target``, and ``copies``, how often the mix takes each."""
    r, p = rows.alias("r"), plan.alias("p")
    chosen = sampled() | F.coalesce(F.col("draw") == F.col("filler"), F.lit(False))
    return r.join(p, F.col("r.source").eqNullSafe(F.col("p.source"))).select(
        "r.*", "source_size", "target", (F.col("epochs") + chosen.cast("int")).alias("copies"))


def cycling_weights(rows: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, over the sources by code point, null last."""
    ordered = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    return rows.select("source").distinct().select(
        "source", ((F.row_number().over(ordered) - 1) % cycle + 1).alias("weight"))


def mix_documents(docs: DataFrame, weights: DataFrame | None = None, most: float = 3.0, seed: int = 0) -> DataFrame:
    """The mixed corpus: documents (doc_id, text, source, any others), each repeated as often as the mix takes it.

    Sizes are words. A null or empty text has size 0 and comes once per whole
    epoch; a null source is a source of its own. An empty table gives an
    empty table. Columns stay as they are, whatever their names.
    """
    rows = drawn(docs, "source", word_count(F.col("text")), prose_weight(F.col("text")), ["doc_id", "text"], seed)
    sizes = stored(rows.select("source", "size", "draw", "bucket"))
    taken = mixed(rows, mixing_plan(sizes, cycling_weights(sizes) if weights is None else weights, most))
    return taken.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def mixture_shares(docs: DataFrame) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words the mix takes of it."""
    rows = drawn(docs, "source", word_count(F.col("text")), prose_weight(F.col("text")), ["doc_id", "text"])
    sizes = stored(rows.select("doc.doc_id", "source", "size", "draw", "bucket"))
    return mixed(sizes, mixing_plan(sizes, cycling_weights(sizes))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
