"""Sharding by balanced label propagation: linked documents together, shard sizes even.

Documents that share a link value (equal text, a near-duplicate class, a
host) should lie in one shard, yet every shard should hold the same number of
bytes. Links too large to move once shards are full are placed first. All other
documents start where a hash puts them. In each round every linked piece looks
where most of its neighbours are and asks to move there; a shard accepts the
heaviest pieces first. Shards may be overfull by ``SLACK`` meanwhile, or
nothing could move where every document has neighbours. The rounds end when
nothing moves; each move brings more of a link together, so they do end.

Then each shard keeps what its share of all bytes has room for, again the
heaviest first. What is left over, and documents without neighbours, level the
sizes out: they stand in a row, linked ones side by side, and fill shard after
shard, so that at most the links at a shard's edge are cut.

The rounds work on pieces: the documents of one link that started together.
A link has at most ``shards * PIECES`` of them however many copies it has.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from spendplan.llm.shared import hash_bucket, running_total, stored

#: Pieces that a link may have per starting shard.
PIECES = 16
#: Part of a shard's share by which it may be overfull during the rounds; links above that size are placed first.
SLACK = 0.25
#: Documents from which a link is too crowded for one task to sort.
CROWD = 10_000


def accepted(movers: DataFrame, shard: str, unit: list[str], rooms: DataFrame) -> DataFrame:
    """``movers`` (mass and the ``unit`` columns that name one) for which ``shard`` has room, heaviest first.

    ``rooms``: shard, room. Movers queue in classes of equal weight (by powers
    of two) and hash ranges, at most 16,384 per shard; a class range enters whole or not at all.
    """
    ranked = movers.withColumn("queue", F.struct(
        (-F.floor(F.log2(F.col("mass")))).alias("weight_class"), F.pmod(F.xxhash64(*unit), F.lit(256)).alias("range")))
    through = Window.partitionBy(shard).orderBy("queue")
    queues = ranked.groupBy(shard, "queue").agg(F.sum("mass").alias("queued")).withColumn("through", F.sum("queued").over(through))
    doors = queues.join(rooms.withColumnRenamed("shard", shard), shard).where(F.col("through") <= F.col("room")).select(shard, "queue")
    return ranked.join(doors, [shard, "queue"], "left_semi").drop("queue")


def placed_first(pieces: list[Row], capacity: float, shards: int) -> tuple[list[tuple], list[float]]:
    """Shards for the pieces (link, piece, mass) of large links, and each shard's load.

    The largest link comes first and takes the emptiest shard; what a shard
    can't hold goes on to the next. There are at most ``shards / SLACK`` such links.
    """
    links = defaultdict(list)
    for row in pieces:
        links[row["link"]].append(row)
    loads, found = [0.0] * shards, []
    for link, rows in sorted(links.items(), key=lambda item: (-sum(r["mass"] for r in item[1]), str(item[0]))):
        shard = loads.index(min(loads))
        for row in sorted(rows, key=lambda r: r["piece"]):
            if loads[shard] + row["mass"] > capacity:
                shard = loads.index(min(loads))
            loads[shard] += row["mass"]
            found.append((link, row["piece"], row["mass"], shard))
    return found, loads


def propagated(pieces: DataFrame, rooms: DataFrame, slack: float) -> DataFrame:
    """Move pieces (link, piece, mass, shard) to the shard that holds most of their link.

    ``rooms``: shard, room for all pieces together, exceeded by up to ``slack``.
    """
    while True:
        loads = stored(rooms.join(pieces.groupBy("shard").agg(F.sum("mass").alias("load")), "shard", "left").select(
            "shard", (F.col("room") + slack - F.coalesce("load", F.lit(0))).alias("room")))
        held = pieces.groupBy("link", "shard").agg(F.sum("mass").alias("held"), F.max("mass").alias("heaviest")).join(loads, "shard").withColumn(
            # equal neighbourhoods prefer another shard for each link
            "pull", F.struct("held", F.xxhash64("link", "shard").alias("tie"), "shard"))
        of_link = Window.partitionBy("link")
        # a shard is open to a link while any of its pieces fits
        best = F.max(F.when(F.col("room") >= F.col("largest"), F.col("pull"))).over(of_link)
        wishes = held.withColumn("largest", F.max("heaviest").over(of_link)).withColumn("best", best).where(F.col("best") > F.col("pull")).select(
            "link", "shard", F.col("best.shard").alias("target"))
        moves = stored(accepted(pieces.join(wishes, ["link", "shard"]), "target", ["link", "piece"], loads).select("link", "piece", "target"))
        if moves.isEmpty():
            return pieces
        pieces = stored(pieces.join(moves, ["link", "piece"], "left").select(
            "link", "piece", "mass", F.coalesce("target", "shard").alias("shard")))


def settled_pieces(pieces: DataFrame, capacity: float, shards: int) -> DataFrame:
    """``pieces`` (link, piece, mass, of_link: the link's mass) with their shard, null where there is no room."""
    spark = pieces.sparkSession
    large = F.col("of_link") > SLACK * capacity
    first, loads = placed_first(pieces.where(large).select("link", "piece", "mass").collect(), capacity, shards)
    rooms = spark.createDataFrame([(shard, capacity - load) for shard, load in enumerate(loads)], "shard int, room double")
    start = F.pmod("piece", F.lit(shards)).cast("int").alias("shard")
    moved = propagated(pieces.where(~large).select("link", "piece", "mass", start), rooms, SLACK * capacity)
    together = moved.groupBy("link", "shard").agg(F.sum("mass").alias("mass"))
    stay = accepted(together, "shard", ["link"], rooms).select("link", "shard", F.lit(True).alias("stays"))
    kept = moved.join(stay, ["link", "shard"], "left").select("link", "piece", "mass", F.when(F.col("stays"), F.col("shard")).alias("shard"))
    return kept.unionByName(spark.createDataFrame(first, kept.schema))


def balanced_shards(docs: DataFrame, size: Column, link: Column, identity: list[str], shards: int = 8) -> DataFrame:
    """``docs`` with ``size``, ``shard`` from 0 and ``slot``, the row's gapless place in its shard.

    ``size`` must be above 0. Rows whose ``link`` is equal are neighbours; null
    links nothing. Shard sizes differ by about the largest single document.
    Columns named like the added ones are replaced; those whose names begin
    with an underscore are reserved. An empty table gives an empty table.
    """
    hashed = F.xxhash64(*identity)
    rows = stored(docs.drop("shard", "slot").withColumns({"size": size, "_link": link, "_hash": hashed}))
    start = F.pmod(F.xxhash64("_hash"), F.lit(shards * PIECES)).cast("int")
    capacity = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    groups = rows.where("_link is not null").groupBy(F.col("_link").alias("link"), start.alias("piece")).agg(
        F.sum("size").alias("mass"), F.count("*").alias("members"))
    of_link = Window.partitionBy("link")
    linked = stored(groups.withColumns({"of_link": F.sum("mass").over(of_link), "documents": F.sum("members").over(of_link)}).where("documents > 1"))
    settled = stored(settled_pieces(linked, capacity, shards).join(linked.select("link", "piece", "documents"), ["link", "piece"]))

    # Linked documents without a shard stand side by side; a crowd takes a wider place, which several tasks sort.
    link_hash, own = F.xxhash64("_link"), F.col("_hash")
    wide = F.shiftleft(F.shiftrightunsigned(link_hash, 59), 59).bitwiseOR(F.shiftrightunsigned(own, 5))
    place = F.when(F.col("_documents").isNull(), own).when(F.col("_documents") > CROWD, wide).otherwise(link_hash)
    placed = stored(rows.withColumn("_piece", start).join(
        settled.select(F.col("link").alias("_link"), F.col("piece").alias("_piece"), F.col("documents").alias("_documents"), "shard"),
        ["_link", "_piece"], "left")
        .withColumns({"_bucket": hash_bucket(own), "_place": place}).drop("_link", "_piece", "_documents"))
    # They and the documents without neighbours fill what room each shard has left.
    loads = {r["shard"]: r["mass"] for r in settled.where("shard is not null").groupBy("shard").agg(F.sum("mass").alias("mass")).collect()}
    free = running_total(placed.where("shard is null").drop("shard").withColumn("_range", hash_bucket(F.col("_place"))),
                         [], "_range", ["_place", "_hash"], "size", "_before").drop("_range")
    filled, to = 0.0, F.lit(shards - 1)
    edges = []
    for shard in range(shards):
        filled += capacity - loads.get(shard, 0)
        edges.append(filled)
    for shard in reversed(range(shards - 1)):
        to = F.when(F.col("_before") + F.col("size") / 2 < edges[shard], F.lit(shard)).otherwise(to)
    levelled = placed.where("shard is not null").unionByName(free.withColumn("shard", to).drop("_before"))
    return running_total(levelled.withColumn("_one", F.lit(1).cast("long")), ["shard"], "_bucket", ["_hash"], "_one", "slot").drop(
        "_one", "_bucket", "_hash", "_place")


def document_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shards of equal bytes that keep equal texts together: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    A document's size is its UTF-8 bytes plus 1; a null text counts as empty.
    The sizes are held near equal (the law ``bytes``), so one more shard would
    move documents everywhere and ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("bytes"), F.crc32(text).alias("text_crc32"),
                       F.xxhash64(text).alias("text_hash"))
    return balanced_shards(rows, F.col("bytes"), F.col("text_hash"), ["doc_id", "text_hash"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
