"""Web archives: writing pages as WARC records, and reading them back whole.

Large records are split into segments. A reader finds the continuation
records of a response by its identifier, orders them by segment number,
checks the total length that the last one states, and undoes the chunked
transfer framing of the payload. Equal payloads are stored once; later
captures are revisit records that name the stored one.

Archives are gzip files, which Spark's text source writes record by record
and splits at the version lines; chunks are cut so that none occurs in a payload. So no file is ever held in memory
whole, only single segments and the record that they form.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendplan.llm.shared import stored

VERSION, RECORD_END = b"WARC/1.1\r\n", "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payload bytes per chunk, block bytes per segment.
CHUNK, SEGMENT = 8192, 8192
#: Smaller payloads are always stored.
REVISITED_FROM = 1000
#: What a reader that splits files at version lines could take for the start of a record.
FALSE_START = re.compile(rb"(?<=W)ARC/1")


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, 64).columns))


def in_batches(rows: Iterable[tuple], types: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of up to 64 rows, few enough to hold large payloads."""
    rows = iter(rows)
    while some := list(itertools.islice(rows, 64)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types.values())], names=list(types))


def chunked(payload: bytes, size: int = CHUNK) -> bytes:
    """Chunked transfer framing. A chunk also ends inside anything that looks like the start of a record."""
    cuts = sorted({*range(0, len(payload), size), *(m.start() for m in FALSE_START.finditer(payload)), len(payload)})
    parts = [b"%x\r\n%b\r\n" % (b - a, payload[a:b]) for a, b in zip(cuts, cuts[1:])]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    """The payload behind chunked framing; raises ValueError if the framing is broken or cut short."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        at = line + 2 + size + 2
        if body[at - 2:at] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        parts.append(body[line + 2:at - 2])


def record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return VERSION + f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object, segment: int = SEGMENT) -> Iterator[bytes]:
    """The WARC records of one capture: a revisit, or a response in as many segments as it needs."""
    name = f"<urn:uuid:{uuid.uuid4()}>"
    target = re.sub(r"[\r\n]+", " ", url or "")
    fields = {"WARC-Record-ID": name, "WARC-Target-URI": target, "Page-ID": page_id, "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        fields |= {"WARC-Type": "revisit", "WARC-Profile": PROFILE, "Refers-To-Page-ID": refers_to}
        yield record(fields, f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode())
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    starts = range(0, len(block), segment)
    for number, at in enumerate(starts, 1):
        own = {"WARC-Type": "response"} | fields
        if number > 1:
            own = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Segment-Origin-ID": name}
        if len(starts) > 1:
            own["WARC-Segment-Number"] = number
            own["WARC-Segment-Total-Length"] = len(block) if number == len(starts) else None
        yield record(own, block[at:at + segment])


def write_archives(pages: DataFrame, path: str, segment: int = SEGMENT) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files under ``path``, which must not exist.

    Of equal payloads from ``REVISITED_FROM`` bytes on, the one with the
    largest page_id is stored and the others revisit it; rows that share that
    id are all stored. A null html is an empty payload, a null page_id counts
    as smaller than any other.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    copies = stored(rows.where(F.octet_length("payload") >= REVISITED_FROM).groupBy("digest").agg(
        F.count("*").alias("copies"), F.max("page_id").alias("last")).where("copies > 1").select("digest", "last"))
    linked = rows.join(copies, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("last")), F.col("last")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(((value,) for row in rows_of(batches) for value in page_records(*row, segment)), {"value": pa.binary()})

    linked.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, "value binary").select(
        F.col("value").cast("string")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


#: Columns of a parsed record and the fields that they hold.
FIELDS = {
    "type": "WARC-Type", "page_id": "Page-ID", "refers_to": "Refers-To-Page-ID", "digest": "WARC-Payload-Digest", "url": "WARC-Target-URI",
    "id": "WARC-Record-ID", "origin": "WARC-Segment-Origin-ID", "number": "WARC-Segment-Number", "total": "WARC-Segment-Total-Length",
}
CAPTURE = list(FIELDS)[:5]


def parsed(value: bytes) -> tuple:
    """The ``FIELDS`` and the block of a record without its version line; raises ValueError unless its length is the stated one."""
    head, _, block = value.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n") if ": " in line)
    length = int(fields["Content-Length"])
    if len(block) < length or block[length:] not in (b"", RECORD_END.encode()):
        raise ValueError(f"record {fields.get('WARC-Record-ID')} has {len(block)} bytes, not {length}")
    return *map(fields.get, FIELDS.values()), block[:length]


def payload_of(kind: str, digest: str, block: bytes) -> tuple[bytes | None, int]:
    """Payload and its length; a revisit states only the length. Raises ValueError if the digest doesn't fit."""
    head, _, body = block.partition(b"\r\n\r\n")
    if kind == "revisit":
        return None, int(re.search(rb"Content-Length: (\d+)", head)[1])
    body = unchunked(body) if b"Transfer-Encoding: chunked" in head else body
    if f"sha1:{hashlib.sha1(body).hexdigest()}" != digest:
        raise ValueError("a payload does not fit its digest")
    return body, len(body)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every capture under ``path``: type, page_id, refers_to, digest, url (strings), payload (null for revisits), payload_bytes.

    Fails on a record, a segmented response or a chunk whose length isn't the
    stated one, and on a payload that doesn't fit its digest.
    """
    texts = {name: pa.string() for name in FIELDS}
    captures = {name: pa.string() for name in CAPTURE} | {"payload": pa.binary(), "payload_bytes": pa.int64()}
    schema = ", ".join(f"{name} string" for name in CAPTURE) + ", payload binary, payload_bytes long"

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches((parsed(value) for value, in rows_of(batches)), texts | {"block": pa.binary()})

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (parsed(value) for value, in rows_of(batches))
        return in_batches(((*row[:5], *payload_of(row[0], row[3], row[-1])) for row in rows), captures)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def capture(*row: object) -> tuple:
            *fields, parts = row
            block = b"".join(part["block"] for part in parts)
            if [part["number"] for part in parts] != list(range(1, len(parts) + 1)) or parts[-1]["total"] != str(len(block)):
                raise ValueError(f"segments of page {fields[1]} have {len(block)} bytes in all, not {parts[-1]['total']}")
            return *fields, *payload_of(fields[0], fields[3], block)

        return in_batches((capture(*row) for row in rows_of(batches)), captures)

    # Split at version lines, so every value but the empty one before the first is a record.
    lines = spark.read.option("lineSep", VERSION.decode()).text(path).where("value <> ''")
    segmented = F.substring_index("value", RECORD_END, 1).contains("\r\nWARC-Segment-Number: ")
    value = F.col("value").cast("binary").alias("value")
    parts = lines.where(segmented).select(value).mapInArrow(segments, ", ".join(f"{name} string" for name in FIELDS) + ", block binary")
    origin = [F.max(F.when(F.col("origin").isNull(), F.col(name))).alias(name) for name in CAPTURE]
    groups = parts.groupBy(F.coalesce("origin", "id").alias("id")).agg(
        *origin, F.sort_array(F.collect_list(F.struct(F.col("number").cast("int").alias("number"), "total", "block"))).alias("parts"))
    return lines.where(~segmented).select(value).mapInArrow(whole, schema).unionByName(
        groups.select(*CAPTURE, "parts").mapInArrow(joined, schema))


def archived_pages(pages: DataFrame, path: str) -> DataFrame:
    """Archive ``pages`` under ``path`` and read them back: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return read_archives(pages.sparkSession, path).select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", F.regexp_replace("digest", "^sha1:", "").alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("refers_to").cast(kind).alias("refers_to"))
