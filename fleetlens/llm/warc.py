"""WARC archives of web captures, written and read with Spark on any file system it knows.

Captures whose payload is already archived become ``revisit`` records that refer to the
one that holds it.  Long records are cut into segments: ``continuation`` records that name
the record they belong to and their number.  Reading reverses this: segments are grouped
by their origin, put in order and checked against the total length, and chunked transfer
framing is taken off, wherever in the archives the segments lie.

Each task writes one gzip file.  Reading streams each file through one task, a record at a
time, so neither the length of a file nor the number of its records matters.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read, stored
from fleetlens.session import work_path

# Ends the head of a record, the head of a web response, and, as Spark's separator of lines, a record.
BLANK_LINE = "\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 16
# Bytes of finished records handed over at once.
BATCH = 1 << 23
UNSAFE = re.compile(r"[\x00-\x20\x7f]")

RECORD = "record_id string, record_type string, capture_id string, url string, refers_to string, payload binary, payload_digest string, problem string"
SEGMENT = "origin string, number long, total long, head string, block binary"


def _field(name: str, value: str | None) -> str:
    """A line of a record's head; characters that would end the line are written as %XX."""
    return "" if value is None else f"{name}: {UNSAFE.sub(lambda x: f'%{ord(x[0]):02X}', value)}\r\n"


def _chunked(payload: bytes) -> bytes:
    parts = [b"%x\r\n%b\r\n" % (len(part), part) for part in (payload[i : i + CHUNK] for i in range(0, len(payload), CHUNK))]
    return b"".join([*parts, b"0\r\n\r\n"])


def _records(row: dict, run: uuid.UUID, segment_bytes: int) -> Iterator[bytes]:
    """The records of one capture: a revisit, or a response and its continuations."""
    name = lambda n: f"<urn:uuid:{uuid.uuid5(run, str(n))}>"
    about = (_field("WARC-Date", row["date"]) + _field("WARC-Target-URI", row["url"]) + _field("Capture-ID", row["capture_id"])
             + "WARC-Payload-Digest: sha1:" + b32encode(bytes.fromhex(row["sha1"])).decode() + "\r\nContent-Type: application/http; msgtype=response\r\n")
    web = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

    def record(kind: str, own: int | str, fields: str, block: bytes) -> bytes:
        head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name(own)}\r\n{fields}Content-Length: {len(block)}{BLANK_LINE}"
        return head.encode() + block

    if row["first"] is not None:
        yield record("revisit", row["row"], f"{about}WARC-Refers-To: {name(row['first'])}\r\nWARC-Profile: {IDENTICAL}\r\n", web)
        return
    block = web + _chunked(row["payload"])
    if len(block) <= segment_bytes:
        yield record("response", row["row"], about, block)
        return
    starts = range(0, len(block), segment_bytes)
    yield record("response", row["row"], f"{about}WARC-Segment-Number: 1\r\n", block[:segment_bytes])
    for number, start in enumerate(starts[1:], 2):
        fields = f"WARC-Segment-Origin-ID: {name(row['row'])}\r\nWARC-Segment-Number: {number}\r\n"
        if number == len(starts):
            fields += f"WARC-Segment-Total-Length: {len(block)}\r\n"
        yield record("continuation", f"{row['row']}/{number}", fields, block[start : start + segment_bytes])


def write_archives(captures: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   date: Column | None = None, min_revisit_bytes: int = 0, segment_bytes: int = 1 << 20) -> None:
    """Write one record for each row of ``captures`` to new archives in the folder ``path``.

    Of payloads that are equal, by SHA-256 and length, and have ``min_revisit_bytes`` or more,
    the row with the largest id holds the payload and the others revisit it; a null id is the
    smallest, and rows that repeat an id are records of their own.  Text is written in UTF-8;
    a null payload is empty.  Other columns are left out.  ``date`` is the time of capture,
    by default now.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.unhex(F.lit("")))
    date = F.to_utc_timestamp(F.coalesce(F.current_timestamp() if date is None else date, F.current_timestamp()), F.current_timezone())
    date = F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows = stored(captures.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("capture_id"), F.col(url_col).cast("string").alias("url"),
                                  date.alias("date"), payload.alias("payload"), F.octet_length(payload).alias("n_bytes"),
                                  F.sha2(payload, 256).alias("digest"), F.sha1(payload).alias("sha1")), "captures", "zstd")
    firsts = (rows.where(F.col("n_bytes") >= min_revisit_bytes).groupBy("digest", "n_bytes")
              .agg(F.max(F.struct("capture_id", "row")).alias("first")).select("digest", "n_bytes", F.col("first.row").alias("first")))
    about = rows.drop("payload").join(stored(firsts, "first_payloads"), ["digest", "n_bytes"], "left")
    repeated = stored(about.where("first <> row").select("row", "capture_id", "url", "date", "sha1", "first"), "revisits")
    # Only payloads that are written move.
    whole = rows.join(repeated.select("row"), "row", "left_anti").withColumn("first", F.lit(None).cast("long"))
    columns = ["row", F.col("capture_id").cast("string"), "url", "date", "sha1", "first"]
    run = uuid.uuid4()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for i in range(batch.num_rows):
                for record in _records({c: batch.column(c)[i].as_py() for c in batch.schema.names}, run, segment_bytes):
                    held.append(record)
                    size += len(record)
                    if size >= BATCH:
                        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["record"])
                        held, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["record"])

    records = whole.select(*columns, "payload").unionByName(repeated.select(*columns), allowMissingColumns=True).mapInArrow(write, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", BLANK_LINE).text(path, compression="gzip")


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _number(fields: dict[str, str], name: str) -> int | None:
    value = fields.get(name, "")
    return int(value) if value.isascii() and value.isdecimal() and len(value) < 19 else None


def _dechunked(body: bytes) -> bytes | None:
    """The content of a chunked body, or null when its framing is broken."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].partition(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        if size == 0:
            return b"".join(parts)
        at = end + 2 + size
        if size < 0 or body[at : at + 2] != b"\r\n":
            return None
        parts.append(body[end + 2 : at])
        at += 2


def _record(fields: dict[str, str], block: bytes, problem: str | None) -> tuple:
    """A row of ``RECORD`` from a record's head and its whole block."""
    payload, kind = block, fields.get("warc-type")
    if fields.get("content-type", "").replace(" ", "").startswith("application/http"):
        head, _, payload = block.partition(BLANK_LINE.encode())
        if kind != "revisit" and _fields(head).get("transfer-encoding", "").lower() == "chunked":
            bare = _dechunked(payload)
            payload, problem = (payload, problem or "broken chunks") if bare is None else (bare, problem)
    digest = b32encode(hashlib.sha1(payload).digest()).decode()
    declared = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "revisit":
        payload, digest = None, declared or None
    elif declared and declared != digest:
        problem = problem or "another digest"
    return (fields.get("warc-record-id"), kind, fields.get("capture-id"), fields.get("warc-target-uri"), fields.get("warc-refers-to"), payload, digest, problem)


def _parsed(pieces: Iterator[tuple[int, bytes]]) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    """Head, block and problem of each record, from pieces of files in their order; one record is held at a time."""
    held, file, needed, lost = bytearray(), None, 0, False

    def rest() -> Iterator[tuple[dict[str, str], bytes, str | None]]:
        if held.strip() and not lost:
            yield {}, bytes(held), "cut off"

    for own, piece in pieces:
        if own != file:
            yield from rest()
            held, file, needed, lost = bytearray(), own, 0, False
        if lost:
            continue
        held += piece
        at = 0
        while len(held) - at >= needed:
            while held[at : at + 2] == b"\r\n":
                at += 2
            end = held.find(BLANK_LINE.encode(), at)
            if end < 0:
                needed = len(held) - at + 1
                break
            fields = _fields(bytes(held[at:end]))
            length = _number(fields, "content-length")
            if held[at : at + 5] != b"WARC/" or length is None:
                yield {}, bytes(held[at:]), "no record"
                lost = True
                break
            needed = end + 4 + length - at
            if len(held) - at < needed:
                break
            yield fields, bytes(held[end + 4 : at + needed]), None
            at, needed = at + needed, 0
        del held[:at]
    yield from rest()


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + sum(len(x) for x in row if isinstance(x, bytes))
        if size >= BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


def _arrow(columns: str) -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in columns.split(", "))])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all gzip archives in the folder ``path``, each with its whole ``payload``.

    A record whose segments are missing, contradict each other or don't add up to the total
    length, whose chunks are broken, whose payload has another digest than declared, or that
    ends before its length is returned with that ``problem`` and what there is of it.  After a
    place in a file that is no record, the rest of that file is one row.  A revisit has no
    payload, only the digest of the one it refers to.
    """
    pieces = (spark.read.option("lineSep", BLANK_LINE).option("pathGlobFilter", "*.gz").text(path)
              .select(F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        for batch in batches:
            for file, piece in zip(batch.column("file").to_pylist(), batch.column("piece"), strict=True):
                yield file, piece.as_py() + BLANK_LINE.encode()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (_record(*x) for x in _parsed(cut(batches)) if "warc-segment-number" not in x[0])
        yield from _batched(found, _arrow(RECORD))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((fields.get("warc-segment-origin-id", fields.get("warc-record-id")), _number(fields, "warc-segment-number"),
                  _number(fields, "warc-segment-total-length"),
                  "\r\n".join(["", *(f"{k}: {v}" for k, v in fields.items())]), block)
                 for fields, block, _ in _parsed(cut(batches)) if "warc-segment-number" in fields)
        yield from _batched(found, _arrow(SEGMENT))

    def reassembled(parts: pa.Table) -> pa.Table:
        rows = sorted({(r["number"] or 0, r["total"] or 0, r["head"], r["block"]) for r in parts.to_pylist()})
        block = b"".join(r[3] for r in rows)
        sound = [r[0] for r in rows] == list(range(1, len(rows) + 1)) and rows[-1][1] == len(block)
        row = _record(_fields(rows[0][2].encode()), block, None if sound else "segments missing")
        return pa.Table.from_batches(_batched(iter([row]), _arrow(RECORD)))

    parts = pieces.mapInArrow(segments, SEGMENT)
    return pieces.mapInArrow(whole, RECORD).unionByName(parts.groupBy("origin").applyInArrow(reassembled, RECORD))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored page written to archives and read back: its payload's length and digest, and the page it revisits."""
    path = work_path(spark, "archives")
    write_archives(read(spark, tables_dir, "pages"), path)
    found = read_archives(spark, path).select("record_id", "record_type", F.col("capture_id").cast("long").alias("page_id"), "refers_to",
                                              F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest")
    found = stored(found, "archive_index")
    held = found.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("first"),
                                                          F.col("payload_bytes").alias("first_bytes"), F.col("payload_digest").alias("first_digest"))
    revisits = (found.where("record_type = 'revisit'").join(held, "refers_to", "left")
                .select("page_id", F.col("first_bytes").alias("payload_bytes"), F.col("first_digest").alias("payload_digest"), "record_type", F.col("first").alias("refers_to")))
    responses = found.where("record_type = 'response'").select("page_id", "payload_bytes", "payload_digest", "record_type", F.lit(None).cast("long").alias("refers_to"))
    return responses.unionByName(revisits)
