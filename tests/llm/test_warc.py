"""Web archives: round trips through written files, and damaged archives made up for the test."""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode

from pyspark.sql import functions as F

from fleetlens.llm import warc
from fleetlens.session import local_dir, work_path

# Made up: payloads that look like records and heads, end in line ends, or are long.
IMITATION = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
PAGES = [(1, "http://a/", IMITATION), (2, "http://b/\r\nX: y", "é\n" * 40_000), (3, None, None), (4, "", ""), (5, "u", "same"), (9, "v", "same"), (7, "w", "same"),
         (7, "w", "same"), (None, "n", "same"), (None, None, "0\r\n\r\n"), (11, "x", "\r\n\r\r\n\r\n\r\n"), (12, "y", "é\n" * 40_000), (13, "y", "é\n" * 39_999)]


def write_and_read(spark, rows, **options):
    path = work_path(spark, "test_archives")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("first", F.lit("clash")).withColumn("row", F.lit(0))
    warc.write_archives(pages, path, **options)
    return warc.read_archives(spark, path).collect()


def test_round_trip_with_segments_and_revisits(spark):
    found = write_and_read(spark, PAGES, segment_bytes=1001)
    assert len(found) == len(PAGES) and not [r for r in found if r.problem]
    by_id = {r.record_id: r for r in found}
    assert len(by_id) == len(PAGES)
    got = sorted((r.capture_id or "", bytes((r if r.record_type == "response" else by_id[r.refers_to]).payload)) for r in found)
    assert got == sorted((str(i or ""), (html or "").encode()) for i, _, html in PAGES)
    held = {bytes(r.payload): r.capture_id for r in found if r.record_type == "response"}
    assert len(held) == len({html or "" for _, _, html in PAGES}), "each payload is written once"
    assert (held[b"same"], held[b""], held["é\n".encode() * 40_000]) == ("9", "4", "12")
    assert all(r.payload_digest == b32encode(hashlib.sha1(bytes(by_id[r.refers_to or r.record_id].payload)).digest()).decode() for r in found)
    assert "http://b/%0D%0AX:%20y" in {r.url for r in found}


def test_short_payloads_are_no_revisits(spark):
    found = write_and_read(spark, PAGES, min_revisit_bytes=5)
    assert sum(r.record_type == "revisit" for r in found) == 1
    assert write_and_read(spark, []) == []


def test_damaged_archives(spark):
    def record(fields, block, length=None):
        return f"WARC/1.0\r\n{fields}Content-Length: {len(block) if length is None else length}\r\n\r\n".encode() + block + b"\r\n\r\n"

    part = lambda number, block, origin="<o>", more="": record(f"WARC-Type: continuation\r\nWARC-Segment-Origin-ID: {origin}\r\nWARC-Segment-Number: {number}\r\n{more}", block)
    web = "Content-Type: application/http; msgtype=response\r\nWARC-Type: response\r\n"
    first = record("WARC-Record-ID: <o>\r\nWARC-Segment-Number: 1\r\nWARC-Type: resource\r\n", b"abc")
    files = [part(3, b"hi", more="WARC-Segment-Total-Length: 8\r\n") + part(1, b"lone", "<lost>"),
             first + part(2, b"efg") + part(2, b"efg"),
             record(web + "WARC-Record-ID: <c>\r\n", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3;x=y\r\nabc\r\n1\r\nd\r\n0\r\nTrailer: 1\r\n\r\n")
             + record(web + "WARC-Record-ID: <b>\r\n", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\nnot chunked")
             + record("WARC-Type: resource\r\nWARC-Record-ID: <d>\r\nWARC-Payload-Digest: sha1:AAAA\r\n", b"x")
             + record("WARC-Type: resource\r\nWARC-Record-ID: <t>\r\n", b"short", 99),
             record("WARC-Type: warcinfo\r\nWARC-Record-ID: <i>\r\n", b"software: made up") + b"no archive\r\n\r\nat all"]
    path = work_path(spark, "damaged")
    spark.createDataFrame([], "value string").write.text(path)
    for i, data in enumerate(files):
        with open(f"{local_dir(path)}/{i}.warc.gz", "wb") as file:
            for at in range(0, len(data), 50):
                file.write(gzip.compress(data[at : at + 50]))
    got = {r.record_id: (bytes(r.payload), r.problem) for r in warc.read_archives(spark, path).where("record_id is not null").collect()}
    assert got == {"<o>": (b"abcefghi", None), "<c>": (b"abcd", None), "<b>": (b"not chunked", "broken chunks"), "<d>": (b"x", "another digest"),
                   "<i>": (b"software: made up", None)}
    others = [(bytes(r.payload), r.problem) for r in warc.read_archives(spark, path).where("record_id is null").collect()]
    assert sorted(p for _, p in others) == ["cut off", "no record", "segments missing"] and (b"lone", "segments missing") in others


def test_stored_pages(spark, tables_odd):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{tables_odd}/pages.parquet").collect()}
    last = {}
    for i, payload in sorted(pages.items()):
        last[payload] = i
    got = warc.archived_pages(spark, tables_odd).collect()
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in got} == {
        (i, len(p), b32encode(hashlib.sha1(p).digest()).decode(), None if last[p] == i else last[p]) for i, p in pages.items()}
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in got) and len(got) == len(pages)
