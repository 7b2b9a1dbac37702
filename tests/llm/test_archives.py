"""Web archives: exact round trips, damaged files and archives of other origin, on pages that are made up here."""

import base64
import gzip
import hashlib
import tempfile
from pathlib import Path

from reelmetrics.llm.warc import page_of, read_archives, write_archives

PAGES = "page_id long, url string, html string, digest string, payload string"


def write(spark, rows, **options):
    folder = tempfile.mkdtemp(prefix="archives-") + "/out"
    write_archives(spark.createDataFrame([(*r, "x", "y") for r in rows], PAGES).repartition(2), folder, **options)
    return folder


def read(spark, folder):
    return {r.page: r for r in read_archives(spark, folder).withColumn("page", page_of("record_id")).collect()}


def test_round_trip_keeps_payloads_and_links_equal_ones(spark):
    rows = [(1, "http://a.org/ b\r\nX: 1", "same"), (2, "http://b.org/é", "same"), (9, None, "same"), (3, "u", None), (4, "u", ""),
            (5, "u", "\r\n\r\nWARC/1.1\r\n\0" * 3), (None, "u", "same"), (None, "u", "alone"), (7, "u", "long " * 3_500_000)]
    folder = write(spark, rows)
    records = read(spark, folder)
    assert all(r.error is None for r in records.values())
    assert {k: r.refers_to for k, r in records.items() if r.record_type == "revisit"} == {"1": "<urn:page:9>", "2": "<urn:page:9>", "3": "<urn:page:4>"} | (
        {"": "<urn:page:9>"} if records[""].record_type == "revisit" else {})
    for page, _, html in rows:
        if page:
            data = (html or "").encode()
            record = records[str(page)]
            assert record.payload_bytes == len(data) and record.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
            assert record.payload == (None if record.record_type == "revisit" else data)
    assert records["1"].url == "http://a.org/%20b%0D%0AX:%201" and records["2"].url == "http://b.org/é" and records["9"].url is None
    assert read_archives(spark, folder).count() == len(rows)
    text = b"".join(gzip.decompress(f.read_bytes()) for f in Path(folder).glob("*.warc.gz"))  # any gzip tool reads the files
    assert text.count(b"WARC-Record-ID: ") == len(rows)


def test_short_payloads_can_stay_whole(spark):
    records = read(spark, write(spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], least_revisit_bytes=3))
    assert {k: r.record_type for k, r in records.items()} == {"1": "response", "2": "response", "3": "revisit", "4": "response"}


def test_no_pages(spark):
    assert read_archives(spark, write(spark, [])).count() == 0


def record(body, digest=None, length=None, kind="resource"):
    stated = digest or "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x>\r\nWARC-Payload-Digest: {stated}\r\nContent-Length: {len(body) if length is None else length}\r\n\r\n"
    return gzip.compress(head.encode() + body + b"\r\n\r\n")


def test_damaged_records_are_named_and_the_others_read(spark):
    """The archive is deliberately corrupted for the test."""
    good, broken = record(b"good"), bytearray(record(bytes(range(256)) * 40))
    broken[60:90] = b"?" * 30
    folder = Path(tempfile.mkdtemp(prefix="archives-"))
    members = [good, record(b"changed", digest="sha1:" + "A" * 32), bytes(broken), record(b"short", length=900), good, record(b"long", length=1), good, good[:-12]]
    (folder / "a.warc.gz").write_bytes(b"".join(members))
    found = read_archives(spark, str(folder)).orderBy("offset").collect()
    assert [r.payload for r in found if r.error is None] == [b"good"] * 3
    assert [r.payload for r in found if r.error == "the digest differs"] == [b"changed"]
    assert len(found) == 7  # two damaged members in a row are one stretch
