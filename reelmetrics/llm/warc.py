"""Web archives (WARC 1.1): one gzip member for each record, equal payloads stored once.

``write_archives`` writes pages and ``read_archives`` reads archives of any origin back, record by record, checking their
digests. A file is decompressed piece by piece; a task holds one compressed file and one record's payload.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelmetrics.llm.rows import map_columns
from reelmetrics.session import stored

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PIECE = 1 << 16
_MEMBER_START = b"\x1f\x8b\x08"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_RECORD = T.StructType([
    T.StructField("archive", T.StringType()), T.StructField("offset", T.LongType()), T.StructField("record_type", T.StringType()),
    T.StructField("record_id", T.StringType()), T.StructField("refers_to", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("payload_bytes", T.LongType()), T.StructField("payload_digest", T.StringType()),
    T.StructField("payload", T.BinaryType()), T.StructField("error", T.StringType())])


def _sha1(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def _record_id(page_id: str | None) -> str:
    return f"<urn:page:{'' if page_id is None else _UNSAFE_IN_HEADER.sub('_', page_id)}>"


def _record(page_id: str | None, url: str | None, payload: bytes | None, digest: str, original: str | None, date: str) -> bytes:
    """One record; ``original`` is the page that already holds this payload."""
    payload = payload or b""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + payload if original is None else head
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else _UNSAFE_IN_HEADER.sub(lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Refers-To": None if original is None else _record_id(original),
        "WARC-Profile": None if original is None else _REVISIT_PROFILE,
        "WARC-Payload-Digest": _sha1(bytes.fromhex(digest)),
        "WARC-Block-Digest": _sha1(hashlib.sha1(block).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def _without_last_zero(member: bytes) -> bytes:
    """The last byte of a gzip member is 0 if the record is under 16 MB; after a larger one, an empty member brings the 0."""
    return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1]


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   least_revisit_bytes: int = 0, captured_at: dt.datetime = dt.datetime(1970, 1, 1)) -> None:
    """Writes every row of ``pages`` as a record into ``folder``, which must not exist; each task writes a file of its own.

    Of equal payloads with at least ``least_revisit_bytes`` bytes, the row with the largest ``key`` holds the payload and the
    others refer to it. Rows that share this key all hold it. A null payload is an empty one, a row without a key refers to a
    row that has one, and a null URL leaves its field out. White space and control characters in URLs are percent-encoded.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload")).withColumn("digest", F.sha1("payload"))
    # Only digests are shuffled, and counted before that, however often one payload occurs. The result has a row for each repeated payload.
    repeated = stored(rows.where(F.length("payload") >= least_revisit_bytes).groupBy("digest")
                      .agg(F.max("key").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    original = F.when(~F.col("key").eqNullSafe(F.col("original")), F.col("original")).cast("string").alias("original")
    linked = rows.join(repeated, "digest", "left").select(F.col("key").cast("string"), "url", "payload", "digest", original)
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def members(values):
        for row in values:
            yield (_without_last_zero(gzip.compress(_record(*row, date), mtime=0)),)

    packed = map_columns(linked, linked.columns, T.StructType([T.StructField("member", T.BinaryType())]), members)
    # Spark's text files are the bytes of each row and a separator: here the zero that ends each member.
    packed.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(folder)
    _name_archives(spark, folder)


def _name_archives(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in files.listStatus(path(folder)):
        name = status.getPath().getName()
        if name.endswith(".txt"):
            files.rename(status.getPath(), path(f"{folder}/{name[:-4]}.warc.gz"))


class _Member:
    """One gzip member, decompressed as far as it is read."""

    def __init__(self, content: memoryview, start: int):
        self.content, self.end, self.ready = content, start, b""
        self.zip = zlib.decompressobj(wbits=31)

    def more(self) -> bool:
        """Decompresses the next piece; false at the end of the member."""
        if self.zip.eof:
            return False
        piece = self.zip.unconsumed_tail
        if not piece:
            piece = self.content[self.end:self.end + _PIECE]
            self.end += len(piece)
        found = self.zip.decompress(piece, 16 * _PIECE)
        if not (found or len(piece) or self.zip.eof):
            raise ValueError("the file ends within a record")
        self.ready += found
        if self.zip.eof:
            self.end -= len(self.zip.unused_data)
        return True

    def head(self) -> bytes:
        """All up to an empty line."""
        while b"\r\n\r\n" not in self.ready:
            if not self.more():
                raise ValueError("a header has no end")
        end = self.ready.index(b"\r\n\r\n") + 4
        head, self.ready = self.ready[:end], self.ready[end:]
        return head

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in pieces."""
        while size:
            if not self.ready and not self.more():
                raise ValueError("a record is shorter than its length says")
            piece, self.ready = self.ready[:size], self.ready[size:]
            size -= len(piece)
            yield piece

    def finish(self) -> None:
        while self.more():
            pass
        if self.ready != b"\r\n\r\n":
            raise ValueError("a record is longer than its length says")


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _differs(stated: str | None, digest: str) -> bool:
    return bool(stated) and stated.lower().startswith("sha1:") and stated[5:].upper() != digest[5:]


def _read_record(member: _Member, with_payload: bool) -> tuple:
    """The values of a record that follow its place."""
    head = member.head()
    if not head.startswith(b"WARC/"):
        raise ValueError("not a WARC record")
    fields = _fields(head)
    block, payload, kept, size = hashlib.sha1(), hashlib.sha1(), [], 0
    left, http = int(fields["content-length"]), {}
    if fields.get("content-type", "").startswith("application/http"):
        head = member.head()
        http, left = _fields(head), left - len(head)
        block.update(head)
    if left < 0:
        raise ValueError("a record is longer than its length says")
    for piece in member.take(left):
        block.update(piece)
        payload.update(piece)
        size += len(piece)
        if with_payload:
            kept.append(piece)
    member.finish()
    kind, stated = fields.get("warc-type"), fields.get("warc-payload-digest")
    digest, error = _sha1(payload.digest()), None
    if _differs(fields.get("warc-block-digest"), _sha1(block.digest())) or kind != "revisit" and _differs(stated, digest):
        error = "the digest differs"
    if kind == "revisit":  # its payload lies elsewhere: the record only tells of it
        size, digest = int(http["content-length"]) if "content-length" in http else None, stated
    return (kind, fields.get("warc-record-id"), fields.get("warc-refers-to"), fields.get("warc-target-uri"), size,
            digest, b"".join(kept) if with_payload and kind != "revisit" else None, error)


def _read_file(name: str, content: bytes, with_payload: bool) -> Iterator[tuple]:
    view, start, damaged = memoryview(content), 0, False
    while 0 <= start < len(content):
        member = _Member(view, start)
        try:
            while not member.ready and member.more():
                pass
            if member.ready:  # else an empty member, which says nothing
                yield name, start, *_read_record(member, with_payload)
            start, damaged = member.end, False
        except (ValueError, KeyError, zlib.error) as error:
            if not damaged:  # one row for each damaged stretch; reading goes on at the next member
                yield name, start, *[None] * 7, str(error) or "damaged"
            start, damaged = content.find(_MEMBER_START, start + 1), True


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Records of all ``.warc.gz`` files in ``folder``: place, type, ids, URL, and size, digest and bytes of the payload.

    A revisit has the size and digest of the payload that it refers to, but not its bytes. A record with a wrong digest has
    an ``error``; so has a row of nulls in place of each stretch that can't be read.
    """
    def records(values):
        for name, content in values:
            yield from _read_file(name, content, with_payload)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    return map_columns(files, ["path", "content"], _RECORD, records)


def page_of(record_id: str) -> Column:
    """The key of the page in an id column that ``write_archives`` made."""
    return F.regexp_extract(record_id, "^<urn:page:(.*)>$", 1)
