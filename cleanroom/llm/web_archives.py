"""Write pages to WARC archives and read archives back, also damaged ones.

Every record is a gzip member of its own.  Equal payloads are stored once: one page
has the full ``response`` record, the others a ``revisit`` record that names it.

The reader checks each record: the member must unpack, the record must start with a
version line and have its stated length, and its block must match its digest.  After
a failed check it looks for the next place where a record unpacks or, in archives
without compression, for the next version line, and goes on there.  The bytes in
between are returned as a ``gap``, so nothing is lost unseen.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanroom.session import scratch_dir

#: An archive is closed once it has so many bytes.
ARCHIVE_BYTES = 1 << 26
#: Bytes that are read at a time.
READ_BYTES = 1 << 18
#: A record's header lines take no more than this.
MAX_HEADER = 1 << 16
#: Payload bytes in one batch of read records, unless a record has more.
BATCH_BYTES = 1 << 23

_GZIP = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_ID = "urn:page:"
_SCHEMA = "path string, start long, end long, record_type string, record_id string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(kind: str, headers: list[tuple[str, str]], block: bytes) -> bytes:
    lines = [("WARC-Type", kind), *headers, ("WARC-Block-Digest", f"sha1:{digest(block)}"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in lines)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """The record of one page; a revisit has the payload's digest and size but not the payload."""
    headers = [("WARC-Record-ID", f"<{_ID}{'' if page_id is None else page_id}>"), ("WARC-Date", date)]
    if url is not None:
        headers.append(("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~")))
    headers += [("WARC-Payload-Digest", f"sha1:{digest(payload)}"), ("Payload-Length", str(len(payload)))]
    if refers_to is None:
        return _record("response", [*headers, ("Content-Type", "application/http; msgtype=response")], _HTTP_HEAD + payload)
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return _record("revisit", [*headers, ("WARC-Refers-To", f"<{_ID}{refers_to}>"), ("WARC-Profile", profile)], b"")


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, level: int = 3) -> list[str]:
    """Write ``pages`` (``page_id, url, html``) to archives in ``folder`` and return their paths.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the largest id gets the response record; rows that share that id all do.
    Smaller payloads, null ones being empty, are always stored.  A null id comes
    before all others.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        out, paths, size = None, [], 0
        for batch in batches:
            columns = (batch.column(c) for c in ("page_id", "url", "html", "original"))
            for page_id, url, page, original in zip(*columns, strict=True):
                if out is None:
                    paths.append(f"{folder}/pages-{uuid.uuid4().hex}.warc.gz")
                    system, name = fs.FileSystem.from_uri(paths[-1])
                    out, size = system.open_output_stream(name, compression=None), 0
                page_id, original = page_id.as_py(), original.as_py()
                revisits = original if original is not None and original != page_id else None
                packer = zlib.compressobj(level, wbits=31)
                record = packer.compress(page_record(page_id, url.as_py(), (page.as_py() or "").encode(), revisits, date)) + packer.flush()
                out.write(record)
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.record_batch([pa.array(paths, pa.string())], names=["path"])

    keyed = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("content"))
    stored = pages.where(F.octet_length(F.coalesce("html", F.lit(""))) >= min_revisit_bytes)
    originals = (
        stored.select(F.col("page_id").cast("long"), F.sha2(F.coalesce("html", F.lit("")), 256).alias("content"))
        .groupBy("content").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    rows = keyed.join(originals, "content", "left").drop("content")
    return [row.path for row in rows.mapInArrow(write, "path string").collect()]


class _Damaged(Exception):
    """A record that fails a check; ``end`` is where the next one should start, if that is known."""

    def __init__(self, end: int | None = None):
        self.end = end


class ArchiveReader:
    """Records and gaps of one archive, each a dict with ``start`` and ``end``."""

    def __init__(self, file):
        self.file, self.size = file, file.size()

    def _chunks(self, at: int) -> Iterator[bytes]:
        while at < self.size:
            data = self.file.read_at(min(READ_BYTES, self.size - at), at)
            yield data
            at += len(data)

    def _member(self, at: int) -> tuple[bytes, int]:
        """Unpacked bytes of the gzip member at ``at``, and its end."""
        unpacker, out = zlib.decompressobj(31), []
        for data in self._chunks(at):
            at += len(data)
            try:
                out.append(unpacker.decompress(data))
            except zlib.error:
                raise _Damaged from None
            if unpacker.eof:
                return b"".join(out), at - len(unpacker.unused_data)
            if not out[0].startswith(_VERSION[: len(out[0])]):
                raise _Damaged
        raise _Damaged

    def _parsed(self, read, size: int) -> tuple[dict, int]:
        """The record at the start of ``read(start, length)``, and its length."""
        head, cut, _ = read(0, min(MAX_HEADER, size)).partition(b"\r\n\r\n")
        lines = head.split(b"\r\n")
        if not cut or not lines[0].startswith(_VERSION):
            raise _Damaged
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.decode("utf-8", "replace").partition(":") for line in lines[1:])}
        length = fields.get("content-length", "")
        start = len(head) + 4
        if not length.isdecimal() or start + int(length) + 4 > size:
            raise _Damaged
        end = start + int(length)
        block = read(start, int(length))
        if read(end, 4) != b"\r\n\r\n":
            raise _Damaged
        stated = fields.get("warc-block-digest", "")
        if stated.startswith("sha1:") and stated[5:].upper() != digest(block):
            raise _Damaged(end + 4)
        payload = block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block
        own = lambda name: fields.get(name, "").strip("<>").removeprefix(_ID) or None
        return {
            "record_type": fields.get("warc-type"),
            "record_id": own("warc-record-id"),
            "url": fields.get("warc-target-uri"),
            "refers_to": own("warc-refers-to"),
            "payload_digest": fields.get("warc-payload-digest", f"sha1:{digest(payload)}").removeprefix("sha1:"),
            "payload_bytes": int(fields["payload-length"]) if fields.get("payload-length", "").isdecimal() else len(payload),
            "payload": payload,
        }, end + 4

    def _record(self, at: int) -> tuple[dict, int]:
        if self.file.read_at(3, at) != _GZIP:
            try:
                record, length = self._parsed(lambda start, n: self.file.read_at(n, at + start), self.size - at)
            except _Damaged as damage:
                raise _Damaged(damage.end and at + damage.end) from None
            return record, at + length
        data, end = self._member(at)
        try:
            record, length = self._parsed(lambda start, n: data[start : start + n], len(data))
        except _Damaged:
            raise _Damaged(end) from None
        if length != len(data):
            raise _Damaged(end)
        return record, end

    def _next_start(self, at: int) -> int:
        """The first place from ``at`` on where a member or a version line starts, or the end."""
        before = b""
        for data in self._chunks(at):
            window, base = before + data, at - len(before)
            found = sorted(i for mark in (_GZIP, _VERSION) for i in _places(window, mark))
            for i in found:
                if window[i : i + 3] != _GZIP:
                    return base + i
                start = zlib.decompressobj(31)
                try:
                    if start.decompress(self.file.read_at(min(1024, self.size - base - i), base + i), len(_VERSION)) == _VERSION:
                        return base + i
                except zlib.error:
                    pass
            at += len(data)
            before = window[-(len(_VERSION) - 1) :]
        return self.size

    def __iter__(self) -> Iterator[dict]:
        at, gap = 0, None
        while at < self.size:
            try:
                record, end = self._record(at)
            except _Damaged as damage:
                gap = at if gap is None else gap
                at = damage.end or self._next_start(at + 1)
                continue
            if gap is not None:
                yield {"record_type": "gap", "start": gap, "end": at}
                gap = None
            yield record | {"start": at, "end": end}
            at = end
        if gap is not None:
            yield {"record_type": "gap", "start": gap, "end": self.size}


def _places(window: bytes, mark: bytes) -> Iterator[int]:
    i = window.find(mark)
    while i >= 0:
        yield i
        i = window.find(mark, i + 1)


def read_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Records of the archives at ``paths``, packed or not, and the gaps between them.

    Per record: its place (``path, start, end``), ``record_type``, ``record_id``,
    ``url``, ``refers_to``, ``payload_digest``, ``payload_bytes`` and ``payload``
    (empty for a revisit).  A ``gap`` has its place only.  An empty file has no rows.
    """
    names = [field.split()[0] for field in _SCHEMA.split(", ")]
    types = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[field.split()[1]] for field in _SCHEMA.split(", ")]

    def batch_of(rows):
        return pa.record_batch([pa.array([r.get(name) for r in rows], kind) for name, kind in zip(names, types, strict=True)], names=names)

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with system.open_input_file(name) as file:
                    for record in ArchiveReader(file):
                        rows.append(record | {"path": path})
                        size += len(record.get("payload", b""))
                        if size >= BATCH_BYTES or len(rows) >= 10_000:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    listed = spark.createDataFrame([(path,) for path in paths], "path string")
    return listed.repartition(max(len(paths), 1)).mapInArrow(read, _SCHEMA)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and describe what the archives hold."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    records = read_archives(spark, write_archives(pages, scratch_dir(spark, "archives")))
    return records.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )
