"""Web archives: writing compressed WARC files, and reading them in parallel ranges.

Every record is a gzip member of its own. A reader can therefore start anywhere:
it looks for the gzip magic number, tries to decode a WARC header there, and
owns the records that start inside its range.
"""

from __future__ import annotations

import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 16 * 2**20
# Ranges are read by a task each up to this many tasks, which then share the rest evenly.
MAX_TASKS = 20_000
_BLOCK = 2**20
# Bytes decoded at a time: what follows a record's end is handed back as a copy.
_STEP = 2**14
_EMPTY_MEMBER = zlib.compressobj(6, zlib.DEFLATED, 31).flush()

RECORD = "record_id string, record_type string, refers_to string, uri string, payload binary, payload_bytes long, payload_digest string"


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base32, as WARC headers have it."""
    return b32encode(sha1(payload).digest()).decode()


def _member(record_id: str, uri: str, payload: bytes, refers_to: str | None, written: str) -> bytes:
    """One compressed record; a revisit has the HTTP headers but no payload."""
    clean = " ".join(uri.split())
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {written}",
        f"WARC-Target-URI: {clean}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers.append(f"WARC-Refers-To: <{refers_to}>")
        headers.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write(records: DataFrame, path: str, written: datetime | None = None) -> None:
    """Write (record_id, uri, payload, refers_to) rows as WARC files in the folder ``path``.

    Rows with refers_to become revisit records. Null ids, addresses and payloads count
    as empty. Spark's text writer puts the files in place, so any store it can
    write to will do and a repeated task leaves nothing behind.
    """
    date = (written or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in zip(*(part.column(k) for k in range(4))):
                record_id, uri, payload, refers_to = (v.as_py() for v in row)
                data = _member(record_id or "", uri or "", payload or b"", refers_to, date)
                # The writer ends each row with a zero byte. It stands for the member's last byte,
                # which is zero below 16 MiB; behind a larger record comes an empty member.
                data = data if data[-1] == 0 else data + _EMPTY_MEMBER
                yield pa.RecordBatch.from_arrays([pa.array([data[:-1]], pa.binary())], ["value"])

    rows = records.select("record_id", "uri", F.col("payload").cast("binary").alias("payload"), "refers_to")
    members = rows.mapInArrow(batches, "value binary").select(F.col("value").cast("string"))
    members.write.option("lineSep", "\0").text(path)


class _Bytes:
    """Reads a file forward from any place, a block at a time."""

    def __init__(self, file, start: int):
        self.file, self.start, self.data, self.read = file, start, b"", 0
        file.seek(start)

    @property
    def at(self) -> int:
        return self.start + self.read

    @property
    def left(self) -> int:
        return len(self.data) - self.read

    def more(self) -> bool:
        block = self.file.read(_BLOCK)
        self.start, self.data, self.read = self.at, self.data[self.read :] + block, 0
        return bool(block)

    def find(self, what: bytes) -> int:
        """Bytes from here to the next ``what`` among those at hand, or -1."""
        found = self.data.find(what, self.read)
        return found - self.read if found >= 0 else -1

    def peek(self, count: int) -> bytes:
        return self.data[self.read : self.read + count]

    def skip(self, count: int) -> None:
        self.read += count


def _is_record(data: bytes) -> bool:
    """Whether a gzip member with a WARC header starts here."""
    try:
        return zlib.decompressobj(31).decompress(data, 5) == b"WARC/"
    except zlib.error:
        return False


def records_in_range(file, start: int, end: int) -> Iterator[bytes]:
    """The decompressed records whose first byte lies in [start, end)."""
    source = _Bytes(file, start)
    while source.at < end:
        found = source.find(MAGIC)
        if found < 0:
            source.skip(max(0, source.left - len(MAGIC) + 1))
            if not source.more():
                return
            continue
        source.skip(found)
        if source.at >= end:
            return
        while source.left < 4096 and source.more():
            pass
        if not _is_record(source.peek(4096)):
            source.skip(1)
            continue
        member, record = zlib.decompressobj(31), []
        while not member.eof:
            if not source.left and not source.more():
                raise EOFError("a record ends before its data does")
            some = source.peek(_STEP)
            record.append(member.decompress(some))
            source.skip(len(some) - len(member.unused_data))
        yield b"".join(record)


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse(record: bytes) -> dict:
    """The fields of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    block = rest[: int(warc.get("content-length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = warc.get("warc-type") == "revisit"
    return {
        "record_id": warc.get("warc-record-id", "").strip("<>"),
        "record_type": warc.get("warc-type"),
        "refers_to": warc["warc-refers-to"].strip("<>") if "warc-refers-to" in warc else None,
        "uri": warc.get("warc-target-uri"),
        "payload": None if revisit else payload,
        "payload_bytes": int(_headers(http).get("content-length", 0)) if revisit else len(payload),
        "payload_digest": warc.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else payload_digest(payload),
    }


def read(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the compressed WARC files under ``path``.

    Files are split into ranges of ``range_bytes``, spread evenly over the tasks. A
    revisit has no payload; its size and digest are those of the payload it stands for.
    Tasks open the files through Arrow, which knows local and shared folders, HDFS, S3 and GCS.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    ranges = files.where("length > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start")
    )

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        for part in parts:
            for uri, start in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                uri = "file://" + uri.removeprefix("file:") if uri.startswith("file:/") and not uri.startswith("file://") else uri
                store, name = FileSystem.from_uri(uri)
                with store.open_input_file(name) as file:
                    for record in records_in_range(file, start, start + range_bytes):
                        yield pa.RecordBatch.from_pylist([parse(record)], schema=schema)

    fields = {"payload": pa.binary(), "payload_bytes": pa.int64()}
    schema = pa.schema([(n, fields.get(n, pa.string())) for n in (f.split()[0] for f in RECORD.split(", "))])
    # With the number given, Spark does not join the short rows of many ranges into one task.
    tasks = max(1, min(MAX_TASKS, ranges.count()))
    return ranges.repartition(tasks).mapInArrow(batches, RECORD)


def archive_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write a record for every page (page_id, url, html), storing equal payloads once.

    Of pages with the same payload the one with the largest page_id is written
    in full and the others revisit it; payloads under ``min_revisit_bytes``
    are always written in full. A null html is an empty payload. Rows that
    repeat the largest page_id are all written in full.
    """
    rows = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    copies = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
        .where("n > 1")
    )
    write(
        rows.join(copies.select("digest", "kept"), "digest", "left").select(
            F.col("page_id").cast("string").alias("record_id"),
            F.col("url").alias("uri"),
            "payload",
            F.when(F.col("page_id") != F.col("kept"), F.col("kept").cast("string")).alias("refers_to"),
        ),
        path,
    )
