"""Web archives (WARC 1.1) in Zstandard files: one frame per record and a shared dictionary.

An archive starts with a skippable frame that holds the dictionary its records were
compressed with; each record then stands in a frame of its own, so a reader can start
at any of them. Pages with equal payloads are stored once: the first is a response
and the others are revisits that name it.

Spark's own readers and writers move the files, so any storage it can reach will do.
"""

from __future__ import annotations

import struct
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.texts import stored

DICTIONARY_MAGIC, SKIPPED_MAGIC, FRAME_MAGIC = 0x184D2A5D, 0x184D2A50, 0xFD2FB528
PAGE_ID = "<urn:page:%d>"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SAMPLES, _SAMPLE_BYTES, _DICTIONARY_BYTES = 500, 8_000, 65_536
# Spark ends every row of a text file with a line feed; here it is the content of a last, skippable frame.
_TRAILER = struct.pack("<II", SKIPPED_MAGIC, 1)


def payload_digest(payload: bytes) -> str:
    return "sha1:" + b32encode(sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """A response record, or a revisit of page ``first`` without the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if first is None else http
    fields = [("WARC-Type", "response" if first is None else "revisit"), ("WARC-Record-ID", PAGE_ID % page_id), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    if first is not None:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", PAGE_ID % first)]
    fields += [
        ("WARC-Payload-Digest", payload_digest(payload)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def archive(records: list[bytes]) -> bytes:
    """Compress records with a dictionary of their own; too few or too uniform records go without."""
    try:
        step = max(1, len(records) // _SAMPLES)
        samples = [r[:_SAMPLE_BYTES] for r in records[::step]]
        dictionary = zstd.train_dictionary(_DICTIONARY_BYTES, samples, k=200, d=8)
    except zstd.ZstdError:
        dictionary = None
    packer = zstd.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    head = zstd.ZstdCompressor(level=9).compress(dictionary.as_bytes()) if dictionary else b""
    lead = struct.pack("<II", DICTIONARY_MAGIC, len(head)) + head if dictionary else b""
    return lead + b"".join(map(packer.compress, records))


def _archives(date: str, archive_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            for i in range(len(batch)):
                page_id, url, payload, first = (batch.column(c)[i].as_py() for c in range(4))
                records.append(record(page_id, url, payload, first, date))
                size += len(records[-1])
                if size >= archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([archive(records) + _TRAILER], pa.binary())], ["content"])
                    records, size = [], 0
        if records:
            yield pa.RecordBatch.from_arrays([pa.array([archive(records) + _TRAILER], pa.binary())], ["content"])

    return run


def _with_first(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add ``first``: the smallest page_id with an equal payload, null on that page itself."""
    digest = F.sha1("payload")
    groups = pages.where(F.octet_length("payload") >= least_bytes).groupBy(digest.alias("digest")).agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")
    )
    copied = stored(groups.where("n > 1"), "copied-pages")
    # At most a thousand payloads can each make up a thousandth of all pages. They are looked up
    # where the pages are read, so that no task receives all copies of one payload.
    often = F.greatest(F.lit(2), F.lit(pages.count() // 1000))
    frequent = F.broadcast(copied.where(F.col("n") > often).select("digest", F.col("first").alias("frequent")))
    marked = pages.withColumn("digest", digest).join(frequent, "digest", "left")
    own = F.when(F.octet_length("payload") >= least_bytes, F.when(F.col("frequent").isNull(), F.col("digest")))
    rest = copied.where(F.col("n") <= often).select(F.col("digest").alias("key"), F.col("first").alias("rest"))
    joined = marked.withColumn("key", F.coalesce(own, F.col("page_id").cast("string"))).join(rest, "key", "left")
    first = F.coalesce("frequent", "rest")
    return joined.select("page_id", "url", "payload", F.when(first != F.col("page_id"), first).alias("first"))


def write_warc(
    pages: DataFrame, path: str, least_revisit_bytes: int = 0, archive_bytes: int = 32_000_000, date: str = "1970-01-01T00:00:00Z"
) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to archives in the new folder ``path``.

    The payload is the html in UTF-8, empty for a null. Payloads of at least
    ``least_revisit_bytes`` that occur again are stored with their smallest page_id
    only; repeated rows of that page are stored again. ``date`` is the time of capture.
    Rows without page_id have no record id and are left out; other columns are ignored.
    An archive holds about ``archive_bytes`` before compression, and at least one record.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    files = _with_first(pages.where("page_id is not null"), least_revisit_bytes).mapInArrow(_archives(date, archive_bytes), "content binary")
    files.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def frames(data: memoryview) -> Iterator[tuple[int, int, memoryview]]:
    """(position, magic number, bytes) of each Zstandard frame; a skippable frame's bytes are its content."""
    at = 0
    while at < len(data):
        start = at
        magic, size = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == SKIPPED_MAGIC:
            at += 8 + size
            part = data[start + 8 : at]
        elif magic == FRAME_MAGIC:
            flags = data[at + 4]
            single = flags >> 5 & 1
            at += 5 + (1 - single) + (0, 1, 2, 4)[flags & 3] + (single, 2, 4, 8)[flags >> 6]
            last = 0
            while not last:
                block = int.from_bytes(data[at : at + 3], "little")
                last = block & 1 or at + 3 > len(data)
                at += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
            at += 4 * (flags >> 2 & 1)
            part = data[start:at]
        else:
            raise ValueError("no frame starts here")
        if at > len(data):
            raise ValueError("the frame is cut off")
        yield start, magic, part


def parse_record(data: bytes) -> dict:
    """Fields and payload of one record; a ValueError says which header or length is wrong."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("the version line is wrong")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError("a header has no colon")
        fields[name.lower()] = value.strip()
    for name in ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"):
        if not fields.get(name.lower()):
            raise ValueError(f"{name} is missing")
    length = fields["content-length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError("Content-Length does not match the block")
    payload, size = rest[:-4], None
    if fields.get("content-type", "").startswith("application/http"):
        http, end, payload = payload.partition(b"\r\n\r\n")
        if not end:
            raise ValueError("the HTTP header does not end")
        for line in http.decode("latin-1").split("\r\n")[1:]:
            name, _, value = line.partition(":")
            if name.lower() == "content-length" and value.strip().isdecimal():
                size = int(value)
    digest, revisit = fields.get("warc-payload-digest"), fields["warc-type"] == "revisit"
    if not revisit:
        if size not in (None, len(payload)):
            raise ValueError("the HTTP length does not match the payload")
        if digest and digest.startswith("sha1:") and digest != payload_digest(payload):
            raise ValueError("the payload does not match its digest")
        size = len(payload)
    return {
        "record_id": fields["warc-record-id"], "record_type": fields["warc-type"], "date": fields["warc-date"],
        "target_uri": fields.get("warc-target-uri"), "payload_digest": digest, "refers_to": fields.get("warc-refers-to"),
        "payload_bytes": size, "payload": None if revisit else payload,
    }


_TEXTS = ("record_id", "record_type", "date", "target_uri", "payload_digest", "refers_to")
_RECORD = pa.schema([
    ("archive", pa.string()), ("position", pa.int64()), *((c, pa.string()) for c in _TEXTS),
    ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("problem", pa.string()),
])


def records(name: str, content: memoryview) -> Iterator[dict]:
    """Every record of an archive; one that cannot be read has only its place and the problem."""
    unpacker, at = zstd.ZstdDecompressor(), 0
    try:
        for at, magic, part in frames(content):
            if magic == DICTIONARY_MAGIC and at == 0:
                packed = bytes(part[:4]) == struct.pack("<I", FRAME_MAGIC)
                dictionary = zstd.ZstdDecompressor().decompressobj().decompress(part) if packed else bytes(part)
                unpacker = zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(dictionary))
            elif magic == FRAME_MAGIC:
                try:
                    row = parse_record(unpacker.decompressobj().decompress(part))
                except (ValueError, zstd.ZstdError) as wrong:
                    row = {"problem": str(wrong)}
                yield {"archive": name, "position": at} | row
            at += len(part) + (0 if magic == FRAME_MAGIC else 8)
    except (ValueError, IndexError, struct.error, zstd.ZstdError) as wrong:
        yield {"archive": name, "position": at, "problem": f"unreadable from here on: {wrong}"}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            rows, size = [], 0
            for row in records(name, memoryview(content.as_buffer())):
                rows.append(row)
                size += len(row.get("payload") or b"")
                if size > 8_000_000 or len(rows) == 5_000:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORD)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``, one row each.

    Columns: archive, position (of its frame), record_id, record_type, date, target_uri,
    payload_digest, refers_to, payload_bytes, payload and problem. Lengths, required
    headers and digests are checked. A record that fails keeps its place and says what is
    wrong in ``problem``; so does the rest of an archive whose frames cannot be followed.
    A revisit has no payload, but the length and digest of the full one. An archive is
    read by one task and held in memory, compressed.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    kinds = {"string": "string", "int64": "bigint", "binary": "binary"}
    return files.mapInArrow(_read, ", ".join(f"{f.name} {kinds[str(f.type)]}" for f in _RECORD))
