"""Write and read Zstandard-compressed web archives (.warc.zst).

An archive opens with a skippable frame that holds a compression dictionary.
Then every record is one frame, so a reader decodes record by record and never
holds more than one.  Archives are written and read in tasks through Arrow's
file systems, straight to and from the shared folder.

Pages with equal payloads are stored once: the one with the largest id is a
``response`` record, the others are ``revisit`` records that point to it.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import slices_by_bytes
from riskloom.session import materialize, scratch_path

_DICTIONARY_FRAME = 0x184D2A5D  # the skippable frame that carries the dictionary
_FRAME = 0xFD2FB528
_SAMPLES, _SAMPLE_BYTES = 64, 1 << 13
_DICTIONARY_BYTES = 1 << 15
_READ_BYTES = 1 << 18
_CHUNK_BYTES = 1 << 20
_LEVEL = 3
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_URL = re.compile(r"[\x00-\x20\x7f<>\"]")

RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary, archive string"
)
_ARROW_RECORDS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
        ("archive", pa.string()),
    ]
)


class CorruptArchive(ValueError):
    """An archive breaks the format, or a record does not match its headers."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def _page(uri: str) -> int:
    return int(uri.removeprefix("<urn:page:").removesuffix(">"))


def build_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record.  A revisit keeps the HTTP headers and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = _UNSAFE_URL.sub(lambda m: f"%{ord(m[0]):02X}", url or "") or f"urn:page:{page_id}"
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", _id(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        headers += [("WARC-Refers-To", _id(refers_to)), ("WARC-Profile", _PROFILE)]
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _headers(head: bytes) -> dict[str, str]:
    found = {}
    for line in head.decode().split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise CorruptArchive(f"not a header: {line[:80]!r}")
        found[name.lower()] = value.strip()
    return found


def parse_record(record: bytes) -> dict:
    """Fields of one record, after its lengths and digest are checked."""
    head, blank, rest = record.partition(b"\r\n\r\n")
    if not blank or not head.startswith(b"WARC/1."):
        raise CorruptArchive("a frame does not open with WARC headers")
    warc = _headers(head)
    try:
        kind, page_id, length = warc["warc-type"], _page(warc["warc-record-id"]), int(warc["content-length"])
        digest = warc["warc-payload-digest"].removeprefix("sha1:")
        refers_to = _page(warc["warc-refers-to"]) if kind == "revisit" else None
    except (KeyError, ValueError) as error:
        raise CorruptArchive(f"missing or unreadable header: {error}") from error
    if kind not in ("response", "revisit"):
        raise CorruptArchive(f"page {page_id}: unknown record type {kind!r}")
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise CorruptArchive(f"page {page_id}: the record is not {length} bytes long")
    http, blank, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(_headers(http).get("content-length", -1)) if blank else -1
    if size < 0 or (len(payload) if kind == "revisit" else len(payload) != size):
        raise CorruptArchive(f"page {page_id}: the payload does not have the stated length")
    if kind == "response" and payload_digest(payload) != digest:
        raise CorruptArchive(f"page {page_id}: the payload does not match its digest")
    return {
        "page_id": page_id,
        "url": None if warc["warc-target-uri"] == f"urn:page:{page_id}" else warc["warc-target-uri"],
        "record_type": kind,
        "refers_to": refers_to,
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if kind == "response" else None,
    }


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or none where the samples are too few or too plain."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def read_frames(file: BinaryIO) -> Iterator[bytes]:
    """Decode an archive frame by frame, with the dictionary of its leading skippable frame."""
    held = file.read(8)
    dictionary = None
    if len(held) == 8 and struct.unpack("<I", held[:4])[0] == _DICTIONARY_FRAME:
        size = struct.unpack("<I", held[4:])[0]
        content = file.read(size)
        if len(content) < size:
            raise CorruptArchive("the archive ends within its dictionary")
        if content[:4] == struct.pack("<I", _FRAME):  # the dictionary may be compressed itself
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
        held = b""
    decoder = zstandard.ZstdDecompressor(dict_data=dictionary)
    while held := held or file.read(_READ_BYTES):
        frame, parts = decoder.decompressobj(), []
        while True:
            parts.append(frame.decompress(held))
            held = frame.unused_data
            if frame.eof:
                break
            held = file.read(_READ_BYTES)
            if not held:
                raise CorruptArchive("the archive ends within a record")
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str | None = None, date: datetime | None = None) -> DataFrame:
    """Write every page as a record; returns the archives: ``archive, records``.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null html is an empty
    payload, other columns are ignored.  Each task writes one archive below
    ``folder`` (by default a new one in the shared scratch folder).  An archive
    of a task that was lost and repeated stays behind unlisted, so read those
    that are returned.  No page, no archive.
    """
    spark = pages.sparkSession
    target = folder or scratch_path(spark, "warc")
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payloads = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.unhex(F.sha1(F.col("html").cast("binary")))
    )
    kept = (
        payloads.groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .select("digest", "original")
    )
    linked = payloads.join(kept, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            batch[start:stop].to_pylist()
            for batch in batches
            for start, stop in slices_by_bytes(batch["html"], _CHUNK_BYTES)
        )
        first = next(parts, None)
        if not first:
            return
        records = [build_record(r["page_id"], r["url"], r["html"].encode(), r["refers_to"], stamp) for r in first]
        dictionary = _dictionary([r[:_SAMPLE_BYTES] for r in records[:_SAMPLES]])
        encoder = zstandard.ZstdCompressor(
            level=_LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        )
        archive = f"{target}/{uuid.uuid4().hex}.warc.zst"
        system, path = fs.FileSystem.from_uri(archive)
        system.create_dir(os.path.dirname(path), recursive=True)
        count = len(records)
        with system.open_output_stream(path) as file:
            if dictionary:
                file.write(struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary)
            for record in records:
                file.write(encoder.compress(record))
            for part in parts:
                for r in part:
                    record = build_record(r["page_id"], r["url"], r["html"].encode(), r["refers_to"], stamp)
                    file.write(encoder.compress(record))
                count += len(part)
        yield pa.RecordBatch.from_pydict({"archive": [archive], "records": [count]})

    return materialize(linked.mapInArrow(write, "archive string, records long"), "warc-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives that column ``archive`` names.

    Columns: ``page_id``, ``url``, ``record_type`` (``response`` or
    ``revisit``), ``refers_to`` (the response's page for revisits, else null),
    ``payload_bytes`` and ``payload_digest`` of the full payload, ``payload``
    (null for revisits), ``archive``.  Raises on a record whose headers,
    lengths or digest do not hold.
    """
    paths = archives.select("archive").where(F.col("archive").isNotNull())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                system, path = fs.FileSystem.from_uri(archive)
                rows, held = [], 0
                with system.open_input_stream(path) as file:
                    for frame in read_frames(file):
                        rows.append(parse_record(frame) | {"archive": archive})
                        held += len(frame)
                        if held > _CHUNK_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, _ARROW_RECORDS)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _ARROW_RECORDS)

    return paths.repartition(max(1, archives.count())).mapInArrow(read, RECORDS_SCHEMA)
