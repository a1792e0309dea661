"""Web archives: WARC records compressed one by one with a dictionary of their own, written and read by Spark.

An archive starts with a skippable Zstandard frame that holds a dictionary built
from its first records; each record follows as a frame of its own, so a reader
with an offset can start at any record. Archives are written as lines of Spark's
text format, whose commit protocol works on any file system and survives lost
executors. The line separator is an empty skippable frame, which decoders pass over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Frame that carries the dictionary, as the format for dictionary-compressed archives has it.
DICTIONARY_MAGIC = 0x184D2A5D
#: An empty skippable frame: magic 0x184D2A50 and length 0. All its bytes are ASCII.
SEPARATOR = "P*M\x18\0\0\0\0"
#: Records and bytes of each from which an archive's dictionary is built, and its size.
SAMPLE_RECORDS, SAMPLE_BYTES, DICTIONARY_BYTES = 256, 16_384, 32_768

PAGE = "urn:page:"
RESULT = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One uncompressed WARC record; a revisit (``first`` is the page it repeats) has the HTTP header only."""
    revisit = first is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <{PAGE}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{PAGE}{first}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary built from the records, or none where they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r[:SAMPLE_BYTES] for r in records], k=512, d=8)
    except zstandard.ZstdError:
        return None


def with_first_page(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: the largest ``page_id`` with an equal payload, null on that page itself.

    Only payloads that occur more than once are joined back, by digest. Rows that
    repeat the largest id with its payload stay responses, as do pages without an
    id or whose equals have none.
    """
    payload = F.coalesce("html", F.lit(""))
    digest = F.sha1(payload.cast("binary"))
    repeated = pages.select("page_id", digest.alias("digest")).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return (pages.select("page_id", "url", payload.alias("html"), digest.alias("digest")).join(repeated.drop("n"), "digest", "left")
            .select("page_id", "url", "html", F.expr("if(first = page_id, null, first)").alias("refers_to")))


def write_archives(pages: DataFrame, path: str, date: str | None = None) -> None:
    """Write ``page_id, url, html, refers_to`` as archives below ``path``, one for each task with rows.

    A null payload is empty. ``date`` (ISO 8601, now by default) is the date of all
    records. The largest archive is as large as the largest partition.
    """
    written = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(p, u, h, r, written) for batch in batches for p, u, h, r in zip(*(c.to_pylist() for c in batch.columns)))
        sample = list(islice(records, SAMPLE_RECORDS))
        if not sample:
            return
        learnt = _dictionary(sample)
        out = []
        if learnt:
            body = learnt.as_bytes()
            out.append(struct.pack("<II", DICTIONARY_MAGIC, len(body)) + body)
        compress = zstandard.ZstdCompressor(level=3, dict_data=learnt, write_checksum=True).compress
        size = 0
        for record in chain(sample, records):
            out.append(compress(record))
            size += len(out[-1])
            if size > 1 << 22:
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["frame"])
                out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["frame"])

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"), "refers_to")
    rows.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def _records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an archive."""
    magic, size = struct.unpack_from("<II", archive)
    learnt = zstandard.ZstdCompressionDict(archive[8:8 + size]) if magic == DICTIONARY_MAGIC else None
    with zstandard.ZstdDecompressor(dict_data=learnt).stream_reader(archive, read_across_frames=True) as stream:
        held = b""
        while True:
            while (end := held.find(b"\r\n\r\n")) < 0:
                more = stream.read(1 << 16)
                if not more:
                    return
                held += more
            fields = dict(line.split(": ", 1) for line in held[:end].decode().split("\r\n")[1:])
            stop = end + 4 + int(fields["Content-Length"])
            parts, size = [held], len(held)
            while size < stop + 4:
                parts.append(stream.read(max(1 << 16, stop + 4 - size)))
                size += len(parts[-1])
            held = b"".join(parts)
            yield fields, held[end + 4:stop]
            held = held[stop + 4:]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``: page, url, payload, its full length and SHA-1, type, and the page a revisit refers to.

    The payload of a revisit is null; its length and digest come from its headers.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda uri: int(uri[len(PAGE) + 1:-1]) if uri and len(uri) > len(PAGE) + 2 else None
        names = [c.split()[0] for c in RESULT.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for content in batch.column(0):
                found = (_row(fields, block, number) for fields, block in _records(content.as_buffer()) if fields["WARC-Type"] in ("response", "revisit"))
                while rows := list(islice(found, 500)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parsed, RESULT)


def _row(fields: dict[str, str], block: bytes, number) -> tuple:
    head, _, payload = block.partition(b"\r\n\r\n")
    first = number(fields.get("WARC-Refers-To"))
    revisit = fields["WARC-Type"] == "revisit"
    length = int(head.rpartition(b"Content-Length: ")[2]) if revisit else len(payload)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), None if revisit else payload, length, digest, fields["WARC-Type"], first
