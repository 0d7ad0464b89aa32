"""Write web pages as Zstandard-compressed WARC files and read them back.

Each file begins with a skippable frame that holds a dictionary built from the
archived records; every record is a frame of its own, compressed with it.
Spark's text writer stores the frames, separated by empty skippable frames, so
files appear in any storage Spark can write, and retried tasks leave no halves.
Of pages with equal payloads the first is stored and the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.common import durable

DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, payload_digest string, payload_bytes long, "
    "refers_to long, payload binary"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the response's headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {record_id(refers_to)}",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes], size: int) -> bytes:
    """A Zstandard dictionary; a few records that can't be trained on serve as they are."""
    try:
        return zstandard.train_dictionary(size, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-size:]


def mark_revisits(pages: DataFrame, min_payload: int = 0) -> DataFrame:
    """Columns page_id, url, payload, and refers_to: the smallest page_id with an equal payload, NULL for that page.

    Payloads under ``min_payload`` bytes are never shared.  NULL html is an empty payload.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"),
    )
    hashed = rows.withColumn("digest", F.sha1("payload"))
    # Read back from files, so that the join can split a payload that very many pages share.
    first = durable(
        hashed.where(F.octet_length("payload") >= min_payload)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 and first is not null")
        .select("digest", "first")
    )
    other = ~F.col("page_id").eqNullSafe(F.col("first"))
    return hashed.join(first, "digest", "left").select(
        "page_id", "url", "payload", F.when(other, F.col("first")).alias("refers_to")
    )


def write_archive(
    pages: DataFrame,
    path: str,
    date: str = "2026-01-01T00:00:00Z",
    min_payload: int = 0,
    sample: int = 500,
    largest_sample: int = 32_768,
    dictionary_bytes: int = 65_536,
    level: int = 9,
) -> None:
    """Write pages (page_id, url, html) as a folder of WARC files, one for each partition.

    The dictionary is built from at most ``sample`` records of at most
    ``largest_sample`` payload bytes, chosen by a hash of the page id.  Extra
    columns are ignored; an empty table gives an archive without records.
    """
    marked = mark_revisits(pages, min_payload)
    # Ids first: every task offers its own candidates, and these must stay small.
    short = pages.where(F.octet_length("html") <= largest_sample).select("page_id", "url", "html")
    ids = short.select("page_id").orderBy(F.xxhash64("page_id")).limit(sample).distinct()
    chosen = short.join(F.broadcast(ids), "page_id").limit(sample).collect()
    examples = [record_bytes(r[0], r[1], (r[2] or "").encode(), None, date) for r in chosen]
    dictionary = build_dictionary(examples, dictionary_bytes)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=level, dict_data=shared)
        out = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                out.append(compressor.compress(record_bytes(*row, date)))
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["frame"])
                out = []

    # Only a task's first file would begin with the dictionary, so no task may write several.
    marked.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string")).write.options(
        lineSep=EMPTY_FRAME, maxRecordsPerFile=0
    ).text(path)


def _records(data: bytes) -> Iterator[tuple]:
    """The records of one file, decompressed as a stream."""
    if not data:
        return
    magic, size = struct.unpack_from("<II", data) if len(data) >= 8 else (0, 0)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the file doesn't begin with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(data[8 : 8 + size]) if size else None
    opened = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        io.BytesIO(data), read_across_frames=True
    )
    stream = io.BufferedReader(opened, 1 << 16)
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError("a record doesn't begin with its version")
        head = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            head[name] = value.strip()
        block = stream.read(int(head["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        number = lambda name: int(head[name][10:-1]) if len(head.get(name, "")) > 11 else None
        revisit = head["WARC-Type"] == "revisit"
        length = int(http.rpartition(b"Content-Length: ")[2])
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        if not revisit and (length != len(payload) or payload_digest(payload) != digest):
            raise ValueError(f"record {head['WARC-Record-ID']} is damaged")
        yield (
            number("WARC-Record-ID"), head["WARC-Target-URI"], head["WARC-Type"], digest,
            length, number("WARC-Refers-To"), None if revisit else payload,
        )


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of an archive, checked against their digests.

    Columns: page_id, url, record_type (response or revisit), payload_digest
    (base32 SHA-1), payload_bytes, refers_to, payload (NULL for revisits, and
    throughout if ``payloads`` is off).
    """
    from tierline.llm.common import _arrow_schema

    schema = _arrow_schema(spark, RECORD_SCHEMA)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch[0]:
                out, size = [], 0
                for record in _records(data.as_py()):
                    out.append(record if payloads else (*record[:-1], None))
                    size += 200 + len(out[-1][-1] or b"")
                    if size > 4_000_000:
                        yield _batch(out, schema)
                        out, size = [], 0
                if out:
                    yield _batch(out, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(rows, RECORD_SCHEMA)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
