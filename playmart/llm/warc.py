"""Read and write WARC archives (ISO 28500) as a table of chunks, so that no record has to fit in memory.

Each record has one row per `CHUNK_BYTES` of payload, and at least one row. Every row carries the record's headers and
a running SHA-1 of the payload, so the `is_last` rows alone describe all records. Reads and writes are both streamed.
Tasks open archives with pyarrow, which supports local and mounted folders, HDFS and the common object stores.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import count
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm.tasks import BLOCK_BYTES, block_slices, map_batches
from playmart.storage.files import Folder, arrow_uri

CHUNK_BYTES = 2**20
ARCHIVE_BYTES = 2**30
MAX_HEAD_BYTES = 2**24

CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_no": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload_bytes": pa.int64(),
        "declared_sha1": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "sha1_so_far": pa.string(),
        "data": pa.binary(),
    }
)

_MANIFEST = "manifest"
_GZIP_LEVEL, _GZIP_FORMAT = 1, 16 + zlib.MAX_WBITS
_BLANK_LINES = (b"\r\n", b"\n")


def _record_head(chunk: dict) -> bytes:
    fields = [(name, value) for name, value in chunk["headers"] if value is not None]
    fields = [
        (name, value) for name, value in fields if name.lower() != "content-length"
    ]
    fields.append(("Content-Length", len(chunk["http_head"]) + chunk["payload_bytes"]))
    lines = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields
    )
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + chunk["http_head"]


def _write_record(
    stream: BinaryIO, first_chunk: dict, remaining_chunks: Iterator[dict]
) -> None:
    """Write a record as a separate gzip member, as index-based readers expect."""
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_FORMAT)
    bytes_written = 0
    stream.write(compressor.compress(_record_head(first_chunk)))
    for chunk_no in count():
        chunk = next(remaining_chunks, None) if chunk_no else first_chunk
        if not chunk or (chunk["record_id"], chunk["chunk_no"]) != (
            first_chunk["record_id"],
            chunk_no,
        ):
            raise ValueError(
                f"Chunk {chunk_no} of record {first_chunk['record_id']} is missing or out of order"
            )
        stream.write(compressor.compress(chunk["data"]))
        bytes_written += len(chunk["data"])
        if bytes_written >= first_chunk["payload_bytes"]:
            break
    if bytes_written != first_chunk["payload_bytes"]:
        raise ValueError(
            f"Record {first_chunk['record_id']} has more data than its payload_bytes"
        )
    stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def write_archives(
    chunks: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES
) -> None:
    """Write a chunk table as `.warc.gz` files of about `archive_bytes` into a folder that has no manifest yet.

    A record's chunks must be contiguous and in order, as they are after `read_chunks`, a filter, or `regroup_chunks`.
    Each task attempt writes its own files, and Spark commits a manifest listing those from successful attempts, so a
    lost executor cannot cause partial or duplicate records.
    """
    target = Folder(chunks.sparkSession, folder)
    location = target.location

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for block in block_slices(batch["data"])
            for row in batch[block].to_pylist()
        )
        file_system, path = FileSystem.from_uri(arrow_uri(location))
        for first_chunk in rows:
            file_name = (
                f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
            )
            with file_system.open_output_stream(
                f"{path}/{file_name}", None, buffer_size=CHUNK_BYTES
            ) as stream:
                _write_record(stream, first_chunk, rows)
                while stream.tell() < archive_bytes and (
                    next_chunk := next(rows, None)
                ):
                    _write_record(stream, next_chunk, rows)
            yield pa.record_batch({"name": [file_name]})

    projected = chunks.select(
        "record_id", "chunk_no", "headers", "http_head", "payload_bytes", "data"
    )
    map_batches(projected, write_partition, "name string").write.parquet(
        target.locate(_MANIFEST)
    )


def regroup_chunks(chunks: DataFrame) -> DataFrame:
    """Repartition and sort chunks that were shuffled after reading into the order `write_archives` requires."""
    return chunks.repartition("archive", "record_no").sortWithinPartitions(
        "archive", "record_no", "chunk_no"
    )


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, stopping at `max_bytes`."""
    head = bytearray()
    while line := stream.readline(max_bytes - len(head)):
        head += line
        if line in _BLANK_LINES:
            break
    return bytes(head)


def _parse_header_fields(head: bytes) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and joining the values of repeated fields with commas."""
    fields: dict[str, str] = {}
    for line in re.sub(r"\r?\n[ \t]+", " ", head.decode(errors="replace")).split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    return fields


def _hex_sha1(digest: str) -> str | None:
    if match := re.fullmatch(
        r"sha-?1:(?:([0-9a-f]{40})|([a-z2-7]{32}))", digest.lower()
    ):
        return match[1] or base64.b32decode(match[2], casefold=True).hex()
    return None


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    headers = _parse_header_fields(_read_head(stream, MAX_HEAD_BYTES))
    fields = {name.lower(): value for name, value in headers.items()}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("it states no length")
    block_bytes = int(fields["content-length"])
    is_http = fields.get("content-type", "").startswith("application/http")
    http_head = _read_head(stream, min(block_bytes, MAX_HEAD_BYTES)) if is_http else b""
    remaining = block_bytes - len(http_head)
    digest = hashlib.sha1(usedforsecurity=False)
    record = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "headers": list(headers.items()),
        "http_head": http_head,
        "payload_bytes": remaining,
        "declared_sha1": _hex_sha1(fields.get("warc-payload-digest", "")),
    }
    for chunk_no in range(max(1, -(-remaining // chunk_bytes))):
        data = stream.read(min(remaining, chunk_bytes))
        if len(data) < min(remaining, chunk_bytes):
            raise ValueError("it is cut off")
        remaining -= len(data)
        digest.update(data)
        yield record | {
            "chunk_no": chunk_no,
            "is_last": not remaining,
            "sha1_so_far": digest.hexdigest(),
            "data": data,
        }


def stream_archive(archive: str, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """Lazily yield the chunk rows of one archive."""
    file_system, path = FileSystem.from_uri(arrow_uri(archive))
    record_no = 0
    try:
        with io.BufferedReader(
            file_system.open_input_stream(path), CHUNK_BYTES
        ) as stream:
            while line := stream.readline(64):
                if line.startswith(b"WARC/"):
                    record_key = {"archive": archive, "record_no": record_no}
                    yield from (
                        record_key | chunk
                        for chunk in _read_record(stream, chunk_bytes)
                    )
                    record_no += 1
                elif line not in _BLANK_LINES:
                    raise ValueError("it does not start with a WARC version")
    except (OSError, ValueError) as error:
        raise OSError(
            f"Record {record_no} of {archive} cannot be read: {error}"
        ) from error


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List each `archive` in a folder's manifest, or all `.warc` and `.warc.gz` files under it if it has none."""
    source = Folder(spark, folder)
    if source.exists(_MANIFEST):
        if not source.exists(f"{_MANIFEST}/_SUCCESS") and not source.glob(
            f"{_MANIFEST}/*.parquet"
        ):
            raise FileNotFoundError(f"The writing of {folder} never finished")
        manifest = spark.read.schema("name string").parquet(source.locate(_MANIFEST))
        return manifest.select(concat(lit(source.locate("")), "name").alias("archive"))
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.load(source.location).selectExpr("path AS archive")


def read_chunks(
    spark: SparkSession,
    folder: str,
    chunk_bytes: int = CHUNK_BYTES,
    with_data: bool = True,
) -> DataFrame:
    """Read all archives in a folder into a chunk table, using one task per archive.

    A corrupt record fails the job with an error that identifies it. The payload of an HTTP record is everything after
    its `http_head`. If `with_data` is false, `data` is null.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for archive in (
            archive for batch in batches for archive in batch["archive"].to_pylist()
        ):
            for chunk in stream_archive(archive, chunk_bytes):
                buffer.append(chunk if with_data else chunk | {"data": None})
                buffered_bytes += len(chunk["data"]) + len(chunk["http_head"]) + 1024
                if buffered_bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)

    archives = list_archives(spark, folder)
    return map_batches(
        archives.repartitionByRange(archives.count() or 1, "archive"),
        read_partition,
        from_arrow_schema(CHUNK_SCHEMA),
    )
