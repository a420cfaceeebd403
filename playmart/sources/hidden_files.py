"""List and read files on executors with pyarrow.

Spark's file sources skip hidden files. They also keep the full file listing on the driver and set up a Hadoop reader
for each file, which is too slow for millions of small files.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from fnmatch import fnmatch
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from playmart.operators.frames import (
    create_small_dataframe,
    shuffle_partitions,
    union_all,
)
from playmart.storage.files import arrow_uri
from playmart.storage.scratch import materialize

FILES_PER_TASK = 20_000

_CHUNK_BYTES = 4 * 2**20
# A level with this many folders per core has enough parallelism, so each folder is then listed recursively.
_FOLDERS_PER_CORE = 4
# Hadoop writes checksum files next to local files and omits them from its listings.
_CHECKSUM_GLOB = ".*.crc"


def can_reach(location: str) -> bool:
    """Check whether pyarrow can access a folder. It supports fewer file systems than Spark and no Hadoop credentials."""
    try:
        file_system, path = FileSystem.from_uri(arrow_uri(location))
        return file_system.get_file_info(path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _list_entries(parents: DataFrame, recursive: bool) -> DataFrame:
    """List the files at or under `parents`. Subfolders still to be listed are returned with a null `millis`."""
    schema = pa.schema({"uri": pa.string(), "millis": pa.int64()})

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            file_system, path = FileSystem.from_uri(uri)
            parent = file_system.get_file_info(path)
            entries = (
                [parent]
                if parent.is_file
                else file_system.get_file_info(FileSelector(path, recursive=recursive))
            )
            files = [
                entry
                for entry in entries
                if entry.is_file and not fnmatch(entry.base_name, _CHECKSUM_GLOB)
            ]
            folders = (
                []
                if recursive
                else [entry for entry in entries if entry.type == FileType.Directory]
            )
            uris = [
                uri + quote(entry.path.removeprefix(path)) for entry in files + folders
            ]
            mtimes_ms = [file.mtime_ns // 10**6 for file in files] + [None] * len(
                folders
            )
            yield pa.record_batch([uris, mtimes_ms], schema=schema)

    return materialize(parents.mapInArrow(list_partition, "uri string, millis bigint"))


def list_files(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Return the `uri` and modification time (`millis`) of the given files and all files under the given folders."""
    paths = {location.rstrip("/") for location in locations}
    num_cores = spark.sparkContext.defaultParallelism
    root_paths = [
        path
        for path in paths
        if paths.isdisjoint(path[:i] for i, char in enumerate(path) if char == "/")
    ]
    parents = create_small_dataframe(
        spark, [(arrow_uri(path),) for path in root_paths], "uri string"
    )
    levels, num_pending = [], len(root_paths)
    while num_pending or not levels:
        levels.append(
            _list_entries(
                parents, recursive=num_pending >= _FOLDERS_PER_CORE * num_cores
            )
        )
        folders = levels[-1].filter("millis IS NULL").select("uri")
        num_pending = folders.count()
        parents = folders.repartition(
            max(1, min(num_pending, _FOLDERS_PER_CORE * num_cores))
        )
    return union_all(levels).filter("millis IS NOT NULL")


def read_text(files: DataFrame, whole: bool) -> DataFrame:
    """Read the listed files like Spark's text source: one `value` per line or file, with its `_metadata`.

    Unlike in Spark, an empty file read with `whole` also yields a row, with a null modification time.
    """
    schema = pa.schema({"uri": pa.string(), "millis": pa.int64(), "value": pa.binary()})

    def read_records(batch: pa.RecordBatch) -> Iterator[dict]:
        current_parent = None
        for file in batch.to_pylist():
            parent, _, name = file["uri"].rpartition("/")
            if parent != current_parent:
                current_parent, (file_system, folder) = parent, FileSystem.from_uri(
                    parent
                )
            with file_system.open_input_stream(f"{folder}/{unquote(name)}") as stream:
                if not whole:
                    yield from (
                        file | {"value": line.removesuffix(b"\n")}
                        for line in io.BufferedReader(stream)
                    )
                elif body := stream.read():
                    yield file | {"value": body}
                else:
                    yield file | {"millis": None, "value": b""}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in (row for batch in batches for row in read_records(batch)):
            rows.append(row)
            buffered_bytes += len(row["uri"]) + len(row["value"])
            if buffered_bytes >= _CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    spark = files.sparkSession
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        max(num_cores, files.count() // FILES_PER_TASK)
        if whole
        else shuffle_partitions(spark)
    )
    # Range partitioning limits each task to a few folders. Line-delimited files vary in size, so they are hash partitioned.
    repartition = files.repartitionByRange if whole else files.repartition
    partitioned_files = repartition(num_partitions, "uri").sortWithinPartitions("uri")
    return partitioned_files.mapInArrow(
        read_partition, "uri string, millis bigint, value binary"
    ).selectExpr(
        "string(value) AS value",
        "struct(uri file_path, 0L file_block_start, timestamp_millis(millis) file_modification_time) AS _metadata",
    )
