"""Readers for raw deliveries in nested folders: logs with one JSON object per line, and songs with one per file.

Records are read as text with their provenance, so that invalid ones can be quarantined unchanged. `file_path` starts
with the name of the source folder, as in `logs/2025/03/2025-03-01-events-0000.json`. Compressed files are decompressed
based on their extension.

Spark skips zero-byte files, as well as files and folders whose name starts with `.` or `_`. A `SourceFolder` reads
those like any other. Streams do not, because they are indistinguishable from in-progress uploads.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_replace, substr

from playmart.functions.clock import seconds_to_timestamp
from playmart.operators.frames import input_bytes, union_all
from playmart.sources import hidden_files
from playmart.sources.dataset import MICRO_BATCH_BYTES
from playmart.storage.files import Folder
from playmart.storage.scratch import materialize

SONG_BYTES_PER_TASK = 4 * 2**20

_PARSING_CONFIG_LIMITS = {
    "spark.sql.files.openCostInBytes": 32 * 2**10,
    "spark.sql.files.maxPartitionBytes": 48 * 2**20,
}
# Names that Spark's file sources may skip, as a glob and as a regex for paths under the source folder.
_HIDDEN_NAME = "{[._]*,*._COPYING_}"
_HIDDEN_PATH = r"/[._]|\._COPYING_(?![^/])"
_SCHEME_AND_HOST = "^[^/]*:(//[^/]*)?"
# Extensions of compressed files that pyarrow does not decompress the way Spark does.
_HADOOP_CODEC_PATTERN = (
    r"\.(?!(gz|bz2|zst)\z)(?i:gz|gzip|bz2|zst|zstd|deflate|snappy|lz4|lzo)\z"
)


@contextmanager
def tasks_sized_for_parsing(spark: SparkSession) -> Iterator[None]:
    """Temporarily size input partitions by the bytes to be parsed. Session settings that are already lower are kept.

    By default Spark adds an open cost of 4 MB to every file. Each task then gets only a few small log files,
    reinitializes the parser and writes tiny Parquet files that all downstream steps must open.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with ExitStack() as stack:
        for key, limit in _PARSING_CONFIG_LIMITS.items():
            if parse_bytes(original_value := spark.conf.get(key)) > limit:
                stack.callback(spark.conf.set, key, original_value)
                spark.conf.set(key, limit)
        yield


def _drop_nested_folders(folder: Folder, subfolders: Sequence[str] | None) -> list[str]:
    prefixes = (
        {""} if subfolders is None else {name.strip("/") + "/" for name in subfolders}
    )
    for name in prefixes:
        if not folder.exists(name):
            raise FileNotFoundError(
                f"The source folder {folder.locate(name)} does not exist"
            )
    return sorted(
        name
        for name in prefixes
        if not any(name.startswith(other) for other in prefixes - {name})
    )


def _file_path(folder: Folder, uri_column: str = "_metadata.file_path") -> Column:
    """Return the decoded file path, starting at the source folder's name. Plus signs in a URI are literal, not spaces."""
    parent = re.sub(_SCHEME_AND_HOST, "", posixpath.dirname(folder.location)).rstrip(
        "/"
    )
    path = regexp_replace(
        expr(f"url_decode(replace({uri_column}, '+', '%2B'))"), _SCHEME_AND_HOST, ""
    )
    return substr(path, lit(len(parent) + 2)).alias("file_path")


def _select_lines(text_df: DataFrame, folder: Folder) -> DataFrame:
    return text_df.select(
        _file_path(folder),
        expr("_metadata.file_block_start AS block_start"),
        expr("value AS line"),
    )


def _select_bodies(text_df: DataFrame, folder: Folder) -> DataFrame:
    modified_at = seconds_to_timestamp(
        "unix_millis(_metadata.file_modification_time) * 0.001"
    )
    return text_df.select(
        _file_path(folder), modified_at.alias("modified_at"), col("value").alias("body")
    )


class SourceFolder:
    """Reader for the files under `root`, or under selected subfolders such as `2025/03`. Others are never listed.

    A folder with no files raises an error unless `may_be_empty` is set: a missing delivery must not be mistaken for an
    empty one, which a load would overwrite the tables with.

    With one record per file there are as many files as rows, so executors list and read them with pyarrow if possible.

    Attributes:
        files: The `file_path` of every file, including empty and hidden ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        subfolders: Sequence[str] | None = None,
        *,
        one_record_per_file: bool = False,
        may_be_empty: bool = False,
    ) -> None:
        self._folder = Folder(spark, root)
        self._whole = one_record_per_file
        prefixes = _drop_nested_folders(self._folder, subfolders)
        if not (one_record_per_file and self._open_in_tasks(spark, prefixes)):
            self._open_as_text_source(spark, prefixes)
        if not may_be_empty and self.files.isEmpty():
            raise FileNotFoundError(
                f"There are no files to load below {self._folder.location}"
            )

    def _open_in_tasks(self, spark: SparkSession, prefixes: Sequence[str]) -> bool:
        if not hidden_files.can_reach(self._folder.location):
            return False
        listing = hidden_files.list_files(
            spark, list(map(self._folder.locate, prefixes))
        )
        if listing.filter(col("uri").rlike(_HADOOP_CODEC_PATTERN)).count():
            return False
        self.files = listing.select(_file_path(self._folder, "uri"))
        self._texts, self._by_spark = [
            hidden_files.read_text(listing, whole=True)
        ], False
        return True

    def _open_as_text_source(
        self, spark: SparkSession, prefixes: Sequence[str]
    ) -> None:
        num_files = sum(map(self._folder.count_files, prefixes))
        reader = spark.read.options(
            recursiveFileLookup=True, ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        text_df = reader.text(
            list(map(self._folder.locate, prefixes)),
            wholetext=self._whole,
            lineSep="\n",
        )
        # Convert Spark's file listing to a DataFrame inside the JVM to avoid a Py4J call per file.
        uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            text_df._jdf.inputFiles()
        )
        listing = DataFrame(
            spark._jsparkSession.createDataset(
                uris, spark._jvm.Encoders.STRING()
            ).toDF(),
            spark,
        )
        self.files = listing.select(_file_path(self._folder, "value")).filter(
            ~col("file_path").rlike(_HIDDEN_PATH)
        )
        self._texts, self._by_spark = [text_df], True
        if hidden_paths := list(
            self._hidden_entries(prefixes, num_files - self.files.count())
        ):
            hidden_listing = hidden_files.list_files(spark, hidden_paths)
            visible_text_df = text_df.filter(
                ~_file_path(self._folder).rlike(_HIDDEN_PATH)
            )
            self._texts = [
                visible_text_df,
                hidden_files.read_text(hidden_listing, self._whole),
            ]
            self.files = self.files.union(
                hidden_listing.select(_file_path(self._folder, "uri"))
            )

    def _hidden_entries(
        self, prefixes: Sequence[str], num_unlisted: int
    ) -> Iterator[str]:
        """Search breadth-first for hidden paths, stopping once they account for all unlisted files."""
        matches = [
            name.rstrip("/") for name in prefixes if re.search(_HIDDEN_PATH, f"/{name}")
        ]
        patterns = [name for name in prefixes if name.rstrip("/") not in matches]
        while num_unlisted > 0 and (matches or patterns):
            matches += [
                name
                for pattern in patterns
                for name in self._folder.glob(pattern + _HIDDEN_NAME)
            ]
            num_unlisted -= sum(map(self._folder.count_files, set(matches)))
            yield from map(self._folder.locate, set(matches))
            matches, patterns = [], [
                f"{pattern}[^._]*/"
                for pattern in patterns
                if self._folder.has_match(f"{pattern}*")
            ]

    def records(self) -> DataFrame:
        """Return one row per file (`file_path`, `modified_at`, `body`) or per line (`file_path`, `block_start`, `line`).

        Lines are read lazily and numbered in the pass that parses them; see `line_numbers`.
        """
        if not self._whole:
            return union_all(
                _select_lines(text_df, self._folder) for text_df in self._texts
            )
        # Spark would start a task for every few dozen tiny files. Opening them is the main cost, so it is done once.
        num_cores = self.files.sparkSession.sparkContext.defaultParallelism
        bodies = union_all(
            _select_bodies(text_df, self._folder) for text_df in self._texts
        )
        if not self._by_spark:
            return materialize(bodies)
        bodies = materialize(
            bodies.coalesce(max(num_cores, input_bytes(bodies) // SONG_BYTES_PER_TASK))
        )
        return union_all(
            [
                bodies,
                self.files.join(bodies, "file_path", "anti").withColumn(
                    "body", lit("")
                ),
            ]
        )

    def size(self, file_path: str) -> int:
        return self._folder.size(file_path.partition("/")[2])


def read_log_lines(
    spark: SparkSession, root: str, subfolders: Sequence[str] | None = None
) -> DataFrame:
    return SourceFolder(spark, root, subfolders).records()


def read_song_files(
    spark: SparkSession, root: str, subfolders: Sequence[str] | None = None
) -> DataFrame:
    return SourceFolder(spark, root, subfolders, one_record_per_file=True).records()


def _stream_text(spark: SparkSession, folder: Folder, **options: object) -> DataFrame:
    (root_prefix,) = _drop_nested_folders(folder, None)
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=MICRO_BATCH_BYTES
    )
    return reader.text(folder.locate(root_prefix), **options)


def stream_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stream the lines of log files as they arrive."""
    folder = Folder(spark, root)
    return _select_lines(_stream_text(spark, folder, lineSep="\n"), folder)


def stream_song_files(spark: SparkSession, root: str) -> DataFrame:
    """Stream song files as they arrive."""
    folder = Folder(spark, root)
    return _select_bodies(_stream_text(spark, folder, wholetext=True), folder)
