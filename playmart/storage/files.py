"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from itertools import accumulate
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

# Stored tables are retained, copied and rewritten, so compression ratio matters more than it does for scratch data.
STORED_COMPRESSION = "zstd"

# Folders created by `Folder.write` in this process. No other stored data may be deleted.
_own_folders: set[str] = set()


def arrow_uri(location: str) -> str:
    """Convert a Spark path to a PyArrow URI, for tasks that open files directly."""
    return quote(re.sub("^s3[an]:", "s3:", location), safe=":/@")


def write_parquet(
    rows: DataFrame, location: str, partition_by: Iterable[str] = (), **options: str
) -> None:
    """Write Parquet to a new folder. No `_SUCCESS` marker is needed, as readers only get the path after the write."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.options(**options).partitionBy(*partition_by).parquet(location)


class Folder:
    """A folder on a Hadoop-compatible file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(location)
        self._file_system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._file_system.makeQualified(root).toString()
        if set(self.location) & set("*?[]{}\\"):
            raise ValueError(
                f"Spark would read {self.location} as a pattern and not as one folder"
            )

    def _path(self, name: str):
        return self._path_class(self.locate(name))

    def locate(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._file_system.exists(self._path(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._file_system.globStatus(self._path(pattern)) or []
        return sorted(
            match.getPath().toString().removeprefix(self.locate(""))
            for match in matches
        )

    def has_match(self, pattern: str) -> bool:
        return bool(self._file_system.globStatus(self._path(pattern)))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._file_system.getContentSummary(self._path(name)).getLength()

    def count_files(self, name: str) -> int:
        return self._file_system.getContentSummary(self._path(name)).getFileCount()

    def write(
        self, name: str, rows: DataFrame, partition_by: Iterable[str] = ()
    ) -> None:
        """Write rows as Parquet into a folder that must not exist yet."""
        write_parquet(
            rows, self.locate(name), partition_by, compression=STORED_COMPRESSION
        )
        _own_folders.add(self.locate(name))

    def is_own(self, name: str) -> bool:
        """Return whether this process wrote the folder or one of its ancestors."""
        return any(
            self.locate(prefix) in _own_folders
            for prefix in accumulate(name.split("/"), "{}/{}".format)
        )

    def remove_own(self, name: str) -> None:
        """Delete a folder only if this process wrote it."""
        if self.is_own(name):
            self._file_system.delete(self._path(name), True)
            _own_folders.discard(self.locate(name))

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing and renaming a temporary file. An existing file is never overwritten."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.pending")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._file_system.rename(
            temp_path, self._path(name)
        ):
            raise FileExistsError(self.locate(name))


class TemporaryFolder(Folder):
    """A temporary folder under `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/playmart-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._path(""))
        self._file_system.deleteOnExit(self._path(""))

    def remove(self) -> None:
        self._file_system.delete(self._path(""), True)
        self._file_system.cancelDeleteOnExit(self._path(""))
