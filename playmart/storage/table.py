"""Versioned Parquet tables with atomic commits.

Spark writes every change to a new folder. A small numbered commit file then lists the folders that make up the
table::

    songplays/commits/0000000002.json
    songplays/data/write=0000000001-<random>/part-*.parquet
    songplays/data/write=0000000002-<random>/part-*.parquet

A job that fails midway leaves an orphan folder that no commit references. Data files are immutable, so a DataFrame
keeps reading the snapshot it was created from until that snapshot is vacuumed.
"""

from __future__ import annotations

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    desc,
    input_file_name,
    regexp_extract,
    row_number,
    struct,
)

from playmart.operators.joins import lookup_join
from playmart.schema import Field, TableSpec, to_ddl, names
from playmart.storage import layout
from playmart.storage.files import Folder
from playmart.storage.scratch import materialize

Progress = Mapping[str, int]
Partition = tuple[int | None, ...]

FILE_BYTES = 128 * 2**20
SMALL_FILE_BYTES = 32 * 2**20
# Minimum in-memory size of a value during a sort, regardless of how well it compresses on disk.
CELL_BYTES = 8

# Operations that rewrite existing rows without adding new ones.
_REWRITE_OPERATIONS = ("compact", "remove")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_KEPT, _SET_ASIDE = "/kept=true", "/kept=false"
_WRITE_FIELD = Field("write", "string")
_TOMBSTONE_FIELD = Field("removed", "boolean")


class TableNotFoundError(LookupError):
    """The table was never created, or was dropped."""


class TableReplacedError(ValueError):
    """The table was overwritten, so it cannot be read incrementally."""


class ConcurrentWriteError(RuntimeError):
    """Another job changed the table during a write. Nothing was committed."""


@dataclass(frozen=True)
class Commit:
    """Metadata for one version of a table.

    Attributes:
        fields: The table schema, or None if the table does not exist in this version.
        folders: All data folders in this version.
        written: The data folders added by this commit.
        progress: The last committed offset of each named writer. It is committed atomically with the data, so a
            restarted job can skip work it has already done.
        key_range: The range from which this commit allocated surrogate keys, if any.
    """

    version: int = 0
    operation: str = "drop"
    fields: list[dict] | None = None
    folders: list[str] = field(default_factory=list)
    written: list[str] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)
    key_range: tuple[int, int] | None = None

    def adding(self, written: list[str]) -> Commit:
        return replace(self, folders=self.folders + written, written=written)


def _commit_path(version: int) -> str:
    return f"commits/{version:010d}.json"


def _parse_partition(folder: str) -> Partition:
    values = (
        segment.partition("=")[2]
        for segment in folder.removesuffix(_KEPT).split("/")[2:]
    )
    return tuple(None if value == _NULL_PARTITION else int(value) for value in values)


class Table:
    """A versioned Parquet table that supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, location)
        self._head = Commit()

    def head(self) -> Commit:
        """Return the latest commit. Versions are contiguous, so a galloping search avoids a directory listing."""
        version, step = self._head.version, 1
        while step:
            if self._folder.exists(_commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._head = self._commit_at(version)
        return self._head

    def exists(self) -> bool:
        return self.head().fields is not None

    def version(self) -> int:
        return self.head().version

    def progress(self, writer: str) -> int:
        """Return the last offset committed by `writer`, or 0 if there is none."""
        return self.head().progress.get(writer, 0)

    def stored_fields(self) -> list[Field]:
        return [Field(**column) for column in self._existing(self.head()).fields]

    def partitions(self) -> set[Partition]:
        return {_parse_partition(folder) for folder in self.head().folders}

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the partitions of `rows`. These are time periods or a fixed set of buckets, few enough to collect."""
        return {
            tuple(row)
            for row in rows.selectExpr(*self.spec.partition_by.values())
            .distinct()
            .collect()
        }

    def disk_usage(self) -> tuple[int, int]:
        """Return the count and total bytes of all data files, including those outside the current version."""
        return (
            (self._folder.count_files("data"), self._folder.size("data"))
            if self._folder.exists("data")
            else (0, 0)
        )

    def read_all_files(self) -> DataFrame:
        """Read all data files, including those outside the current version, as a DataFrame with no columns."""
        reader = self.spark.read.schema(to_ddl(self.spec.fields[:1])).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(
            *map(self._folder.locate, self._folder.glob("data"))
        ).select()

    def unused_folders(self, checkpoint_versions: Iterable[int] = ()) -> list[str]:
        """List the folders of old versions, rejected rows and uncommitted writes.

        They are safe to delete while no job is using the table. Folders that a job needs in order to resume from
        one of `checkpoint_versions` are excluded.
        """
        referenced = set(self.head().folders).union(
            *map(self._needed_after, set(checkpoint_versions) - {0})
        )

        def find_unreferenced(parent: str) -> Iterator[str]:
            for path in set(self._folder.glob(f"{parent}/*=*")) - referenced:
                if any(folder.startswith(f"{path}/") for folder in referenced):
                    yield from find_unreferenced(path)
                else:
                    yield self._folder.locate(path)

        return sorted(find_unreferenced("data"))

    def read(
        self,
        *,
        version: int | None = None,
        partitions: Collection[Partition] | None = None,
        extras: bool = False,
    ) -> DataFrame:
        """Read the latest or a given version. `extras` adds the provenance and partition columns."""
        commit = self._existing(
            self.head() if version is None else self._last_rewrite_of(version)
        )
        folders = [
            path
            for path in commit.folders
            if partitions is None or _parse_partition(path) in partitions
        ]
        return self._scan(folders).selectExpr(*self._columns(extras))

    def read_appended(
        self, start_version: int, end_version: int, *, extras: bool = False
    ) -> DataFrame:
        """Read the rows appended between `start_version` (exclusive) and `end_version` (inclusive)."""
        if start_version == 0:
            return self.read(version=end_version, extras=extras)
        return self._scan(self._appended(start_version, end_version)).selectExpr(
            *self._columns(extras)
        )

    def read_written(self, pending_commit: Commit) -> DataFrame:
        """Read the rows that a pending commit would add, including their provenance columns."""
        return self._scan(pending_commit.written).selectExpr(
            *self._columns(extras=True)
        )

    def create(self) -> Table:
        """Create an empty table if it does not exist."""
        head = self.head()
        if head.fields is None:
            self.commit(self._following(head, "create"))
        return self

    def drop(self) -> None:
        """Drop the table if it exists."""
        head = self.head()
        if head.fields is not None:
            self.commit(Commit(head.version + 1, "drop"))

    def append(self, rows: DataFrame, progress: Progress | None = None) -> None:
        self.commit(self.prepare(rows, "append", progress))

    def replace(self, rows: DataFrame, progress: Progress | None = None) -> None:
        self.commit(self.prepare(rows, "replace", progress))

    def replace_partitions(
        self,
        partitions: Collection[Partition],
        rows: DataFrame,
        progress: Progress | None = None,
    ) -> None:
        """Overwrite the given partitions with `rows`, leaving the files of all other partitions untouched."""
        pending_commit = self.prepare(rows, "replace partitions", progress)
        if unexpected := {
            _parse_partition(folder) for folder in pending_commit.written
        }.difference(partitions):
            raise ValueError(
                f"Rows for {self.spec.name} lie outside the partitions being replaced: {unexpected}"
            )
        retained_folders = [
            folder
            for folder in pending_commit.folders
            if _parse_partition(folder) not in partitions
        ]
        self.commit(
            replace(pending_commit, folders=retained_folders + pending_commit.written)
        )

    def compact(self, above: int = 1, recent_only: bool = False) -> None:
        """Compact each partition that spans more than `above` writes, preserving rows and keys.

        With `recent_only`, compaction is size-tiered: a write is skipped while it is larger than all later writes
        combined. A row is then rewritten about once each time its partition doubles, and large old files are untouched.
        """
        fragmented = [
            folders for folders in self._writes_by_partition() if len(folders) > above
        ]
        to_compact = []
        for folders in fragmented:
            sizes = (
                [self._folder.size(folder) for folder in folders] if recent_only else []
            )
            start = 0
            while start < min(len(sizes) - 2, above - 1) and sizes[start] > sum(
                sizes[start + 1 :]
            ):
                start += 1
            to_compact += folders[start:]
        if to_compact:
            self._rewrite(
                to_compact,
                self._merged_rows(
                    to_compact, whole=len(to_compact) == sum(map(len, fragmented))
                ),
                "compact",
            )

    def unite_small_files(self) -> None:
        """Coalesce the small-file writes in each partition, if that reduces the file count.

        Size is estimated as the larger of the on-disk and in-memory sizes. A highly compressed table would
        otherwise be sorted by a single task.
        """
        row_counts = self._row_counts()
        row_bytes = CELL_BYTES * len(self.spec.fields)
        for folders in self._writes_by_partition():
            sizes = {
                path: max(self._folder.size(path), row_counts.get(path, 0) * row_bytes)
                for path in folders
            }
            stats = {
                path: (self._folder.count_files(path), sizes[path]) for path in folders
            }
            is_small = {
                path: size < file_count * SMALL_FILE_BYTES
                for path, (file_count, size) in stats.items()
            }
            # Upserts must stay in write order, so they cannot be compacted past a later write.
            small_folders = list(
                (takewhile if self.spec.upsert_key else filter)(
                    is_small.get, reversed(folders)
                )
            )
            file_count, size = (
                sum(stats[path][i] for path in small_folders) for i in (0, 1)
            )
            if file_count > math.ceil(size / SMALL_FILE_BYTES):
                merged_df = self._merged_rows(
                    small_folders, whole=len(small_folders) == len(folders)
                )
                self._rewrite(
                    small_folders,
                    merged_df.coalesce(math.ceil(size / FILE_BYTES)),
                    "compact",
                    shuffle=False,
                )

    def remove(self, deletes_df: DataFrame) -> None:
        """Delete the rows that match `deletes_df` on all of its columns, using null-safe equality.

        Only writes that contain a matching row are rewritten. The table must not have an upsert key.
        """
        join_key = struct(*deletes_df.columns).alias("_match")
        folders = self.head().folders
        keys_df = materialize(deletes_df.select(join_key).distinct())
        if keys_df.isEmpty():
            return
        file_keys_df = self._scan(folders).select(
            join_key, input_file_name().alias("file")
        )
        files_df = (
            lookup_join(file_keys_df, keys_df, ["_match"], "semi")
            .select("file")
            .distinct()
        )
        writes = (
            files_df.select(
                regexp_extract("file", f".*/(data/{_WRITE_FIELD.name}=[^/]+)", 1)
            )
            .distinct()
            .collect()
        )
        if affected_folders := [
            folder
            for folder in folders
            if folder.startswith(tuple(write[0] for write in writes))
        ]:
            df = self._scan(affected_folders).select(
                *self._columns(extras=True), join_key
            )
            self._rewrite(
                affected_folders,
                lookup_join(df, keys_df, ["_match"], "anti"),
                "remove",
                shuffle=False,
            )

    def prepare(
        self,
        rows: DataFrame,
        operation: str = "append",
        progress: Progress | None = None,
        shuffle: bool = True,
    ) -> Commit:
        """Write rows to a new folder and return the pending commit. Readers do not see them until it is committed.

        With `shuffle=False`, rows are sorted within their files but not repartitioned.
        """
        spec = self.spec if shuffle else replace(self.spec, distribution="any")
        pending_commit, rows, folder = self._begin(
            layout.apply_layout(rows, spec), operation, progress
        )
        self._folder.write(
            folder, layout.conform_to_schema(rows, spec), spec.partition_by
        )
        return pending_commit.adding(
            self._folder.glob(
                "/".join([folder, *(f"{name}=*" for name in spec.partition_by)])
            )
        )

    def prepare_sifted(
        self,
        rows: DataFrame,
        condition: str,
        operation: str = "append",
        progress: Progress | None = None,
    ) -> tuple[Commit, DataFrame]:
        """Split rows on a SQL condition in one pass. Return a pending commit for the matches, and the rejected rows.

        The rows must already have the declared types, and the condition must exclude nulls in required columns.
        """
        flagged_df = layout.apply_layout(
            rows, replace(self.spec, partition_by={"kept": condition})
        )
        pending_commit, flagged_df, folder = self._begin(
            flagged_df, operation, progress
        )
        self._folder.write(folder, flagged_df, ["kept"])
        rejected_paths = map(
            self._folder.locate, self._folder.glob(folder + _SET_ASIDE)
        )
        return pending_commit.adding(
            self._folder.glob(folder + _KEPT)
        ), self.spark.read.schema(rows.schema).parquet(*rejected_paths)

    def commit(self, commit: Commit) -> None:
        try:
            self._folder.publish_text(
                _commit_path(commit.version), json.dumps(asdict(commit))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.spec.name} already has a version {commit.version}"
            ) from error
        self._head = commit

    def _following(self, head: Commit, operation: str) -> Commit:
        return Commit(
            head.version + 1, operation, [asdict(column) for column in self.spec.fields]
        )

    def _begin(
        self, rows: DataFrame, operation: str, progress: Progress | None
    ) -> tuple[Commit, DataFrame, str]:
        """Return the next commit without its new folders, the rows with surrogate keys, and the output folder."""
        head, spec = self.head(), self.spec
        pending_commit = replace(
            self._following(head, operation),
            folders=[] if operation == "replace" else head.folders,
            progress={**head.progress, **(progress or {})},
            key_range=(
                self._unused_keys(head)
                if spec.identity and spec.identity not in rows.columns
                else None
            ),
        )
        if pending_commit.key_range:
            rows = layout.with_surrogate_keys(
                rows, spec.identity, pending_commit.key_range
            )
        return (
            pending_commit,
            rows,
            f"data/{_WRITE_FIELD.name}={pending_commit.version:010d}-{uuid.uuid4().hex[:12]}",
        )

    def _writes_by_partition(self) -> list[list[str]]:
        writes = defaultdict(list)
        for folder in self.head().folders:
            writes[_parse_partition(folder)].append(folder)
        return list(writes.values())

    def _row_counts(self) -> dict[str, int]:
        """Return the physical row count of each non-empty folder in the current version."""
        if not (folders := self.head().folders):
            return {}
        reader = self.spark.read.schema(to_ddl(self.spec.fields[:1])).option(
            "recursiveFileLookup", True
        )
        files_df = reader.parquet(*map(self._folder.locate, folders)).select(
            input_file_name().alias("file")
        )
        folder_col = regexp_extract("file", f".*/(data/{_WRITE_FIELD.name}=.+)/", 1)
        return dict(
            files_df.groupBy("file").count().groupBy(folder_col).sum("count").collect()
        )

    def _rewrite(
        self, folders: list[str], rows: DataFrame, operation: str, shuffle: bool = True
    ) -> None:
        head = self.head()
        pending_commit = self.prepare(rows, operation, shuffle=shuffle)
        retained_folders = [
            folder for folder in pending_commit.folders if folder not in folders
        ]
        self.commit(
            replace(
                pending_commit,
                folders=retained_folders,
                key_range=head.key_range and self._unused_keys(head),
            )
        )

    def _merged_rows(self, folders: list[str], whole: bool) -> DataFrame:
        """Return the rows that replace `folders`, which cover `whole` partitions or only their latest writes."""
        return self._scan(folders).selectExpr(*self._columns(extras=True))

    def _appended(self, start_version: int, end_version: int) -> list[str]:
        commits = [
            self._commit_at(version)
            for version in range(start_version + 1, end_version + 1)
        ]
        if any(
            commit.operation not in ("append", *_REWRITE_OPERATIONS)
            for commit in commits
        ):
            raise TableReplacedError(
                f"{self.spec.name} was replaced after version {start_version}; build the star again"
            )
        return [
            path
            for commit in commits
            if commit.operation == "append"
            for path in commit.written
        ]

    def _last_rewrite_of(self, version: int) -> Commit:
        """Resolve `version` through the rewrites that directly follow it, as older files may have been vacuumed."""
        latest_version = self.version()
        while (
            version < latest_version
            and self._commit_at(version + 1).operation in _REWRITE_OPERATIONS
        ):
            version += 1
        return self._commit_at(version)

    def _needed_after(self, version: int) -> Iterator[str]:
        """Yield the folders that a reader resuming from `version` may still need."""
        for commit in map(self._commit_at, range(self.version(), version, -1)):
            if commit.operation == "append":
                yield from commit.written
            elif commit.operation not in _REWRITE_OPERATIONS:
                return
        yield from self._last_rewrite_of(version).folders

    def _commit_at(self, version: int) -> Commit:
        if version == self._head.version:
            return self._head
        return (
            Commit(**json.loads(self._folder.read_text(_commit_path(version))))
            if version
            else Commit()
        )

    def _existing(self, commit: Commit) -> Commit:
        if commit.fields is None:
            raise TableNotFoundError(f"There is no table at {self._folder.location}")
        return commit

    def _unused_keys(self, head: Commit) -> layout.KeyRange:
        # A range that was unused before the latest write can only contain keys from that write.
        folders, bounds = (
            (head.written, head.key_range) if head.key_range else (head.folders, ())
        )
        if not folders:
            return layout.KeyRange(*bounds)
        return layout.find_unused_key_range(
            self._scan(folders), self.spec.identity, layout.KeyRange(*bounds)
        )

    def _columns(self, extras: bool) -> list[str]:
        spec = self.spec
        return (
            [*spec.columns, *names(spec.provenance), *spec.partition_by]
            if extras
            else spec.columns
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        spec = self.spec
        fields = [
            *spec.fields,
            *spec.provenance,
            _WRITE_FIELD,
            *(Field(name, "int") for name in spec.partition_by),
        ]
        if not folders:
            null_exprs = (
                f"cast(NULL AS {column.type}) AS `{column.name}`" for column in fields
            )
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(to_ddl(fields))
        if spec.partition_by or spec.upsert_key:
            reader = reader.option("basePath", self._folder.locate("data"))
        return reader.parquet(*map(self._folder.locate, folders))


class KeyedTable(Table):
    """A merge-on-read table with one current row per key, designed for frequent small upserts.

    An upsert appends only the changed rows, and reads deduplicate to the latest row per key. Partitions are compacted
    as writes accumulate, so a key never has more than `MAX_WRITES` + 1 stored rows.
    """

    MAX_WRITES = 16

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec) -> None:
        super().__init__(
            spark,
            location,
            replace(spec, provenance=(*spec.provenance, _TOMBSTONE_FIELD)),
        )

    def upsert(self, changes_df: DataFrame, progress: Progress | None = None) -> None:
        """Upsert changes with at most one row per key. A row with the optional `removed` flag set deletes its key."""
        self.commit(self.prepare(changes_df, "upsert", progress))
        self.compact(above=self.MAX_WRITES, recent_only=True)

    def _latest(self, folders: list[str]) -> DataFrame:
        df = super()._scan(folders)
        if len(folders) > len({_parse_partition(folder) for folder in folders}):
            latest_first = Window.partitionBy(*self.spec.upsert_key).orderBy(
                desc(_WRITE_FIELD.name)
            )
            df = df.withColumn("age", row_number().over(latest_first)).filter("age = 1")
        return df

    def _scan(self, folders: list[str]) -> DataFrame:
        return self._latest(folders).filter(f"{_TOMBSTONE_FIELD.name} IS NOT TRUE")

    def _merged_rows(self, folders: list[str], whole: bool) -> DataFrame:
        # A tombstone must be retained as long as an earlier write may still contain its key.
        return (self._scan if whole else self._latest)(folders).selectExpr(
            *self._columns(extras=True)
        )
