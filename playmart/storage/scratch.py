"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from playmart.storage.files import TemporaryFolder, write_parquet

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach."
    )


def scratch_folder(spark: SparkSession) -> str:
    """A new folder below `spark.checkpoint.dir` that lasts as long as the `scratch_scope`, or else the application."""
    folder = TemporaryFolder(spark, _shared_folder(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit. Write any permanent results before exiting."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    write_parquet(rows, f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to shared storage.

    Unlike a checkpoint, the Parquet copy supports column pruning and gives the optimizer accurate size statistics.
    """
    return _write_and_reload(rows, scratch_folder(rows.sparkSession))


class IterationCheckpointer:
    """Checkpoint the state of an iterative computation, keeping only the latest iteration on disk."""

    def __init__(self, spark: SparkSession) -> None:
        self._parent = scratch_folder(spark)
        self._latest: TemporaryFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration and delete the previous checkpoint, which must not be read again."""
        folder = TemporaryFolder(rows.sparkSession, self._parent)
        materialized = _write_and_reload(rows, folder.location)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return materialized


def materialize_with_ids(rows: DataFrame, id_column: str) -> DataFrame:
    """Materialize a DataFrame with a unique 64-bit id per row, which is cheaper to shuffle than a string key."""
    return materialize(rows.withColumn(id_column, monotonically_increasing_id()))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each job in this context ends, rather than waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
