"""Helpers for running this package's functions over Arrow batches on the executors."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextvars import Context
from itertools import pairwise
from pathlib import Path
from typing import Generic, TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from playmart.llm.rows import sanitize_utf8
from playmart.storage.files import Folder
from playmart.storage.scratch import scratch_folder

# Tasks process about this much text at a time to bound memory usage. Individual texts are never split.
BLOCK_BYTES = 2 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()
_worker_cache: dict[str, object] = {}

Built = TypeVar("Built")


class WorkerCache(Generic[Built]):
    """Caches an expensive object across a Python worker's tasks. Only the most recently used object is kept."""

    def __init__(self, factory: Callable[..., Built], *args: object) -> None:
        self._build = factory
        self._arguments = args
        self._key = uuid.uuid4().hex

    def get(self) -> Built:
        if self._key not in _worker_cache:
            _worker_cache.clear()
            pa.default_memory_pool().release_unused()
            _worker_cache[self._key] = self._build(*self._arguments)
        return _worker_cache[self._key]


def _ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors once per application, unless it was already submitted as an archive."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        # Create the archive outside any scratch scope so that executors started later can still fetch it.
        folder = Folder(spark, Context().run(scratch_folder, spark))
        file_name = f"playmart-{uuid.uuid4().hex}.zip"
        folder.publish_bytes(file_name, buffer.getvalue())
        spark.sparkContext.addPyFile(folder.locate(file_name))
        _shipped_contexts.add(spark.sparkContext)


def prepare_executors(spark: SparkSession) -> None:
    """Make the library importable in tasks, and limit Arrow batches to `BLOCK_BYTES` unless a limit is already set.

    Spark keeps several off-heap copies of each batch, so the default batch size would cost 200 MB per core.
    """
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BLOCK_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    prepare_executors(df.sparkSession)
    return df.mapInArrow(func, schema)


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return slices that split an array of non-null texts into blocks of about `block_bytes`."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // block_bytes, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def per_text(
    spark: SparkSession,
    text: Column | str,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to blocks of texts as an Arrow UDF, treating null as empty. Only the text column leaves the JVM."""
    prepare_executors(spark)

    def apply_in_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(
            texts[block]
            for texts in batches
            for block in block_slices(texts, block_bytes)
        )

    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for every filter on its result.
    return arrow_udf(apply_in_blocks, return_type).asNondeterministic()(
        sanitize_utf8(text)
    )
