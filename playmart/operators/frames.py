"""Helpers for building, combining and partitioning DataFrames, and for running jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SMALLEST_SPLIT_BYTES = 4 * 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_like(df: DataFrame, column: str) -> Column:
    return lit(None).cast(df.schema[column].dataType)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers on executors."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of `df` from plan statistics, without triggering a Spark job."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are left unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if input_bytes(df) < num_cores * _SMALLEST_SPLIT_BYTES
        else df
    )


def pin_partitions(df: DataFrame) -> DataFrame:
    """Pin the partitioning of `df` for all later jobs, without persisting it or serializing rows to Python.

    Each job would otherwise choose its own file splits, range bounds and coalesced partitions.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently, so that small jobs can use the cores that large ones leave idle.

    Waits for all jobs to finish, then raises the first failure or returns the results in submission order.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
