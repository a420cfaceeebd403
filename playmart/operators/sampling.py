"""Bounded samples for detecting key skew. They only guide partitioning and are never used to approximate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from playmart.operators.frames import shuffle_partitions

ROWS_PER_PARTITION = 16
MAX_SAMPLE_SIZE = 65_535


def sample_size(spark: SparkSession) -> int:
    """Return a sample size large enough to detect any key that fills a significant part of a shuffle partition."""
    return min(ROWS_PER_PARTITION * shuffle_partitions(spark) - 1, MAX_SAMPLE_SIZE)


def bounded_sample(df: DataFrame, row_hash: Column) -> DataFrame:
    """Sample at most `sample_size` rows. The sample is uniform if `row_hash` is a uniformly distributed integer.

    Rows are assigned to `sample_size` buckets, and the row with the lowest hash in each bucket is kept. This takes
    a single pass with partial aggregation and needs no row count.
    """
    buckets = df.withColumn("_ticket", row_hash).groupBy(
        expr(f"pmod(_ticket, {sample_size(df.sparkSession)})")
    )
    sample = buckets.agg(
        *(expr(f"min_by(`{name}`, _ticket) AS `{name}`") for name in df.columns)
    )
    return sample.select(*df.columns)
