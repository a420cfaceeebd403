"""Sharding with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, so there is no hash ring or lookup table to maintain.
Going from n to n + 1 shards moves 1 / (n + 1) of the keys, all to the new shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from playmart.llm.rows import pack_row, unpack_row
from playmart.llm.tasks import prepare_executors
from playmart.operators.ordered import OrderedGroups
from playmart.storage.scratch import materialize_with_ids

# Linear congruential generator multiplier specified by the published algorithm.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key. Vectorized over all keys, each taking about ln(num_shards) jumps."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    states = keys.astype(np.uint64)
    while len(active_indices):
        states = states * _MULTIPLIER + np.uint64(1)
        targets = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((states >> np.uint64(33)) + np.uint64(1))
        )
        in_range = targets < num_shards
        active_indices = active_indices[in_range]
        states = states[in_range]
        shard_ids[active_indices] = targets[in_range]
    return shard_ids


def _key_hash(key: Column | str) -> Column:
    """Hash the key as a string, so widening a numeric column does not change its shard assignments."""
    return xxhash64((col(key) if isinstance(key, str) else key).cast("string"))


def shard_of(spark: SparkSession, key: Column | str, num_shards: int) -> Column:
    """Return the key's shard, from 0 to `num_shards` - 1. Null is treated like any other key."""
    if not 0 < num_shards < 2**31:
        raise ValueError("shards must be a positive 32-bit number")
    prepare_executors(spark)

    def compute_shard_ids(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return arrow_udf(compute_shard_ids, "int")(_key_hash(key))


def assign_shards(df: DataFrame, key: str, num_shards: int) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, numbered consecutively from 0 in key hash order.

    Rows with the same key, including null, share a shard and get consecutive slots. Shards are numbered in slices, so
    neither a shard nor a hot key has to fit in one task. Input columns named `shard` or `slot` are overwritten, and all
    others are preserved regardless of type. Empty input gives empty output.
    """
    sharded = pack_row(
        df, shard=shard_of(df.sparkSession, key, num_shards), ticket=_key_hash(key)
    )
    ordered = OrderedGroups.of(
        materialize_with_ids(sharded, "arrival"), ["shard"], ["ticket", "arrival"]
    )
    numbered = ordered.with_running_sum("so_far", lit(1)).rows
    return unpack_row(numbered, shard=col("shard"), slot=col("so_far") - 1)


def find_rows_to_move(
    df: DataFrame, key: str, num_shards: int, new_num_shards: int
) -> DataFrame:
    """Return the rows that must move when the shard count changes, with their `shard` and `new_shard`."""
    spark = df.sparkSession
    assignments = pack_row(
        df,
        old=shard_of(spark, key, num_shards),
        new=shard_of(spark, key, new_num_shards),
    )
    return unpack_row(
        assignments.filter("old != new"), shard=col("old"), new_shard=col("new")
    )


def write_shards(df: DataFrame, key: str, num_shards: int, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by `shard`. Large shards are split across several tasks."""
    sharded = df.withColumn("shard", shard_of(df.sparkSession, key, num_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
