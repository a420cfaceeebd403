"""Joins between a large, possibly skewed table and a lookup table of unknown size.

Adaptive query execution (AQE) splits a skewed join only if both inputs come directly from a shuffle. That does not
hold when the lookup side was just grouped by the join key, which is the usual case here, so these joins salt hot keys
explicitly. A lookup side that is itself skewed was not grouped by the join key, so its skew is left to AQE.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from playmart.operators.frames import input_bytes, create_small_dataframe
from playmart.operators.sampling import bounded_sample
from playmart.storage.scratch import cached, materialize

JoinType = Literal["inner", "left", "semi", "anti"]
ShuffleStrategy = Literal["merge", "shuffle_hash"]

BROADCAST_SETTING = "spark.playmart.broadcastBytes"
# If unset, the broadcast limit defaults to this fraction of the smaller of the driver and executor heaps, with a cap.
BROADCAST_HEAP_SHARE = 1 / 32
MAX_BROADCAST_BYTES = 256 * 2**20

_ROW_OVERHEAD_BYTES = 32
_HOT_KEY_MIN_SAMPLES = 3
# Files above this multiple of the broadcast limit are assumed not to fit, even after column pruning.
_OVERSIZE_FACTOR = 64
# A partial broadcast costs an extra scan, so use it only if more than this fraction of rows avoids the shuffle.
_MIN_BROADCAST_COVERAGE = 0.2


def _min_heap_bytes(spark: SparkSession) -> int:
    context = spark._jsc.sc()
    driver_heap = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return (
        driver_heap
        if context.isLocal()
        else min(driver_heap, context.executorMemory() * 2**20)
    )


def _broadcast_limit(spark: SparkSession) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    configured_limit = spark.conf.get(BROADCAST_SETTING, None)
    return int(
        configured_limit
        or min(BROADCAST_HEAP_SHARE * _min_heap_bytes(spark), MAX_BROADCAST_BYTES)
    )


def _bytes_sql(value: str, kind: DataType) -> str:
    if isinstance(kind, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _bytes_sql(f"{value}.`{field.name}`", field.dataType)
                    for field in kind
                ),
            ]
        )
    if isinstance(kind, ArrayType):
        item_bytes = _bytes_sql("item", kind.elementType)
        return f"coalesce(aggregate({value}, 24L, (total, item) -> total + {item_bytes}), 8)"
    return "8"


def _total_bytes(rows: DataFrame) -> Column:
    row_bytes = " + ".join(
        _bytes_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    return expr(f"sum({_ROW_OVERHEAD_BYTES}L + {row_bytes})")


def size_in_bytes(rows: DataFrame) -> int:
    """Estimate the size of `rows` in a join hash table. Scans the data, as compressed Parquet sizes are misleading."""
    return rows.select(_total_bytes(rows)).first()[0] or 0


def _is_full_table_scan(rows: DataFrame) -> bool:
    """Return whether the plan is a file scan with only projections and IS NOT NULL filters."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while (node_name := plan.nodeName()) in ("Project", "Filter"):
        if node_name == "Filter" and re.sub(
            r"\w+ IS NOT NULL|AND|[() ]", "", plan.condition().sql()
        ):
            return False
        plan = plan.child()
    return node_name == "LogicalRelation"


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` fits the broadcast limit. Full tables far above the limit are rejected without a scan."""
    limit = _broadcast_limit(rows.sparkSession)
    if limit <= 0 or (
        input_bytes(rows) > _OVERSIZE_FACTOR * limit and _is_full_table_scan(rows)
    ):
        return False
    return size_in_bytes(rows) <= limit


def broadcast_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join `rows` to a broadcast `table`. The caller must ensure that it is small enough to broadcast."""
    return rows.join(broadcast(table), list(on), how)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    sampled: DataFrame | None = None,
    measured: DataFrame | None = None,
    strategy: ShuffleStrategy = "merge",
) -> DataFrame:
    """Join `rows` to `table`, broadcasting `table` if it is small enough and using `salted_join` otherwise.

    If `table` is expensive to compute, pass `measured` as a proxy for the size check. It must be at least as large.
    """
    if fits_broadcast(table if measured is None else measured):
        return broadcast_join(rows, table, on, how)
    return salted_join(rows, table, on, how, sampled, strategy)


def _salt_hot_keys(
    rows: DataFrame, on: Sequence[str], sampled: DataFrame
) -> tuple[DataFrame, list[str], Callable[[DataFrame], DataFrame]]:
    """Return `rows` with any hot keys salted, the join keys, and a function replicating hot keys in a lookup table."""
    key_hash = xxhash64(*on)
    sample = bounded_sample(
        sampled.select(key_hash.alias("_key")), xxhash64(monotonically_increasing_id())
    )
    hot_keys = (
        sample.groupBy("_key")
        .count()
        .filter(f"count >= {_HOT_KEY_MIN_SAMPLES}")
        .collect()
    )
    if not hot_keys:
        return rows, list(on), lambda table: table
    salt_counts = broadcast(
        create_small_dataframe(rows.sparkSession, hot_keys, "_key bigint, _splits int")
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = df.withColumn("_key", key_hash).join(
            salt_counts, "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", expr(salt_sql)).drop(
            "_key", "_splits"
        )

    def replicate_hot_keys(table: DataFrame) -> DataFrame:
        # Align the join key types so that both sides hash identically, even if their integer widths differ.
        mismatched_keys = (
            name for name in on if dict(table.dtypes)[name] != dict(rows.dtypes)[name]
        )
        table = table.withColumns(
            {name: col(name).cast(dict(rows.dtypes)[name]) for name in mismatched_keys}
        )
        return add_salt(table, "explode(sequence(0, coalesce(_splits, 1) - 1))")

    return (
        add_salt(rows, "spark_partition_id() % coalesce(_splits, 1)"),
        [*on, "_salt"],
        replicate_hot_keys,
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    sampled: DataFrame | None = None,
    strategy: ShuffleStrategy = "merge",
) -> DataFrame:
    """Shuffle join `rows` to `table`, salting each hot key of `rows` in proportion to its frequency.

    Only hot keys are replicated in `table`. The salt is derived from the input partition ID, so it is deterministic
    across task retries. Hot keys are detected by sampling `rows`. Pass `sampled` to sample a DataFrame that has the
    same keys and is cheaper to read instead.
    """
    salted_rows, join_keys, replicate_hot_keys = _salt_hot_keys(
        rows, on, rows if sampled is None else sampled
    )
    return salted_rows.join(
        replicate_hot_keys(table).hint(strategy), join_keys, how
    ).drop("_salt")


def _select_broadcast_hashes(
    rows: DataFrame, table: DataFrame, key_hash: Column
) -> DataFrame | None:
    """Select the key hashes that cover the most `rows` per byte of `table`, up to the broadcast limit.

    Returns None if a partial broadcast is not worthwhile.
    """
    budget = _broadcast_limit(rows.sparkSession)
    if budget <= 0 or input_bytes(rows) <= input_bytes(table):
        return None
    key_sizes = table.groupBy(key_hash).agg(_total_bytes(table).alias("bytes"))
    key_stats = rows.groupBy(key_hash).count().join(key_sizes, "_hash", "left")
    key_stats = key_stats.withColumn(
        "bytes", expr(f"nvl(bytes, 0) + {_ROW_OVERHEAD_BYTES} + 8")
    )
    key_stats = materialize(
        key_stats.withColumn("grade", expr("floor(4 * log2(count / bytes))"))
    )
    # `grade` is a log-scale bucket, so this collects a few hundred rows at most.
    buckets = sorted(
        key_stats.groupBy("grade").sum("bytes", "count").collect(), reverse=True
    )
    min_grade, covered_rows = None, 0
    for grade, size, count in buckets:
        if size > budget:
            break
        min_grade = grade
        covered_rows = covered_rows + count
        budget = budget - size
    if covered_rows <= _MIN_BROADCAST_COVERAGE * sum(count for _, _, count in buckets):
        return None
    return key_stats.filter(col("grade") >= min_grade).select("_hash")


def partial_broadcast_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join wide `rows` that are skewed towards a few keys to `table`. Join key types must match on both sides.

    If `table` is too large to broadcast, the most frequent keys are still broadcast and only the rest are shuffled.
    """
    if fits_broadcast(table):
        return broadcast_join(rows, table, on)
    key_hash = xxhash64(*on).alias("_hash")
    broadcast_hashes = _select_broadcast_hashes(rows, table, key_hash)
    if broadcast_hashes is None:
        return salted_join(rows, table, on)

    def filter_by_hash(df: DataFrame, how: JoinType) -> DataFrame:
        return broadcast_join(
            df.select("*", key_hash), broadcast_hashes, ["_hash"], how
        ).drop("_hash")

    shuffle_joined = salted_join(
        filter_by_hash(rows, "anti"), filter_by_hash(table, "anti"), on
    )
    return broadcast_join(rows, filter_by_hash(table, "semi"), on).unionByName(
        shuffle_joined
    )


@contextmanager
def repeated_lookup(
    rows: DataFrame, on: Sequence[str], measured: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins `rows` to lookup tables sized like `measured`, for use in iterative algorithms.

    The size is checked once. If it is too large to broadcast, hot keys are detected once and `rows` stays partitioned
    and cached until the context exits.
    """
    if fits_broadcast(measured):
        yield lambda table: broadcast_join(rows, table, on)
        return
    salted_rows, join_keys, replicate_hot_keys = _salt_hot_keys(rows, on, rows)
    with cached(salted_rows.repartition(*join_keys)) as partitioned:
        yield lambda table: partitioned.join(
            replicate_hot_keys(table).hint("shuffle_hash"), join_keys
        ).drop("_salt")


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join a large `table` to `keys` if they can be broadcast, so that a later join avoids a full shuffle."""
    if input_bytes(table) > _broadcast_limit(table.sparkSession) and fits_broadcast(
        keys.distinct()
    ):
        return materialize(broadcast_join(table, keys.distinct(), keys.columns, "semi"))
    return table


def anti_join_after_aggregation(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Emulate an anti join with a left join, for `rows` that were aggregated by the join key.

    Spark may push a native anti join below the aggregation, which would send all rows of a hot key to one task.
    """
    existing_keys = table.select(*on).distinct().withColumn("_found", lit(True))
    return (
        rows.join(existing_keys, list(on), "left")
        .filter("_found IS NULL")
        .drop("_found")
    )


def find_new_rows(
    incoming: DataFrame, stored: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of `incoming` with no match in `stored`, using null-safe equality on `columns`.

    `incoming` should be deduplicated on those columns, and is read more than once. `stored` is first filtered to
    the rows whose hash occurs in `incoming`, so a batch does not shuffle the full history. The final comparison
    uses the actual values, so hash collisions do not affect the result.
    """
    content = expr(f"struct({', '.join(columns)}) AS _content")
    fingerprint = expr(f"xxhash64({', '.join(columns)}) AS _fingerprint")
    incoming_hashes = incoming.select(fingerprint)
    if fits_broadcast(incoming_hashes):
        candidates = stored.select(content, fingerprint).join(
            broadcast(incoming_hashes), "_fingerprint", "semi"
        )
    else:
        # Most rows in a large batch are new, so shuffle only the hashes to find the few potential duplicates.
        common_hashes = materialize(
            incoming_hashes.join(stored.select(fingerprint).distinct(), "_fingerprint")
        )
        candidates = lookup_join(
            stored.select(content, fingerprint), common_hashes, ["_fingerprint"], "semi"
        )
    return anti_join_after_aggregation(
        incoming.select("*", content), candidates, ["_content"]
    ).drop("_content")
