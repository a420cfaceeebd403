"""Prepare DataFrames for writing: partitioning, sorting, surrogate keys and schema enforcement."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
)

from playmart.schema import Field, TableSpec

_KEY_BLOCK_BITS = 53


class KeyRange(NamedTuple):
    """A range of surrogate keys from `low` (inclusive) to `high` (exclusive)."""

    low: int = 0
    high: int = 2**63 - 1


def find_unused_key_range(
    existing_df: DataFrame, column: str, bounds: KeyRange
) -> KeyRange:
    """Return the largest unused key range within `bounds`, usually the one above the maximum existing key."""
    key = col(column)
    # Non-negative keys fall into 1,024 blocks, which limits the number of rows collected to the driver.
    blocks = (
        existing_df.filter((key >= bounds.low) & (key < bounds.high))
        .groupBy(shiftright(key, _KEY_BLOCK_BITS))
        .agg(F.min(key).alias("first"), F.max(key).alias("last"))
        .collect()
    )
    gap_starts = [bounds.low, *sorted(block.last + 1 for block in blocks)]
    gap_ends = [*sorted(block.first for block in blocks), bounds.high]
    return max(map(KeyRange, gap_starts, gap_ends), key=lambda gap: gap.high - gap.low)


def with_surrogate_keys(df: DataFrame, column: str, key_range: KeyRange) -> DataFrame:
    """Assign unique surrogate keys from the unused `key_range` without coordination between tasks. Keys may have gaps.

    This must be the last step before a write. Each task then generates keys only for the file that it commits, so keys
    stay unique when tasks are retried.
    """
    key_sql = f"if({column} < {key_range.high - key_range.low}L, {column} + {key_range.low}L, raise_error('No unused {column} is left'))"
    return df.withColumn(column, monotonically_increasing_id()).withColumn(
        column, expr(key_sql)
    )


def apply_layout(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the partition columns, then repartition and sort according to the table spec."""
    df = df.withColumns({name: expr(sql) for name, sql in spec.partition_by.items()})
    sort_columns = [
        *spec.partition_by,
        *(asc_nulls_last(name) for name in spec.sort_key),
    ]
    if spec.distribution == "range":
        # Use the other columns as tiebreakers so Spark can split a skewed sort key across range partitions.
        return df.orderBy(
            *sort_columns, *(name for name in df.columns if name not in spec.sort_key)
        )
    if spec.distribution == "hash":
        df = df.repartition(spec.sort_key[0])
    return df.sortWithinPartitions(*sort_columns) if sort_columns else df


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the table's columns by name and cast to the declared types. Nulls in required columns fail the write."""

    def build_cast_sql(field: Field, value_sql: str) -> str:
        if field.required:
            value_sql = f"coalesce({value_sql}, raise_error('{spec.name}.{field.name} must not be null'))"
        return f"cast({value_sql} AS {field.type}) AS `{field.name}`"

    input_columns = set(df.columns)
    return df.selectExpr(
        *(build_cast_sql(field, f"`{field.name}`") for field in spec.fields),
        *(
            build_cast_sql(
                field, f"`{field.name}`" if field.name in input_columns else "NULL"
            )
            for field in spec.provenance
        ),
        *spec.partition_by,
    )
