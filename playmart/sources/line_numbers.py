"""Exact line numbers for files split across tasks, without a second pass over their text.

A task that reads a block in the middle of a file cannot know how many lines precede it. It numbers its lines
consecutively from an arbitrary start, and the parsed rows are stored with that provisional `line_no` and their block.
Counting the stored rows then gives one offset (`shift`) per block, which converts provisional numbers to exact ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from playmart.operators.frames import union_all
from playmart.operators.joins import lookup_join
from playmart.schema import LINE_BLOCK_FIELDS, LINE_PROVENANCE_FIELDS, names
from playmart.storage.scratch import materialize

# Keying blocks by a hash instead of the path keeps the offsets small enough to broadcast, even for 100 TB of input.
_BLOCK_ID_SQL = "nvl2(reading, unhex(md5(concat_ws(':', reading, file_path, block_start))), NULL) AS block"


def with_provisional_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a provisional `line_no` to newly read lines, unless the column already exists.

    This must run before any shuffle or row-level filter, and the result may be written only once.
    """
    if "line_no" in lines.columns:
        return lines
    return lines.withColumns(
        {"line_no": monotonically_increasing_id(), "reading": lit(uuid.uuid4().hex)}
    )


def has_provisional_line_numbers(df: DataFrame) -> bool:
    return "reading" in df.columns


def compute_block_offsets(*stored_dfs: DataFrame) -> DataFrame:
    """Compute the `shift` of each `block` from tables that together hold a row for every provisionally numbered line."""
    lines = union_all(
        df.select(*names(LINE_PROVENANCE_FIELDS + LINE_BLOCK_FIELDS))
        for df in stored_dfs
    )
    blocks = lines.groupBy("file_path", *names(LINE_BLOCK_FIELDS))
    block_stats = blocks.agg(
        expr("min(line_no) AS first_place"), expr("count(*) AS lines")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path", "reading").orderBy("block_start")
    )
    return block_stats.select(
        expr(_BLOCK_ID_SQL),
        (cumulative_lines - expr("lines + first_place - 1")).alias("shift"),
    )


def apply_block_offsets(df: DataFrame, block_offsets: DataFrame) -> DataFrame:
    """Convert `line_no` to the exact 1-based number and drop the block columns. Rows with no block keep their number."""
    joined = lookup_join(
        df.selectExpr("*", _BLOCK_ID_SQL), block_offsets, ["block"], "left"
    )
    return joined.withColumn("line_no", expr("line_no + nvl(shift, 0)")).drop(
        "block", "shift", *names(LINE_BLOCK_FIELDS)
    )


def resolve_line_numbers(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame with one row per line, and return it with the exact `line_no`."""
    stored_df = materialize(with_provisional_line_numbers(df))
    return (
        apply_block_offsets(stored_df, materialize(compute_block_offsets(stored_df)))
        if has_provisional_line_numbers(stored_df)
        else stored_df
    )
