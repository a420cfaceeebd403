"""Fuzzy matching by edit distance, using blocking to avoid an all-pairs comparison within each group.

Queries are compared only with texts in the same *block*, which holds at most `BLOCK_LIMIT` texts. Most groups already
fit in one block. Larger groups are split by text length, and then by the pigeonhole principle of Li, Deng, Wang and
Feng (Pass-Join, VLDB 2011): if a text is split into k + 1 segments, k edits leave at least one unchanged. Removing the
shared segment from both strings keeps them within k edits of each other, so a block that is still too large can be
split again on the remainder. Blocking never drops a match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein, lit, xxhash64

from playmart.operators.frames import union_all
from playmart.operators.joins import lookup_join
from playmart.storage.scratch import materialize

BLOCK_LIMIT = 128


def _split_by_length(
    queries: DataFrame, texts: DataFrame, edits: int
) -> tuple[DataFrame, DataFrame]:
    def assign_blocks(df: DataFrame, column: str, tolerance: int) -> DataFrame:
        sizes = f"explode(sequence(greatest(length({column}) - {tolerance}, 0), length({column}) + {tolerance})) AS size"
        return df.selectExpr("*", f"{column} AS rest", sizes).withColumn(
            "block", xxhash64("block", "size")
        )

    return assign_blocks(queries, "query", edits), assign_blocks(texts, "text", 0)


def _split_by_piece(
    queries: DataFrame, texts: DataFrame, edits: int
) -> tuple[DataFrame, DataFrame]:
    num_segments = edits + 1

    def assign_blocks(df: DataFrame, shifts_sql: str) -> DataFrame:
        segments = (
            df.selectExpr("*", f"explode(sequence(0, {edits})) AS piece")
            .selectExpr("*", f"explode({shifts_sql}) AS shift")
            .withColumn("start", expr(f"int(piece * size div {num_segments}) + shift"))
            .withColumn(
                "width",
                expr(
                    f"int((piece + 1) * size div {num_segments} - piece * size div {num_segments})"
                ),
            )
            .filter("start >= 0 AND start + width <= length(rest)")
        )
        # An empty segment means a very short remainder was edited entirely, so it can no longer distinguish texts.
        updated_columns = {
            "block": expr("xxhash64(block, piece, substring(rest, start + 1, width))"),
            "rest": expr(
                "if(width = 0, '', left(rest, start) || substring(rest, start + width + 1))"
            ),
            "size": expr("if(width = 0, 0, size - width)"),
        }
        return segments.withColumns(updated_columns).select(*df.columns)

    # At least one unchanged segment has no more edits before it than segments before it, and likewise after it.
    shifts_sql = f"filter(sequence(-piece, piece), shift -> abs(length(rest) - size - shift) <= {edits} - piece)"
    # Texts with the same block and remainder are equidistant from the block's queries, so keep only the one that
    # sorts first.
    equivalent_texts = assign_blocks(texts, "array(0)").groupBy(
        "group", "block", "rest", "size"
    )
    return assign_blocks(queries, shifts_sql).distinct(), equivalent_texts.agg(
        expr("min(text) AS text")
    )


def nearest_texts(
    queries: DataFrame, texts: DataFrame, edits: int, block_limit: int = BLOCK_LIMIT
) -> DataFrame:
    """Match each query to the closest text in its group within `edits` edits, breaking ties lexicographically.

    Args:
        queries: Distinct rows of `group` and `query`.
        texts: Distinct rows of `group` and `text`.

    Returns:
        `group`, `query`, `text` and their Levenshtein `distance`. Unmatched queries are omitted.
    """
    block_keys = ["group", "block"]
    queries, texts = (
        df.withColumn("block", lit(0).cast("bigint")) for df in (queries, texts)
    )
    candidates, split_fn = [], _split_by_length
    while True:
        oversized_blocks = (
            texts.groupBy(*block_keys)
            .count()
            .filter(f"count > {block_limit}")
            .select(*block_keys)
        )
        if oversized_blocks.isEmpty():
            candidates.append(
                lookup_join(
                    queries.select(*block_keys, "query"),
                    texts.select(*block_keys, "text"),
                    block_keys,
                )
            )
            break
        oversized_blocks = materialize(oversized_blocks)
        small_block_texts = lookup_join(
            texts.select(*block_keys, "text"), oversized_blocks, block_keys, "anti"
        )
        candidates.append(
            lookup_join(
                queries.select(*block_keys, "query"), small_block_texts, block_keys
            )
        )
        dfs_to_split = (
            lookup_join(df, oversized_blocks, block_keys, "semi")
            for df in (queries, texts)
        )
        queries, texts = map(materialize, split_fn(*dfs_to_split, edits))
        split_fn = _split_by_piece

    scored = union_all(candidates).withColumn(
        "distance", levenshtein("query", "text", edits)
    )
    closest = (
        scored.filter("distance >= 0")
        .groupBy("group", "query")
        .agg(expr("min(struct(distance, text)) best"))
    )
    return closest.select("group", "query", "best.text", "best.distance")
