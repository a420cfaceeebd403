"""Near-duplicate text detection with SimHash (Charikar, STOC 2002), using a grid join on segment popcounts.

Each fingerprint is split into segments whose popcounts are its coordinates on an integer grid. Flipping a bit moves
that point by one step, so the Manhattan distance between two points is a lower bound on the Hamming distance between
their fingerprints. Two points are within distance d if and only if some cell is within ceil(d/2) steps of one and
floor(d/2) steps of the other. Exploding each point to those cells turns the range join into an equi-join with no false
negatives. Candidate pairs are then filtered by exact Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from playmart.llm.groups import smallest_in_group
from playmart.llm.rows import pack_row, unpack_row, text_key
from playmart.llm.tasks import per_text
from playmart.operators.frames import repartition_if_small
from playmart.operators.joins import lookup_join, salted_join
from playmart.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Above this many distinct fingerprints, 16 segments produce too many false-positive candidates, so 32 are used.
COARSE_GRID_FINGERPRINTS = 50_000_000

_SHINGLE_BATCH_SIZE = 2**15


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(HASH_SEED)
    )
    bit_sums, num_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_sums += (
            np.unpackbits(batch.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_sums > num_shingles, bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def simhash(
    spark: SparkSession, text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the 64-bit SimHash of the full text as the bitwise majority of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words is treated as
    a single shingle. Null texts and texts with no words have fingerprint 0.
    """

    def compute_fingerprints(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in blocks:
            yield pa.array(
                [
                    _fingerprint(text, shingle_words)
                    for text in texts.cast(pa.binary()).to_pylist()
                ],
                "int64",
            )

    return per_text(spark, text, compute_fingerprints, "bigint")


def _explode_grid_cells(
    fingerprints: DataFrame, col_name: str, num_segments: int, radius: int
) -> DataFrame:
    """Explode each fingerprint to all grid cells within `radius` steps. The digits of a cell id are its coordinates."""
    width = 64 // num_segments
    popcount = f"bit_count(shiftrightunsigned({col_name}, at) & {2**width - 1})"
    base_cell = f"aggregate(sequence(0, 63, {width}), 0L, (digits, at) -> digits * {width + 1} + {popcount})"
    offsets = np.array(
        [
            0,
            *(
                sign * (width + 1) ** axis
                for axis in range(num_segments)
                for sign in (-1, 1)
            ),
        ],
        np.int64,
    )
    in_bounds = f"(cell div greatest(abs(move), 1)) % {width + 1} + sign(move) BETWEEN 0 AND {width}"

    cells = fingerprints.toDF(col_name).withColumn("cell", expr(base_cell))
    for step in range(radius):
        exploded = cells.withColumn("move", explode(lit(offsets))).filter(in_bounds)
        next_cells = exploded.selectExpr(col_name, "cell + move AS cell")
        cells = next_cells.distinct() if step else next_cells
    return cells


def grid_neighbours(
    fingerprints: DataFrame, max_distance: int, num_segments: int
) -> DataFrame:
    """Return pairs `one` < `other` within Manhattan distance `max_distance` on the grid, once per shared cell."""
    if num_segments not in (8, 16, 32) or max_distance < 0:
        raise ValueError(
            "segments must be 8, 16 or 32, and max_distance must not be negative"
        )
    left_cells = _explode_grid_cells(
        fingerprints, "one", num_segments, max_distance - max_distance // 2
    )
    right_cells = _explode_grid_cells(
        fingerprints, "other", num_segments, max_distance // 2
    )
    return (
        salted_join(left_cells, right_cells, ["cell"])
        .filter("one < other")
        .select("one", "other")
    )


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    num_segments: int | None = None,
) -> DataFrame:
    """Find all pairs `one` < `other` within Hamming distance `max_distance` in a column of distinct fingerprints.

    `num_segments` (8, 16 or 32) trades cells per fingerprint against false-positive candidates. It does not affect the
    result.
    """
    num_segments = num_segments or (
        16 if fingerprints.count() <= COARSE_GRID_FINGERPRINTS else 32
    )
    candidates = grid_neighbours(
        repartition_if_small(fingerprints), max_distance, num_segments
    )
    return candidates.filter(expr("bit_count(one ^ other)") <= max_distance).distinct()


def _assign_components(
    docs: DataFrame, rank: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's `rank`, its fingerprint as `node`, and the `smallest` rank in its connected component."""
    fingerprint = simhash(docs.sparkSession, "text", shingle_words)
    hashed_docs = materialize(
        repartition_if_small(docs).select(rank.alias("rank"), fingerprint.alias("node"))
    )
    # Deduplicate fingerprints so that each one enters the grid join only once.
    nodes = materialize(
        hashed_docs.groupBy("node").agg(
            F.min("rank").alias("rank"), count("*").alias("copies")
        )
    )
    components = smallest_in_group(
        nodes, find_hamming_pairs(nodes.select("node"), max_distance)
    )
    # Most documents are singletons and can be left out of the lookup table.
    lookup = materialize(
        components.filter("copies > 1 OR smallest IS DISTINCT FROM rank").select(
            "node", "smallest"
        )
    )
    return lookup_join(hashed_docs, lookup, ["node"], "left").withColumn(
        "smallest", coalesce("smallest", "rank")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group rows of `doc_id` and `text` into connected components of near-duplicates.

    Null and empty texts share fingerprint 0 and are matched like any other. Long texts are not truncated. Duplicate
    rows and ids each produce an output row. Other columns are ignored, and empty input produces empty output.

    Returns:
        `doc_id`, `fingerprint` and `component_id`, the smallest id in the component (null only if all its ids are).
    """
    components = _assign_components(docs, col("doc_id"), shingle_words, max_distance)
    return components.selectExpr(
        "rank AS doc_id", "node AS fingerprint", "smallest AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, for each component from `find_near_duplicates`.

    The smallest `doc_id` is kept, nulls last. Ties are broken by text hash, and repeated rows are deduplicated.
    """
    rank = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", text_key("text").alias("text")
    )
    components = _assign_components(docs, rank, shingle_words, max_distance)
    keep_flags = components.groupBy("rank").agg(
        expr("every(rank = smallest) AS stays"), count("*").alias("copies")
    )
    duplicates = materialize(
        keep_flags.filter("NOT stays OR copies > 1").drop("copies")
    )
    flagged = lookup_join(pack_row(docs, rank=rank), duplicates, ["rank"], "left")
    deduplicated = flagged.filter("stays IS NULL")
    if not duplicates.filter("stays").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter("stays").dropDuplicates(["rank"])
        )
    return unpack_row(deduplicated)
