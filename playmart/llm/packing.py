"""Pack document pieces into training sequences with best-fit vector bin packing (Panigrahy et al., 2011).

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of its squared piece lengths
under intra-document attention. Pieces are assigned longest first to the best sequence with enough remaining capacity in
all three. Minimizing the residual norm works best when one constraint is binding, and maximizing the dot product of
demand and remaining capacity when several are, so both heuristics are tried. Pieces are hash-partitioned into groups
of roughly equal size that are packed independently, which costs about one extra sequence per few thousand.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from playmart.llm.rows import pack_row, unpack_row
from playmart.llm.tasks import prepare_executors
from playmart.operators.frames import shuffle_partitions
from playmart.storage.scratch import materialize_with_ids

GROUP_PIECES = 16_384


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits of one sequence. `attention` is a fraction of the cost of a single full-length piece."""

    tokens: int = 4096
    documents: int = 512
    attention: float = 1.0

    def __post_init__(self) -> None:
        if min(self.vector) < 1:
            raise ValueError("Every capacity must be positive")

    @property
    def vector(self) -> tuple[int, int, int]:
        return self.tokens, self.documents, int(self.attention * self.tokens**2)


def _residual_norm(
    weights: np.ndarray, need: np.ndarray, left: np.ndarray
) -> np.ndarray:
    return weights @ np.square(left, dtype=float)


def _dot_product(weights: np.ndarray, need: np.ndarray, left: np.ndarray) -> np.ndarray:
    return -(weights * need) @ left


def _best_fit(
    demands: np.ndarray, limits: np.ndarray, cost_fn: Callable[..., np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence and offset. The number of open sequences starts at its lower bound."""
    load = demands.sum(axis=0) / limits
    # Give the most constrained dimension the highest weight.
    weights = load / np.square(limits, dtype=float)
    remaining = np.repeat(limits[:, None], len(demands), axis=1)
    num_open = _sequence_lower_bound(demands, limits)
    sequences, offsets = np.zeros((2, len(demands)), np.int64)
    for i, demand in enumerate(demands):
        candidates = (remaining[0, :num_open] >= demand[0]).nonzero()[0]
        residual = remaining.take(candidates, axis=1) - demand[:, None]
        fits = (residual[1] >= 0) & (residual[2] >= 0)
        best = (
            candidates[
                np.where(fits, cost_fn(weights, demand, residual), np.inf).argmin()
            ]
            if fits.any()
            else num_open
        )
        sequences[i], offsets[i], num_open = (
            best,
            limits[0] - remaining[0, best],
            max(num_open, best + 1),
        )
        remaining[:, best] -= demand
    return sequences, offsets


def _sequence_lower_bound(demands: np.ndarray, limits: np.ndarray) -> int:
    return int((-(-demands.sum(axis=0) // limits)).max())


def _pack_group(group: pa.Table, capacity: SequenceCapacity) -> pa.Table:
    group = group.sort_by([("length", "descending"), ("arrival", "ascending")])
    limits = np.array(capacity.vector)
    lengths = group["length"].to_numpy()
    demands = np.minimum(
        np.column_stack([lengths, np.ones_like(lengths), lengths**2]), limits
    )
    sequences, offsets = _best_fit(demands, limits, _residual_norm)
    if sequences.max() > _sequence_lower_bound(demands, limits):
        dot_product_packing = _best_fit(demands, limits, _dot_product)
        sequences, offsets = min(
            (sequences, offsets),
            dot_product_packing,
            key=lambda packing: packing[0].max(),
        )
    sequence_ids = group["group"].to_numpy() << 32 | sequences
    return pa.table(
        {"arrival": group["arrival"], "sequence_id": sequence_ids, "offset": offsets}
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Assign each piece of `length` tokens a `sequence_id` and an `offset`, leaving no gaps within a sequence.

    The job fails unless every length is between 1 and the token capacity. A piece that exceeds the attention capacity
    by itself gets its own sequence. Duplicate rows are packed individually, and ties go to the earlier sequence. Input
    columns named like the output columns are overwritten, and all others are preserved. Empty input gives empty output.
    """
    indexed = materialize_with_ids(
        pack_row(pieces, length=col("length").cast("long")), "arrival"
    )
    num_pieces, num_valid = indexed.selectExpr(
        "count(*)", f"count_if(length BETWEEN 1 AND {capacity.tokens})"
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces have no length between 1 and {capacity.tokens}"
        )

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity)

    prepare_executors(pieces.sparkSession)
    num_groups = math.ceil(num_pieces / group_pieces) or 1
    lengths = indexed.select(
        pmod(xxhash64("arrival"), lit(num_groups)).alias("group"), "arrival", "length"
    )
    # The data is small but CPU-intensive, so set the partition count explicitly instead of deriving it from size.
    grouped = lengths.repartition(
        min(2 * num_groups, shuffle_partitions(pieces.sparkSession)), "group"
    ).groupBy("group")
    assignments = grouped.applyInArrow(
        pack, "arrival bigint, sequence_id bigint, offset bigint"
    )
    assigned = indexed.join(assignments.hint("shuffle_hash"), "arrival")
    return unpack_row(assigned, sequence_id=col("sequence_id"), offset=col("offset"))


def build_training_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_documents` output by `sequence_id` into ordered `ids`, `doc_ids` and `lengths`."""
    pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    concat_ids_expr = "aggregate(pieces.ids, binary(''), (so_far, more) -> concat(so_far, more)) AS ids"
    sequences = packed_pieces.groupBy("sequence_id").agg(pieces)
    return sequences.selectExpr(
        "sequence_id",
        concat_ids_expr,
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )
