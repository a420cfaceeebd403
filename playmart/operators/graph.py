"""Connected components and PageRank as iterative joins. Each checkpoint replaces the previous one on shared storage."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from playmart.operators.frames import union_all
from playmart.operators.joins import lookup_join
from playmart.storage.scratch import (
    IterationCheckpointer,
    cached,
    materialize,
    materialize_with_ids,
)

EDGES_PER_SHARD = 100_000
STEPS_PER_PASS = 6


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        expr("least(node, min(other)) AS smallest")
    )
    return lookup_join(edges, min_neighbours, ["node"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_status = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) > 1 AND any(other < node) AS unsettled"))
    )
    return node_status.filter("unsettled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, identified by its smallest node. That node is omitted from the output.

    `edges` has two columns of node IDs. The algorithm alternates large-star and small-star steps (Kiveris et al.,
    SoCC 2014), which halves the length of a chain in each iteration and never increases the edge count.
    """
    ordered = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    )
    checkpointer = IterationCheckpointer(edges.sparkSession)
    current_edges = checkpointer.advance(ordered.distinct())
    while not _is_star_forest(current_edges):
        large_star = _with_min_neighbour(_symmetrize_edges(current_edges)).filter(
            "other > node"
        )
        current_edges = checkpointer.advance(
            large_star.selectExpr("other AS node", "smallest AS other")
        )
        small_star = _with_min_neighbour(current_edges).withColumn(
            "node", expr("if(other = smallest, node, other)")
        )
        current_edges = checkpointer.advance(
            small_star.selectExpr("node", "smallest AS other").distinct()
        )
    return current_edges.withColumnRenamed("other", "component")


def _propagate_scores(
    scores: DataFrame, edges: DataFrame, join_keys: list[str]
) -> DataFrame:
    sharded_scores = scores.selectExpr(
        "code", "score", "explode(sequence(0L, shards - 1)) AS shard"
    )
    contributions = edges.join(sharded_scores.hint("shuffle_hash"), join_keys).groupBy(
        expr("target AS code")
    )
    return contributions.agg(
        expr("1 + sum(score * share) AS score"),
        expr("max(own_shards) AS shards"),
        expr("max(nvl2(own_shards, score, NULL)) AS before"),
    )


def _iterate_until_converged(
    nodes: DataFrame,
    edges: DataFrame,
    join_keys: list[str],
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Iteratively solve score = 1 + incoming contributions, then normalize the scores to sum to 1.

    The result is PageRank with the scores of dangling nodes redistributed uniformly.
    """
    node_count, mean_weight = nodes.selectExpr(
        "count(*)", "nvl(avg(weight_in), 1)"
    ).first()
    scores = nodes.withColumn(
        "score", 1 + col("weight_in") * (damping / (1 - damping) / mean_weight)
    )
    if not node_count:
        return scores
    # If a step changes no score by more than a + b * score, the relative error from the fixed point is at most
    # a + b * path_length_bound, where path_length_bound bounds the mean length of the paths contributing to a node.
    # The final normalization can double the error.
    path_length_bound = math.log(node_count / (1 - damping) ** 2, 1 / damping) + 2
    max_delta_sql = f"{tolerance / 4} * (1 + score / {path_length_bound})"

    checkpointer = IterationCheckpointer(nodes.sparkSession)
    while True:
        for _ in range(STEPS_PER_PASS):
            scores = _propagate_scores(scores, edges, join_keys)
        scores = checkpointer.advance(scores)
        total_score, total_delta, converged = scores.selectExpr(
            "sum(score)",
            "sum(score - before)",
            f"every(abs(score - before) <= {max_delta_sql})",
        ).first()
        if converged:
            return scores.withColumn("score", col("score") / total_score)
        # The total score converges slowest, so rescaling it to its steady state saves most of the iterations.
        scores = scores.withColumn(
            "score", col("score") * (node_count / (node_count - total_delta))
        )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute weighted PageRank, with every score within the relative `tolerance` of the fixed point.

    Edges are partitioned once, so iterations shuffle only scores. Edges of high-degree nodes are split across shards.

    Args:
        edges: Rows of `source`, `target` and a positive `weight`, one per pair of nodes.

    Returns:
        `node`, `score`, and the summed weights `weight_in` and `weight_out`.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (node, leaves)", "weight"
    )
    degrees = endpoints.groupBy("node").agg(
        expr("sum(if(leaves, 0, weight)) AS weight_in"),
        expr("sum(if(leaves, weight, 0)) AS weight_out"),
        expr(f"1 + count_if(leaves) div {edges_per_shard} AS shards"),
    )
    nodes = materialize_with_ids(degrees, "code")

    encoded = lookup_join(
        edges,
        nodes.selectExpr("node AS source", "code", "weight_out", "shards"),
        ["source"],
    )
    encoded = lookup_join(
        encoded,
        nodes.selectExpr("node AS target", "code AS target_code"),
        ["target"],
        sampled=edges,
    )
    transitions = encoded.selectExpr(
        "code",
        "pmod(xxhash64(target_code), shards) AS shard",
        "target_code AS target",
        f"{damping}D * weight / weight_out AS share",
    )
    # Zero-weight self-loops preserve every node across iterations, along with its previous score and shard count.
    self_loops = nodes.selectExpr(
        "code", "0L AS shard", "code AS target", "0D AS share", "shards AS own_shards"
    )
    # If no node is sharded, the aggregated scores are co-partitioned with the edges, saving a shuffle per iteration.
    join_keys = ["code"] if nodes.filter("shards > 1").isEmpty() else ["code", "shard"]
    with cached(
        union_all([transitions, self_loops]).repartition(*join_keys)
    ) as partitioned_edges:
        scores = _iterate_until_converged(
            nodes, partitioned_edges, join_keys, damping, tolerance
        )
    return nodes.join(scores.select("code", "score"), "code").select(
        "node", "score", "weight_in", "weight_out"
    )
