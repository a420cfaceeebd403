"""Group near duplicates by computing the connected components of their similarity graph."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from playmart.llm.tasks import map_batches
from playmart.operators.graph import connected_components
from playmart.operators.joins import lookup_join
from playmart.storage.scratch import materialize

LINKS_PER_TASK = 500_000


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in `range(num_nodes)` with the smallest node in its component, given edges from `src` to `dst`."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((ancestors := roots[roots]) != roots).any():
            roots = ancestors
    return roots


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    if edges:
        nodes, endpoints = np.unique(np.concatenate(edges).ravel(), return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "other": nodes[
                    local_connected_components(
                        len(nodes), endpoints[::2], endpoints[1::2]
                    )
                ],
            }
        )


def smallest_in_group(
    nodes: DataFrame, links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Add `smallest` to `nodes`: the minimum `rank` in each node's connected component, including the node itself.

    `nodes` has a unique 64-bit `node` and a `rank` of any orderable type, and is read more than once. `links` is an edge
    list with two node columns. Each task first contracts its partition of the links into stars, so that only a few join
    iterations are needed.
    """
    links = materialize(links)
    partitioned_links = links.repartition(
        math.ceil(links.count() / links_per_task) or 1
    )
    components = connected_components(
        map_batches(partitioned_links, _contract_to_stars, "node bigint, other bigint")
    )
    roots = components.select(col("component").alias("node"), "component").distinct()
    linked = materialize(
        lookup_join(
            nodes.select("node", "rank"), components.unionByName(roots), ["node"]
        )
    )
    min_ranks = linked.groupBy("component").agg(F.min("rank").alias("smallest"))
    labelled = materialize(
        lookup_join(linked, min_ranks, ["component"], measured=linked).select(
            "node", "smallest"
        )
    )
    return lookup_join(nodes, labelled, ["node"], "left").withColumn(
        "smallest", coalesce("smallest", "rank")
    )
