"""Near-duplicate detection for embeddings, using spherical k-means cells and blocked cosine similarity within each cell.

Each distinct vector is assigned to its few nearest cells, and a pair is counted only in its lowest-numbered shared
cell. A cell of any size is split into blocks, and each task multiplies a pair of blocks (a tile). Tasks return link
counts and a spanning forest, never the pairs themselves. By the triangle inequality, vectors within half the threshold
angle of their centroid (the cell's core) all link to each other, so a large core is counted without comparing its
members pairwise.

Similarities are computed in two stages. Candidate generation compares vectors in all their cells, quantized to one byte
per component, with the threshold lowered by the worst-case quantization error. Verification then shuffles each
full-precision vector only to the cells in which it had a candidate match.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    reverse,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from playmart.llm.byte_codes import QuantizedVectors, quantize
from playmart.llm.groups import smallest_in_group, local_connected_components
from playmart.llm.spherical_kmeans import fit_centroids, nearest_cells, unit_vectors
from playmart.llm.tasks import map_batches
from playmart.operators.frames import create_small_dataframe, union_all
from playmart.operators.joins import lookup_join
from playmart.storage.scratch import materialize, materialize_with_ids

MIN_COSINE = 0.9

_LINK_STATS_SCHEMA = "node bigint, n_links bigint, root bigint"
_MATMUL_BATCH_ROWS = 512
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class CellIndexConfig:
    """Settings for partitioning vectors into cells. They determine recall; the links found are always exact.

    Attributes:
        probes: Number of nearest cells each vector is assigned to.
        max_cells: Maximum number of cells, which otherwise grows with the square root of the vector count.
        sample_per_cell: Number of vectors sampled per cell to fit the centroids.
        max_sample_values: Maximum number of vector components in the sample. Bounds the data collected to the driver.
        block_rows: Minimum target block size in rows. Does not affect the result.
        max_block_bytes: Memory limit up to which a block may grow beyond `block_rows`. Does not affect the result.
    """

    probes: int = 6
    max_cells: int = 32_768
    sample_per_cell: int = 32
    max_sample_values: int = 2**23
    block_rows: int = 2048
    max_block_bytes: int = 32 * 2**20

    def rows_per_block(self, num_vectors: int, vector_bytes: int) -> int:
        """Target twice the average cell size. Each extra block shuffles a cell again, so only large cells are split."""
        max_rows = self.max_block_bytes // (vector_bytes + _ROW_OVERHEAD_BYTES)
        return max(
            self.block_rows,
            min(2 * self.probes * num_vectors // self.cells_for(num_vectors), max_rows),
        )

    def cells_for(self, num_vectors: int) -> int:
        return min(math.ceil(2 * math.sqrt(num_vectors)), self.max_cells)


def _train_centroids(
    points: DataFrame,
    dimensions: int,
    num_rows: int,
    min_cosine: float,
    index: CellIndexConfig,
) -> np.ndarray:
    num_cells = index.cells_for(num_rows)
    sample_size = max(
        1, min(num_cells * index.sample_per_cell, index.max_sample_values // dimensions)
    )
    oversampled = points.filter(
        pmod("key.one", lit(2**40))
        < 2**40 * min(1.0, (2 * sample_size + 64) / num_rows)
    )
    sample = (
        oversampled.orderBy("key.other")
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
    )
    return fit_centroids(unit_vectors(sample, dimensions), num_cells, min_cosine)


def _assign_cells(
    points: DataFrame, centroids: np.ndarray, min_cosine: float, probes: int
) -> DataFrame:
    """Return each point with its quantized `code`, its nearest `cells` and its `core`.

    `core` is the nearest cell if its centroid is within half the threshold angle, and null otherwise.
    """
    core_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-6

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = unit_vectors(batch["embedding"], centroids.shape[1])
            cells = nearest_cells(vectors, centroids, probes)
            outside_core = (
                np.einsum("ij,ij->i", vectors, centroids[cells[:, 0]]) < core_cosine
            )
            cell_lists = pa.FixedSizeListArray.from_arrays(
                cells.ravel(), cells.shape[1]
            ).cast(pa.list_(pa.int32()))
            quantized = batch.append_column("code", quantize(vectors))
            yield quantized.append_column("cells", cell_lists).append_column(
                "core", pa.array(cells[:, 0], mask=outside_core)
            )

    points = points.select("node", "copies", "embedding")
    schema = StructType(
        [*points.schema, *StructType.fromDDL("code binary, cells array<int>, core int")]
    )
    return materialize(map_batches(points, assign_batches, schema))


def _group_into_tiles(
    points: DataFrame, cells_col: str, block_rows: int, *passthrough_cols: str
) -> GroupedData:
    """Group points by block pair within each cell in `cells_col`, skipping pairs of blocks from the same core."""
    assignments = points.withColumn("cell", explode(cells_col))
    block_counts = assignments.groupBy("cell", "core").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    cell_window = Window.partitionBy("cell")
    first = F.sum("blocks").over(cell_window.orderBy("core")) - col("blocks")
    skipped = expr("if(core < 0, 0, blocks)")
    partners = F.sum("blocks").over(cell_window) - skipped
    plan = block_counts.withColumns(
        {"first": first, "skipped": skipped, "partners": partners}
    ).filter("partners > 0")
    replicated = lookup_join(
        assignments, materialize(plan), ["cell", "core"]
    ).selectExpr(
        "*",
        "first + pmod(xxhash64(node), blocks) AS block",
        "explode(sequence(0, partners - 1)) AS partner",
    )
    replicated = replicated.withColumn(
        "partner", expr("if(partner < first, partner, partner + skipped)")
    )
    tile_keys = ["least(block, partner) AS low", "greatest(block, partner) AS high"]
    return replicated.selectExpr(
        "cell", *tile_keys, "block", "node", "cells", *passthrough_cols
    ).groupBy("cell", "low", "high")


def _shares_earlier_cell(
    left_cells: np.ndarray, right_cells: np.ndarray, cell: int
) -> np.ndarray:
    """Return a boolean matrix marking the (left, right) row pairs that share a cell numbered below `cell`."""
    shared = np.intersect1d(left_cells[left_cells < cell], right_cells)
    in_left, in_right = (
        (side[:, :, None] == shared).any(axis=1).astype(np.float32)
        for side in (left_cells, right_cells)
    )
    return in_left @ in_right.T > 0


def _iter_similarity_masks(
    tile: pa.Table,
    get_unit_vectors: Callable[[np.ndarray], np.ndarray],
    min_cosine: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Compare a tile's two blocks in batches, yielding left row indices, right row indices and a match mask.

    The mask marks the pairs that reach `min_cosine` and share no earlier cell.
    """
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    cells = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    rows, columns = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    for row_start in range(0, len(rows), _MATMUL_BATCH_ROWS):
        row_batch = rows[row_start : row_start + _MATMUL_BATCH_ROWS]
        row_vectors = get_unit_vectors(row_batch)
        for col_start in range(
            row_start if low == high else 0, len(columns), _MATMUL_BATCH_ROWS
        ):
            col_batch = columns[col_start : col_start + _MATMUL_BATCH_ROWS]
            similar = row_vectors @ get_unit_vectors(col_batch).T >= min_cosine
            if (low, row_start) == (high, col_start):
                similar = np.triu(similar, 1)
            if similar.any():
                row_mask = similar.any(axis=1)
                col_mask = similar.any(axis=0)
                left = row_batch[row_mask]
                right = col_batch[col_mask]
                yield left, right, similar[row_mask][
                    :, col_mask
                ] & ~_shares_earlier_cell(cells[left], cells[right], cell)


def _find_tile_candidates(
    tile: pa.Table, dimensions: int, min_cosine: float
) -> pa.Table:
    """Return the nodes that may have a link in this tile, based on their quantized vectors."""
    quantized = QuantizedVectors(tile["code"], dimensions)
    is_candidate = np.zeros(len(tile), bool)
    for left, right, similar in _iter_similarity_masks(
        tile, quantized.units, quantized.loosened(min_cosine)
    ):
        is_candidate[left] |= similar.any(axis=1)
        is_candidate[right] |= similar.any(axis=0)
    return tile.select(["node", "cell"]).filter(is_candidate)


def _compute_tile_links(tile: pa.Table, dimensions: int, min_cosine: float) -> pa.Table:
    """Return each linked node's link count and the `root` of its connected component within the tile."""
    nodes, copies = (tile[name].to_numpy() for name in ("node", "copies"))
    vectors = unit_vectors(tile["embedding"], dimensions)
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right, linked in _iter_similarity_masks(
        tile, vectors.__getitem__, min_cosine
    ):
        n_links[left] += linked @ copies[right]
        n_links[right] += copies[left] @ linked
        row_idx, col_idx = np.nonzero(linked & (roots[left, None] != roots[right]))
        if len(row_idx):
            roots = local_connected_components(
                len(tile), roots[left[row_idx]], roots[right[col_idx]]
            )[roots]
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[roots]}).filter(
        n_links > 0
    )


def _compute_link_stats(
    points: DataFrame,
    dimensions: int,
    num_rows: int,
    min_cosine: float,
    index: CellIndexConfig,
) -> DataFrame:
    """Return partial link counts for points of the given dimension, each with a `root` the point is connected to."""
    points = points.filter(size("embedding") == dimensions)
    assigned = _assign_cells(
        points,
        _train_centroids(points, dimensions, num_rows, min_cosine, index),
        min_cosine,
        index.probes,
    )
    cores = assigned.filter("core IS NOT NULL").groupBy("core")
    cores = cores.agg(
        count("*").alias("size"),
        F.sum("copies").alias("members"),
        F.min("node").alias("root"),
    )
    # Each cell has at most one core, which bounds the size of this broadcast.
    large_cores = broadcast(
        materialize(cores.filter(col("size") * 8 > index.block_rows))
    )
    with_cores = assigned.join(large_cores, "core", "left").withColumn(
        "core", expr("nvl2(root, core, -1)")
    )

    def find_candidates(tile: pa.Table) -> pa.Table:
        return _find_tile_candidates(tile, dimensions, min_cosine)

    def compute_links(tile: pa.Table) -> pa.Table:
        return _compute_tile_links(tile, dimensions, min_cosine)

    quantized_tiles = _group_into_tiles(
        with_cores, "cells", index.rows_per_block(num_rows, dimensions), "code"
    )
    tile_candidates = quantized_tiles.applyInArrow(
        find_candidates, "node bigint, cell int"
    )
    candidate_cells = materialize(
        tile_candidates.groupBy("node").agg(collect_set("cell").alias("promising"))
    )
    candidates = lookup_join(
        with_cores, candidate_cells, ["node"], sampled=candidate_cells
    )
    exact_tiles = _group_into_tiles(
        candidates,
        "promising",
        index.rows_per_block(num_rows, 8 * dimensions),
        "copies",
        "embedding",
    )
    link_stats = exact_tiles.applyInArrow(compute_links, _LINK_STATS_SCHEMA)
    return link_stats.unionByName(
        with_cores.filter("core >= 0").selectExpr(
            "node", "members - copies AS n_links", "root"
        )
    )


def _vector_key(vector: Column) -> Column:
    """Return a 128-bit hash of a finite, non-zero vector, or null for any other vector."""
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    key = struct(
        xxhash64(vector).alias("one"),
        xxhash64(size(vector), reverse(vector)).alias("other"),
    )
    return when(is_finite & exists(vector, lambda value: value != 0), key)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    index: CellIndexConfig = CellIndexConfig(),
) -> DataFrame:
    """Find near duplicates among rows of `vec_id` and `embedding`.

    Returns one row per input row with `n_links`, `component_id` (the smallest id in its connected component) and `kept`.

    Rows are linked when their cosine similarity in double precision is at least `min_cosine`. A vector that is null,
    empty or zero, or contains a null or non-finite value, has no links, and vectors of different dimensions never link.
    Duplicate rows link to each other and get the same result. A row with a null id links like any other but is never
    kept. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    keyed = vectors.select(
        "vec_id", "embedding", _vector_key(col("embedding")).alias("key")
    )
    by_vector = keyed.filter("key IS NOT NULL").groupBy("key", "embedding")
    points = materialize_with_ids(
        by_vector.agg(count("*").alias("copies"), F.min("vec_id").alias("rank")), "node"
    )
    dim_counts = points.groupBy(size("embedding")).count().filter("count > 1").collect()
    stats_per_dim = [
        _compute_link_stats(points, dimensions, num_rows, min_cosine, index)
        for dimensions, num_rows in dim_counts
    ]
    link_stats = materialize(
        union_all(
            [
                create_small_dataframe(vectors.sparkSession, [], _LINK_STATS_SCHEMA),
                *stats_per_dim,
            ]
        )
    )

    nodes = points.drop("embedding")
    components = smallest_in_group(
        nodes, link_stats.filter("node != root").select("node", "root")
    )
    link_counts = link_stats.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    results = lookup_join(
        components, link_counts, ["node"], "left", sampled=nodes, measured=link_stats
    )
    results = materialize(results.filter("copies > 1 OR n_links > 0"))
    return lookup_join(keyed.drop("embedding"), results, ["key"], "left").selectExpr(
        "vec_id",
        "nvl(n_links, 0) + nvl(copies - 1, 0) AS n_links",
        "nvl(smallest, vec_id) AS component_id",
        "nvl(vec_id = nvl(smallest, vec_id), false) AS kept",
    )
