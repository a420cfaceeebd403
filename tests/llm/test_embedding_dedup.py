"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from playmart.llm import queries
from playmart.llm.byte_codes import QuantizedVectors, quantize
from playmart.llm.embedding_dedup import CellIndexConfig, find_near_duplicate_vectors
from playmart.operators.frames import create_small_dataframe
from tests.llm.support import (
    brute_force_components,
    smallest_id,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import NO_BROADCASTS, assert_same_rows, data_dir, settings

SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vector):
    is_valid = (
        vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    )
    return np.array(vector) / math.hypot(*vector) if is_valid else np.zeros(0)


def brute_force_dedup(rows):
    unit_vectors = [l2_normalize(vector) for _, vector in rows]

    def is_near_duplicate(i, j):
        return (
            i != j
            and len(unit_vectors[i]) == len(unit_vectors[j])
            and unit_vectors[i] @ unit_vectors[j] >= 0.9
        )

    for i, component in enumerate(brute_force_components(len(rows), is_near_duplicate)):
        vec_id = rows[i][0]
        component_id = smallest_id(rows, component)
        yield vec_id, sum(
            is_near_duplicate(i, j) for j in component
        ), component_id, vec_id is not None and vec_id == component_id


def test_edge_case_vectors_and_rows_match_brute_force(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    chain = [[math.cos(angle), math.sin(angle)] for angle in (0.0, 0.4, 0.8, 1.2, 2.0)]
    vectors = [
        *invalid_vectors,
        *invalid_vectors,
        *chain,
        [1e300, 1.0],
        [1e-300, 0.0],
        [1.0, 0.0, 0.0],
        [2.0, 0.1, 0.0],
        [5.0],
    ]
    vectors += [[1.0] * 20_000, [2.0] * 20_000]
    rows = [
        *enumerate(vectors),
        (18, chain[4]),
        (None, chain[1]),
        (None, [-1.0, -1.0]),
        (None, None),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(create_small_dataframe(spark, rows, SCHEMA))
        ),
        brute_force_dedup(rows),
    )


@pytest.mark.parametrize(
    "index, joins",
    [
        (CellIndexConfig(), {}),
        (CellIndexConfig(block_rows=40, max_block_bytes=0), NO_BROADCASTS),
    ],
    ids=["whole_cells", "small_blocks"],
)
def test_large_clusters_of_exact_and_near_duplicates(spark, index, joins):
    rng = np.random.default_rng(6)
    centroids = rng.normal(size=(150, 32))
    dense_cluster = centroids[0] + rng.normal(size=(300, 32)) * rng.uniform(
        0.02, 0.4, size=(300, 1)
    )
    sparse_clusters = (
        np.repeat(centroids[1:6], 12, axis=0) + rng.normal(size=(60, 32)) * 0.3
    )
    rows = list(
        enumerate(
            np.vstack(
                [dense_cluster, sparse_clusters, centroids, *[dense_cluster[:3]] * 30]
            ).tolist()
        )
    )
    with settings(spark, joins):
        result_df = find_near_duplicate_vectors(
            create_small_dataframe(spark, rows, SCHEMA), index=index
        )
        assert_same_rows(result_df, brute_force_dedup(rows))


def test_block_spanning_multiple_matrix_products_finds_all_pairs(spark):
    vectors = np.random.default_rng(8).normal(size=(1_300, 7))
    rows = list(enumerate(vectors.tolist()))
    result_df = find_near_duplicate_vectors(
        create_small_dataframe(spark, rows, SCHEMA), index=CellIndexConfig(max_cells=1)
    )
    assert_same_rows(result_df, brute_force_dedup(rows))


@pytest.mark.parametrize("vectors", [10**4, 10**6, 10**8])
def test_block_size_fits_average_cell_and_respects_memory_limit(vectors):
    config = CellIndexConfig()
    assert config.rows_per_block(
        vectors, 512
    ) >= vectors * config.probes / config.cells_for(vectors)
    assert config.rows_per_block(vectors * 10**4, 512) * 512 <= config.max_block_bytes


@pytest.mark.parametrize(
    "dimensions, outlier",
    [(2, 1), (3, 1), (64, 1), (64, 300), (768, 30), (70_000, 10_000)],
)
def test_quantization_has_no_false_negatives_at_threshold(dimensions, outlier):
    samples = np.random.default_rng(9).normal(
        size=(300_000 // dimensions, dimensions, 2)
    )
    samples[:, 0] *= outlier
    bases = np.linalg.qr(samples)[0]
    pairs = np.stack(
        [bases[..., 0], bases[..., 0] * 0.9 + bases[..., 1] * math.sqrt(1 - 0.9**2)],
        axis=1,
    )
    for pair in pairs[:2_000]:
        quantized = QuantizedVectors(quantize(pair), dimensions)
        left, right = quantized.units(np.arange(2))
        assert left @ right >= quantized.loosened(0.9) > (0.87 if outlier == 1 else -2)


def test_threshold_is_applied_beyond_quantization_precision(spark):
    angles = [0.0, math.acos(0.9 + 1e-12), 3.0, 3.0 + math.acos(0.9 - 1e-12)]
    vectors_df = create_small_dataframe(
        spark, enumerate([math.cos(angle), math.sin(angle)] for angle in angles), SCHEMA
    )
    assert_same_rows(
        find_near_duplicate_vectors(vectors_df).select("vec_id", "component_id"),
        [(0, 0), (1, 0), (2, 2), (3, 3)],
    )


def test_recall_of_pairs_just_above_the_threshold(spark):
    rng, num_pairs = np.random.default_rng(7), 5_000
    bases = np.linalg.qr(rng.normal(size=(num_pairs, 64, 2)))[0]
    cosines = np.where(np.arange(num_pairs) % 5, 0.901, 0.899)[:, None]
    neighbors = bases[..., 0] * cosines + bases[..., 1] * np.sqrt(1 - cosines**2)
    vectors_df = create_small_dataframe(
        spark, enumerate(np.vstack([bases[..., 0], neighbors]).tolist()), SCHEMA
    )
    duplicates = find_near_duplicate_vectors(vectors_df).filter("NOT kept").collect()
    assert all(
        row.component_id == row.vec_id - num_pairs
        and row.vec_id % 5
        and row.n_links == 1
        for row in duplicates
    )
    assert len(duplicates) > 0.98 * 4_000


def test_empty_input(spark):
    assert find_near_duplicate_vectors(
        create_small_dataframe(spark, [], SCHEMA)
    ).isEmpty()


def test_embedding_components_query_matches_brute_force(spark):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows("sf0.001", "embeddings")
    ]
    assert_same_rows(
        queries.embedding_components(spark, data_dir("sf0.001")),
        brute_force_dedup(rows),
    )
