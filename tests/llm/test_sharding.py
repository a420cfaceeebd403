"""Tests that jump consistent hashing is balanced, deterministic and minimizes data movement when resharding."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from playmart.llm import queries, sharding
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_docs,
    read_table_rows,
    with_conflicting_columns,
    with_edge_cases,
)
from tests.support import assert_same_rows, data_dir


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 2, 40, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    rng = random.Random(shards)
    keys = [0, 1, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(500))]
    assert sharding.jump_hash(np.array(keys, np.uint64), shards).tolist() == [
        reference_jump_hash(key, shards) for key in keys
    ]


def test_adding_shard_moves_only_its_share_of_rows(spark):
    moved_rows = sharding.find_rows_to_move(spark.range(41_000), "id", 40, 41).collect()
    assert 880 < len(moved_rows) < 1_120
    assert {row.new_shard for row in moved_rows} == {40} and {
        row.shard for row in moved_rows
    } == set(range(40))


def test_edge_case_rows_and_hot_key_get_contiguous_slots(spark):
    rows = (
        with_edge_cases(["long " * 200_000, *["text"] * 300])
        + [(7, "hot")] * 200
        + [(None, None)] * 20
    )
    sharded_df = sharding.assign_shards(
        with_conflicting_columns(make_docs(spark, rows)).withColumn("SLOT", lit("x")),
        "doc_id",
        5,
    )
    assert_same_rows(sharded_df.select("doc_id", "text"), rows)
    assert sharded_df.select("doc_id", "shard").distinct().count() == len(
        {row[0] for row in rows}
    )
    assert_contiguous_slots(sharded_df.collect())
    assert_conflicting_columns_preserved(sharded_df)


def test_assignment_is_independent_of_partitioning_and_key_width(spark):
    int_key_df = spark.range(500, numPartitions=7).selectExpr("int(499 - id) AS id")
    assert_same_rows(
        sharding.assign_shards(int_key_df, "id", 3),
        sharding.assign_shards(spark.range(500), "id", 3),
    )


def test_output_is_partitioned_by_shard(spark, tmp_path):
    sharding.write_shards(spark.range(200), "id", 3, str(tmp_path / "shards"))
    expected_df = spark.range(200).withColumn(
        "shard", sharding.shard_of(spark, "id", 3)
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "shards")), expected_df)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert sharding.assign_shards(make_docs(spark, []), "doc_id", 4).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        sharding.shard_of(spark, "doc_id", 0)


def test_document_shards_query_assigns_all_documents(spark):
    rows = queries.document_shards(spark, data_dir("sf0.01")).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows("sf0.01", "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert {row.shard for row in rows} == set(range(40)) and all(
        row.grown_shard in (row.shard, 40) for row in rows
    )
    assert_contiguous_slots(rows)
