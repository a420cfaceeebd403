"""Check the generic operators against brute-force results, with limits low enough to force splitting of skewed groups."""

import random
import unicodedata
from collections import Counter
from itertools import accumulate, combinations
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, sort_array, spark_partition_id

from playmart.functions.text import normalize_text
from playmart.operators import communities, graph, joins
from playmart.operators.cooccurrence import frequent_pairs
from playmart.operators.edit_distance import nearest_texts
from playmart.operators.frames import create_small_dataframe, run_concurrently
from playmart.operators.ordered import OrderedGroups
from tests.support import assert_same_rows, levenshtein, physical_plan, settings

FIXED_PARTITIONS = {"spark.sql.adaptive.enabled": "false"}


def skewed(spark):
    """Return a skewed DataFrame in which 50% of the rows have key 7 and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 != 1 THEN id % 500 END AS key"
    return spark.range(20_000, numPartitions=32).selectExpr("id", key_expr)


def max_partition_size(df):
    return max(
        Counter(
            row[0] for row in df.select(spark_partition_id(), "*").collect()
        ).values()
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(spark, how):
    lookup_df = create_small_dataframe(
        spark,
        [(key, n) for n, key in enumerate([7, 7, None, *range(100, 300)])],
        "key int, n int",
    )
    assert_same_rows(
        joins.salted_join(skewed(spark), lookup_df, ["key"], how),
        skewed(spark).join(lookup_df, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    with settings(spark, FIXED_PARTITIONS):
        joined_df = joins.salted_join(
            skewed(spark), spark.range(500).toDF("key"), ["key"], "left"
        )
        assert max_partition_size(joined_df) < 5_000


def test_lookup_join_broadcasts_only_when_measured_size_fits(spark, tmp_path):
    spark.range(500).selectExpr(
        "id AS key", "repeat('x', 10000) AS text"
    ).write.parquet(str(tmp_path / "table"))
    lookup_df = spark.read.parquet(str(tmp_path / "table"))
    with settings(spark, {joins.BROADCAST_SETTING: "1000000"}):
        assert "SortMergeJoin" not in physical_plan(
            joins.lookup_join(skewed(spark), lookup_df.select("key"), ["key"])
        )
        assert "SortMergeJoin" in physical_plan(
            joins.lookup_join(skewed(spark), lookup_df, ["key"])
        )


def test_prefilter_applies_only_to_small_key_sets(spark):
    few_keys_df = spark.range(8, 11).toDF("key")
    many_keys_df = spark.range(8, 500).toDF("key")
    with settings(spark, {joins.BROADCAST_SETTING: "1000"}):
        assert_same_rows(
            joins.prefilter_by_keys(skewed(spark), few_keys_df),
            skewed(spark).join(few_keys_df, "key"),
        )
        assert joins.prefilter_by_keys(skewed(spark), many_keys_df).count() == 20_000


@pytest.mark.parametrize(
    "limit",
    ["1000000", "200", "0"],
    ids=["all hashes fit", "shared hashes fit", "none fit"],
)
def test_find_new_rows_handles_hash_collisions(spark, limit):
    # Spark's hash skips nulls, so the first two new rows collide with existing rows.
    existing_rows = [("a", None, 1.0), (None, None, float("nan")), (None, "b", None)]
    new_rows = [
        (None, "a", 1.0),
        ("b", None, None),
        *(("c", "c", float(n)) for n in range(5)),
    ]
    incoming_df, stored_df = (
        create_small_dataframe(spark, rows, "a string, b string, c double")
        for rows in (existing_rows + new_rows, existing_rows * 9)
    )
    with settings(spark, {joins.BROADCAST_SETTING: limit}):
        assert_same_rows(
            joins.find_new_rows(incoming_df, stored_df, ["a", "b", "c"]), new_rows
        )


@pytest.mark.parametrize("keys", [["key"], []], ids=["groups", "whole table"])
def test_ordered_groups_match_unsplit_window(spark, keys):
    rng = random.Random(1)
    randrange = rng.randrange
    rows = [
        (rng.choice([0, 0, randrange(200)]), randrange(50), n, randrange(999))
        for n in range(3_000)
    ]
    expected_lead_sum, expected_lag_max = [], []
    for key in {row[0] for row in rows} if keys else [None]:
        group = sorted(
            (row for row in rows if key in (None, row[0])), key=lambda row: row[1:3]
        )
        values = [row[3] for row in group]
        expected_lead_sum += [
            (*row, *derived)
            for row, *derived in zip(
                group, [*values[1:], None], accumulate(values), strict=True
            )
        ]
        running_max = accumulate(values, max)
        expected_lag_max += [
            (*row, *derived)
            for row, *derived in zip(
                group, [None, *values[:-1]], running_max, strict=True
            )
        ]

    groups = OrderedGroups.of(
        create_small_dataframe(spark, rows, "key int, ts int, n int, value int"),
        keys,
        ["ts", "n"],
    )
    assert_same_rows(
        groups.with_next("value").with_running_sum("total", col("value")).rows,
        expected_lead_sum,
    )
    assert_same_rows(
        groups.with_previous("value").with_running_max("most", col("value")).rows,
        expected_lag_max,
    )


def test_ordered_groups_spread_hot_key_across_partitions(spark):
    with settings(spark, FIXED_PARTITIONS):
        assert (
            max_partition_size(
                OrderedGroups.of(skewed(spark).dropna(), ["key"], ["id"])
                .with_next("id")
                .rows
            )
            < 5_000
        )


@pytest.mark.parametrize("min_shared", [1, 3])
def test_frequent_pairs_with_baskets_spanning_multiple_blocks(spark, min_shared):
    rng = random.Random(2)
    baskets = [
        rng.choices(range(60), k=size)
        for size in [200, 90, 40, 30, 20, 20, *[4] * 80, 1]
    ]
    item_counts = Counter(item for basket in baskets for item in set(basket))
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = create_small_dataframe(spark, rows, "basket int, item int")
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_shared
    ]
    assert_same_rows(
        frequent_pairs(basket_items_df, min_shared, block_size=6), expected
    )


def test_nearest_texts_with_groups_over_block_limit(spark):
    rng = random.Random(3)

    def generate_words(count):
        groups = (rng.choice([0, 0, 0, 1]) for _ in range(count))
        return {
            (group, "".join(rng.choices("ab\U0001f3b5", k=rng.randrange(10))))
            for group in groups
        }

    queries = generate_words(150) | {(2, "a")}
    texts = generate_words(200)
    nearest_by_query = {
        query: min(
            (
                (levenshtein(query[1], text), text)
                for group, text in texts
                if group == query[0]
            ),
            default=(9, ""),
        )
        for query in queries
    }
    matches_df = nearest_texts(
        create_small_dataframe(spark, queries, "group int, query string"),
        create_small_dataframe(spark, texts, "group int, text string"),
        edits=2,
        block_limit=4,
    )
    assert_same_rows(
        matches_df,
        [
            (*query, text, distance)
            for query, (distance, text) in nearest_by_query.items()
            if distance <= 2
        ],
    )


def test_connected_components_with_long_chain_and_hub(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(200, 300)),
        (900, 900),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in [*range(201, 300), 500]
    ]
    assert_same_rows(
        graph.connected_components(
            create_small_dataframe(spark, edges, "a int, b int")
        ),
        expected,
    )


def test_pagerank_with_hub_dangling_node_and_rank_sink(spark):
    rng = random.Random(5)
    randrange = rng.randrange
    weights = {
        (rng.choice([0, randrange(40)]), randrange(45)): randrange(1, 10)
        for _ in range(200)
    }
    weights |= {(1, 50): 1, (50, 51): 1, (51, 50): 1, (60, 0): 1}
    nodes = sorted({node for pair in weights for node in pair})
    adjacency = np.array([[weights.get((a, b), 0) for b in nodes] for a in nodes])
    transition_weights = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    transition_matrix = transition_weights / transition_weights.sum(
        axis=1, keepdims=True
    )
    expected_scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )

    edges_df = create_small_dataframe(
        spark,
        [(*pair, n) for pair, n in weights.items()],
        "source int, target int, weight bigint",
    )
    rank_rows = sorted(graph.pagerank(edges_df, edges_per_shard=8).collect())
    assert [row.score for row in rank_rows] == pytest.approx(expected_scores, rel=1e-3)
    expected_degrees = list(
        zip(nodes, adjacency.sum(axis=0), adjacency.sum(axis=1), strict=True)
    )
    assert [
        (row.node, row.weight_in, row.weight_out) for row in rank_rows
    ] == expected_degrees


def test_normalize_text_matches_python_unicode_normalization(spark):
    texts = [" A\t\r\n b ", "ÉTÉ", "İI", "ΟΔΟΣ ΟΔΟΣ", " X ", "ẞ", "Å", "가", "ﬁ", ""]
    lowercased = (
        unicodedata.normalize("NFC", text).lower().translate({9: " ", 10: " ", 13: " "})
        for text in texts
    )
    expected = [(" ".join(filter(None, text.split(" "))),) for text in lowercased]
    df = create_small_dataframe(
        spark, [(text,) for text in [*texts, None]], "text string"
    )
    assert_same_rows(df.select(normalize_text("text")), [*expected, (None,)])


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_community_voting_uses_only_bigint_columns(spark):
    rows = [
        (basket, f"{'ab'[basket % 2]} {item}")
        for basket in range(10)
        for item in range(3)
    ]
    with mock.patch.object(
        communities, "_choices", wraps=communities._choices
    ) as choices_spy:
        communities_df = communities.detect_communities(
            create_small_dataframe(spark, rows, "basket int, item string")
        )
    assert {
        dtype for call in choices_spy.call_args_list for _, dtype in call.args[0].dtypes
    } == {"bigint"}
    grouped_df = communities_df.groupBy("community", "baskets", "inside").agg(
        sort_array(collect_list("item"))
    )
    assert_same_rows(
        grouped_df.drop("community"),
        [(5, 5, [f"{prefix} {item}" for item in range(3)]) for prefix in "ab"],
    )
