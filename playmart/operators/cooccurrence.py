"""Exact co-occurrence counts for item pairs, avoiding a quadratic pair explosion on very large baskets.

Three optimizations reduce the work without changing the result:

* Items in fewer than `min_shared` baskets cannot be part of a frequent pair, so they are filtered out first.
* A pair that shares `min_shared` baskets shares one that is not among the `min_shared - 1` largest of either item
  (prefix filtering; Bayardo, Ma and Srikant, WWW 2007). Those largest baskets are therefore skipped during candidate
  generation and only probed for candidate pairs found elsewhere.
* The remaining items of a large basket are split into blocks, and each pair of blocks is processed independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr

from playmart.operators.frames import repartition_if_small, union_all
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import ranking_order, top_n_per_group
from playmart.storage.scratch import materialize, materialize_with_ids

BLOCK_SIZE = 256


def _total_per_pair(*partial_counts: DataFrame) -> DataFrame:
    return (
        union_all(partial_counts).groupBy("a", "b").agg(expr("sum(shared) AS shared"))
    )


def _pairs_of_small_baskets(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(
        expr("sort_array(collect_list(code)) AS codes")
    )
    exploded = baskets.selectExpr("codes", "posexplode(codes) AS (position, a)")
    return exploded.selectExpr(
        "a", "explode(slice(codes, position + 2, size(codes))) AS b", "1L AS shared"
    )


def _pairs_by_block(basket_items: DataFrame, block_size: int) -> DataFrame:
    block_counts = basket_items.groupBy("basket").agg(
        expr(f"ceil(count(*) / {block_size}) AS blocks")
    )
    blocks = (
        lookup_join(basket_items, block_counts, ["basket"])
        .groupBy("basket", "blocks", expr("pmod(xxhash64(code), blocks) AS block"))
        .agg(expr("collect_list(code) AS codes"))
    )
    lower = blocks.selectExpr(
        "basket",
        "block AS low",
        "explode(sequence(block, blocks - 1)) AS high",
        "codes AS lows",
    )
    upper = blocks.selectExpr(
        "basket",
        "explode(sequence(0L, block)) AS low",
        "block AS high",
        "codes AS highs",
    )
    block_pairs = repartition_if_small(
        materialize(lower.join(upper, ["basket", "low", "high"]))
    )
    pairs = block_pairs.selectExpr("*", "explode(lows) AS x").selectExpr(
        "low", "high", "x", "explode(highs) AS y"
    )
    return pairs.filter("low < high OR x < y").selectExpr(
        "least(x, y) AS a", "greatest(x, y) AS b", "1L AS shared"
    )


def _count_with_large_baskets(
    basket_items: DataFrame, large_baskets: DataFrame, min_shared: int, block_size: int
) -> DataFrame:
    large_basket_items = materialize(
        lookup_join(basket_items, large_baskets, ["basket"])
    )
    deferred = materialize(
        top_n_per_group(
            large_basket_items,
            ["code"],
            ranking_order("size", "basket"),
            min_shared - 1,
        )
    )
    candidates = materialize(
        _total_per_pair(
            _pairs_of_small_baskets(
                lookup_join(basket_items, large_baskets, ["basket"], "anti")
            ),
            _pairs_by_block(
                large_basket_items.join(deferred, ["basket", "code"], "anti"),
                block_size,
            ),
        )
    )

    deferred_by_item = deferred.groupBy("code").agg(collect_list("basket"))
    pairs = lookup_join(candidates, deferred_by_item.toDF("a", "of_a"), ["a"], "left")
    pairs = lookup_join(
        pairs, deferred_by_item.toDF("b", "of_b"), ["b"], "left", sampled=candidates
    )
    unchecked = pairs.selectExpr(
        "*", "explode(array_union(nvl(of_a, array()), nvl(of_b, array()))) AS basket"
    )
    probes = materialize(
        unchecked.selectExpr(
            "a", "b", "basket", "if(array_contains(of_a, basket), b, a) AS code"
        )
    )
    confirmed = lookup_join(
        probes, large_basket_items.select("basket", "code"), ["basket", "code"], "semi"
    )
    return _total_per_pair(candidates, confirmed.selectExpr("a", "b", "1L AS shared"))


def frequent_pairs(
    basket_items: DataFrame, min_shared: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the item pairs that co-occur in at least `min_shared` baskets.

    Args:
        basket_items: Rows with non-null `basket` and `item` columns. Duplicates are ignored.

    Returns:
        `item_a` and `item_b` (with `item_a < item_b`), their co-occurrence count `shared`, and the per-item basket
        counts `baskets_a` and `baskets_b`.
    """
    basket_items = materialize(basket_items.select("basket", "item").distinct())
    items = materialize_with_ids(
        basket_items.groupBy("item").count().filter(f"count >= {min_shared}"), "code"
    )
    encoded = lookup_join(basket_items, items.select("item", "code"), ["item"]).drop(
        "item"
    )
    large_baskets = materialize(
        basket_items.groupBy("basket")
        .agg(expr("count(*) AS size"))
        .filter(f"size > {block_size}")
    )
    if large_baskets.isEmpty():
        counts = _total_per_pair(_pairs_of_small_baskets(encoded))
    else:
        counts = _count_with_large_baskets(
            encoded, large_baskets, min_shared, block_size
        )

    frequent = materialize(counts.filter(f"shared >= {min_shared}"))
    item_lookup = items.selectExpr("code", "struct(item, count)")
    pairs = lookup_join(frequent, item_lookup.toDF("a", "one"), ["a"])
    pairs = lookup_join(pairs, item_lookup.toDF("b", "other"), ["b"], sampled=frequent)
    ordered = pairs.selectExpr(
        "least(one, other) AS a", "greatest(one, other) AS b", "shared"
    )
    return ordered.selectExpr(
        "a.item item_a",
        "b.item item_b",
        "shared",
        "a.count baskets_a",
        "b.count baskets_b",
    )
