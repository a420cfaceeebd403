"""Community detection for items that co-occur in baskets, without generating item pairs for any basket.

Each item starts in its own community. Label propagation then alternates between baskets and items, assigning each to
the community where its edge count most exceeds the expected count, which increases the bipartite modularity (Barber,
Physical Review E 76, 2007). After each iteration, communities that are fragments of a larger one are merged. Labels,
volumes and edges are all DataFrames, so the number of communities is unbounded. Items and communities are encoded as
compact integer ids while iterating.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, xxhash64

from playmart.operators.joins import (
    broadcast_join,
    fits_broadcast,
    lookup_join,
    repeated_lookup,
    salted_join,
)
from playmart.operators.ordered import OrderedGroups
from playmart.storage.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_ids,
    scratch_scope,
)

MIN_GAIN = 0.01
# A community with mostly internal edges merges with another only if the edge density between them exceeds this
# fraction of the lower of their internal densities. Modularity alone would merge small communities over a random edge.
MIN_AFFINITY = 0.2

Join = Callable[..., DataFrame]


def _count_votes(labelled: DataFrame, chooser: str, size: str) -> DataFrame:
    return labelled.groupBy(chooser, col(size).alias("size"), "community").agg(
        expr("count(*) AS votes")
    )


def _choices(
    votes: DataFrame, chooser: str, voters: DataFrame, total: int, join: Join
) -> DataFrame:
    """Return each `chooser` node's `size`, its best-scoring `community`, and its votes for that one as `inside`."""
    volumes = voters.groupBy("community").agg(expr(f"sum(size) / {total} AS chance"))
    candidates = join(votes, volumes, ["community"])
    best = expr("max(struct(votes - size * chance, community, votes)) AS best")
    return (
        candidates.groupBy(chooser, "size")
        .agg(best)
        .selectExpr(chooser, "size", "best.community", "best.votes inside")
    )


def _find_merge_targets(
    cross_edges: DataFrame, stats: DataFrame, total: int
) -> DataFrame:
    """Find the community to merge each fragment `into`: the neighbour with the best modularity gain, if larger."""
    packed_stats = stats.selectExpr(
        "community",
        "struct(name, items, baskets, inside, items + baskets AS volume) AS a",
    )
    join = (
        broadcast_join
        if fits_broadcast(packed_stats)
        else partial(salted_join, sampled=cross_edges)
    )
    pairs = join(
        join(cross_edges, packed_stats, ["community"]),
        packed_stats.toDF("other", "b"),
        ["other"],
    )
    scored_pairs = pairs.selectExpr(
        "*",
        f"(double(a.items) * b.baskets + double(b.items) * a.baskets) / {total} AS expected",
        "least(try_divide(a.inside, double(a.items) * a.baskets), try_divide(b.inside, double(b.items) * b.baskets))"
        f" * {total} AS cohesion",
    )
    # The volume counts each internal edge twice.
    is_fragment = "2 * a.inside < a.volume / 2"
    has_affinity = f"ties / expected > {MIN_AFFINITY} * cohesion"
    candidates = scored_pairs.filter(
        f"ties > expected AND ({is_fragment} OR {has_affinity})"
    )
    is_larger = "(b.volume, b.name) > (a.volume, a.name) AS is_larger"
    best_target = f"max(struct(ties - expected, b.name, other, {is_larger})) AS best"
    merges = (
        candidates.groupBy("community").agg(expr(best_target)).filter("best.is_larger")
    )
    return merges.selectExpr("community", "best.other AS into")


def _merge_communities(
    items: DataFrame, votes: DataFrame, item_lookup: DataFrame, total: int, join: Join
) -> tuple[DataFrame, float, int]:
    """Return the relabelled items, the pre-merge modularity, and the membership count of the merged communities."""
    item_votes = join(
        votes.selectExpr("item", "community AS other", "votes"),
        items.select("item", "community"),
        ["item"],
    )
    both_directions = (
        "stack(2, community, other, votes, 0L, other, community, 0L, votes)"
    )
    directed_edges = item_votes.selectExpr(both_directions).toDF(
        "community", "other", "items", "baskets"
    )
    sums = [expr("sum(items) AS items"), expr("sum(baskets) AS baskets")]
    edges = materialize(directed_edges.groupBy("community", "other").agg(*sums))
    stats = edges.groupBy("community").agg(
        *sums, expr("sum(if(community = other, items, 0)) AS inside")
    )
    stats = materialize(
        stats.join(item_lookup.selectExpr("item AS community", "name"), "community")
    )
    cross_edges = edges.filter("community != other").selectExpr(
        "community", "other", "items + baskets AS ties"
    )
    stats = materialize(
        stats.drop("name").join(
            _find_merge_targets(cross_edges, stats, total), "community", "left"
        )
    )
    modularity, merged_count = stats.selectExpr(
        f"sum(inside - items / {total} * baskets) / {total}",
        "sum(nvl2(into, items, 0))",
    ).first()

    # Apply the mapping twice in case a fragment's merge target is itself merged.
    merges = stats.filter("into IS NOT NULL").select("community", "into")
    for _ in range(2 if merged_count else 0):
        with_targets = join(items, merges, ["community"], "left")
        items = with_targets.withColumn(
            "community", coalesce("into", "community")
        ).drop("into")
    return items, modularity, merged_count


def detect_communities(memberships: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Assign each item to one community, iterating until nothing merges and the modularity gain is below `min_gain`.

    Args:
        memberships: Distinct rows of `basket` and `item`, both non-null. Scanned multiple times.

    Returns:
        `item`, its `community` as an opaque grouping key, its number of `baskets` and how many of these are `inside`
        the community.
    """
    item_lookup = materialize(
        memberships.groupBy(expr("item AS name")).agg(expr("count(*) AS item_size"))
    )
    total = item_lookup.agg(F.sum("item_size")).first()[0]
    if not total:
        # The input is empty, but a literal `community` would still turn a downstream join on it into a cross join.
        return item_lookup.selectExpr(
            "name AS item",
            "item_size AS community",
            "item_size AS baskets",
            "item_size AS inside",
        )
    # Assign ids in hash order so that breaking ties by the highest id is not biased towards particular names.
    by_hash = OrderedGroups.of(
        item_lookup.withColumn("hash", xxhash64("name")), [], ["hash", "name"]
    )
    item_lookup = materialize(
        by_hash.with_running_sum("item", lit(1)).rows.drop("hash")
    )
    # There are soon far fewer communities than items, so their tables may be broadcastable even if item tables are not.
    join = broadcast_join if fits_broadcast(item_lookup.drop("name")) else lookup_join
    # Initially all communities tie at one vote, so each basket picks one pseudo-randomly. Frequent items are
    # down-weighted, as they would otherwise pull unrelated baskets into a community that never splits again.
    weighted = lookup_join(
        memberships.withColumnRenamed("item", "name"), item_lookup, ["name"]
    )
    weighted = materialize(
        weighted.selectExpr(
            "basket", "item", "item_size", "abs(double(xxhash64(name))) * item_size lot"
        )
    )
    seed_label = expr("min_by(item, lot) AS community")
    baskets = materialize_with_ids(
        weighted.groupBy("basket").agg(expr("count(*) AS size"), seed_label), "number"
    )
    basket_sizes = baskets.selectExpr("basket", "number", "size AS basket_size")
    memberships = materialize(
        lookup_join(weighted, basket_sizes, ["basket"]).drop("basket", "lot")
    )

    checkpointer = IterationCheckpointer(memberships.sparkSession)
    items = None
    prev_modularity = -1.0
    with (
        repeated_lookup(
            memberships, ["item"], item_lookup.selectExpr("item", "item AS community")
        ) as join_items,
        repeated_lookup(
            memberships, ["number"], baskets.select("number", "community")
        ) as join_baskets,
    ):
        while True:
            with scratch_scope():
                if items is not None:
                    votes = _count_votes(
                        join_items(items.select("item", "community")),
                        "number",
                        "basket_size",
                    )
                    baskets = materialize(_choices(votes, "number", items, total, join))
                votes = materialize(
                    _count_votes(
                        join_baskets(baskets.select("number", "community")),
                        "item",
                        "item_size",
                    )
                )
                item_labels = materialize(_choices(votes, "item", baskets, total, join))
                merged, modularity, merged_count = _merge_communities(
                    item_labels, votes, item_lookup, total, join
                )
                items = checkpointer.advance(merged)
            if not merged_count and modularity - prev_modularity < min_gain:
                named_items = items.join(item_lookup.select("item", "name"), "item")
                return named_items.selectExpr(
                    "name AS item", "community", "size AS baskets", "inside"
                )
            prev_modularity = modularity
