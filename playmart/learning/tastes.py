"""Artist communities detected from co-listening, and recommendations based on them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from playmart.analytics.sessions import SESSION_KEY, filter_session_events
from playmart.functions.clock import midnight_millis
from playmart.operators.communities import detect_communities
from playmart.operators.joins import lookup_join
from playmart.operators.ordered import OrderedGroups
from playmart.operators.ranking import ranking_order, top_n_per_group
from playmart.star.plays import listens
from playmart.storage.scratch import materialize

_USER_CHART_KEY = ["user_id", "chart"]


def scenes(events: DataFrame) -> DataFrame:
    """Group all played artists into communities (scenes) by session co-occurrence.

    A `scene` is named after its artist with the most sessions. `home_share` is the fraction of an artist's sessions
    that belong to its own scene: near 1 for an artist typical of the scene, and low for a broadly popular one. An
    artist never played within a session forms a singleton scene, with a session count and share of 0.
    """
    session_artists = materialize(
        listens(events).select(*SESSION_KEY, "artist").distinct()
    )
    basket_items = filter_session_events(session_artists).select(
        struct(*SESSION_KEY).alias("basket"), expr("artist AS item")
    )
    artist_communities = detect_communities(basket_items)
    scene_lookup = artist_communities.groupBy("community").agg(
        expr("min_by(item, struct(-baskets, item)) AS scene"),
        expr("count(*) AS scene_size"),
    )
    artist_scenes = lookup_join(
        artist_communities, scene_lookup, ["community"]
    ).withColumnRenamed("item", "artist")
    all_artists = (
        session_artists.select("artist")
        .distinct()
        .join(artist_scenes, "artist", "left")
    )
    return all_artists.selectExpr(
        "artist",
        "nvl(scene, artist) AS scene",
        "nvl(scene_size, 1) AS scene_size",
        "nvl(baskets, 0) AS session_count",
        "nvl(inside / baskets, 0) AS home_share",
    )


def _rank_artists(artist_communities: DataFrame) -> DataFrame:
    """Compute each artist's rank (`place`) by listeners and listener `share` in its community and overall charts."""
    chart_expr = (
        "explode(array(struct(community AS taste), struct(NULL AS taste))) AS chart"
    )
    entries = materialize(
        artist_communities.selectExpr(
            "item AS artist", "baskets AS listeners", "-baskets AS rarity", chart_expr
        )
    )
    ranked = (
        OrderedGroups.of(entries, ["chart"], ["rarity", "artist"])
        .with_running_sum("place", lit(1))
        .rows
    )
    totals = entries.groupBy("chart").agg(expr("sum(listeners) AS total"))
    with_totals = lookup_join(ranked, totals, ["chart"], sampled=entries)
    return materialize(
        with_totals.selectExpr("chart", "place", "artist", "listeners / total AS share")
    )


def _top_unheard_ranks(heard_ranks: DataFrame, n: int) -> DataFrame:
    """Return the top `n` unheard ranks per user and chart. Each group in `heard_ranks` needs a sentinel rank of 0."""
    with_next_rank = (
        OrderedGroups.of(heard_ranks, _USER_CHART_KEY, ["place"])
        .with_next("place")
        .rows
    )
    gaps = top_n_per_group(
        with_next_rank.filter("next_place IS DISTINCT FROM place + 1"),
        _USER_CHART_KEY,
        [col("place")],
        n,
    )
    unheard_ranks = gaps.selectExpr(
        *_USER_CHART_KEY,
        f"explode(sequence(place + 1, least(next_place - 1, place + {n}))) AS place",
    )
    return top_n_per_group(unheard_ranks, _USER_CHART_KEY, [col("place")], n).drop(
        "rank"
    )


def recommend_unheard_artists(
    user_artists: DataFrame, artist_communities: DataFrame, n: int
) -> DataFrame:
    """Return each user's top `n` unheard artists, given distinct user-artist pairs and `detect_communities` output.

    `score` is the probability that the user plays the artist next. The model assumes that a user picks a community in
    proportion to the artists they have heard in it, or occasionally the overall chart, and then picks an artist in
    proportion to its listeners. The order within a chart is therefore the same for all users, so only the top unheard
    artists in a user's charts are candidates. This gives exact results without scoring every user-artist pair.
    """
    charts = _rank_artists(artist_communities)
    heard_ranks = lookup_join(user_artists, charts.drop("share"), ["artist"]).select(
        *_USER_CHART_KEY, "place"
    )
    heard_counts = materialize(
        heard_ranks.groupBy(*_USER_CHART_KEY).agg(expr("count(*) AS known"))
    )
    unheard_ranks = materialize(
        _top_unheard_ranks(
            heard_ranks.unionByName(
                heard_counts.selectExpr(*_USER_CHART_KEY, "0L AS place")
            ),
            n,
        )
    )

    overall_shares = charts.filter("chart.taste IS NULL").selectExpr(
        "artist", "share AS overall_share"
    )
    candidates = lookup_join(
        unheard_ranks, charts.join(overall_shares, "artist"), ["chart", "place"]
    ).join(heard_counts, _USER_CHART_KEY)
    weight = expr(
        "max(overall_share + if(chart.taste IS NULL, 0, known * share)) AS weight"
    )
    scored = candidates.groupBy("user_id", "artist").agg(weight)
    top_artists = top_n_per_group(
        scored, ["user_id"], ranking_order("weight", "artist"), n
    )
    return top_artists.join(
        heard_counts.filter("chart.taste IS NULL"), "user_id"
    ).selectExpr("user_id", "rank", "artist", "weight / (known + 1) AS score")


def recommendations(events: DataFrame, cutoff: date, n: int = 10) -> DataFrame:
    """Recommend `n` unheard artists to each user, using only events before `cutoff`.

    Artist communities are detected from shared listeners.
    """
    history = listens(events).filter(
        f"user_id IS NOT NULL AND ts < {midnight_millis(cutoff)}"
    )
    user_artists = materialize(history.select("user_id", "artist").distinct())
    return recommend_unheard_artists(
        user_artists, detect_communities(user_artists.toDF("basket", "item")), n
    )
