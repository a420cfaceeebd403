"""Artist relationships: entity resolution by name, session co-occurrence and listening transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from playmart.analytics.sessions import SESSION_KEY, filter_session_events, moves
from playmart.operators.cooccurrence import frequent_pairs
from playmart.operators.frames import union_all
from playmart.operators.graph import connected_components, pagerank
from playmart.operators.joins import lookup_join
from playmart.star.plays import listens
from playmart.storage.scratch import materialize


def played_together(events: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Return artist pairs that co-occur in at least `min_sessions` sessions, with their cosine similarity."""
    items = listens(filter_session_events(events)).select(
        struct(*SESSION_KEY).alias("basket"), expr("artist AS item")
    )
    pairs = frequent_pairs(items, min_sessions)
    artist_pairs = pairs.toDF(
        "artist_a", "artist_b", "shared_sessions", "sessions_a", "sessions_b"
    )
    return artist_pairs.withColumn(
        "cosine", expr("shared_sessions / sqrt(double(sessions_a) * sessions_b)")
    )


def flow_rank(events: DataFrame) -> DataFrame:
    """Compute PageRank over artist-to-artist transitions within sessions."""
    scores = pagerank(moves(events, "artist").toDF("source", "target", "weight"))
    return scores.toDF("artist", "score", "moves_in", "moves_out")


def identity_clusters(catalog: DataFrame) -> DataFrame:
    """Cluster artist ids that share a name, directly or transitively, using the smallest id as the cluster id.

    Each id is linked only to the smallest id for each of its names, so a widely shared name adds one edge per id.
    """
    aliases = materialize(
        catalog.filter("artist_id IS NOT NULL")
        .select("artist_id", "artist_name")
        .distinct()
    )
    min_ids = (
        aliases.filter("artist_name != ''")
        .groupBy("artist_name")
        .agg(expr("min(artist_id) AS first_id"))
    )
    edges = lookup_join(aliases, min_ids, ["artist_name"]).select(
        "artist_id", "first_id"
    )
    components = connected_components(edges).toDF("artist_id", "cluster_id")

    # Assign each name to its smallest id so that it is counted only once in its cluster.
    unique_names = min_ids.selectExpr("first_id AS artist_id", "artist_name")
    by_artist = union_all(
        [aliases.select("artist_id"), unique_names, components]
    ).groupBy("artist_id")
    members = materialize(
        by_artist.agg(
            expr("nvl(min(cluster_id), artist_id) AS cluster_id"),
            expr("count(artist_name) AS names"),
        )
    )
    sizes = members.groupBy("cluster_id").agg(
        expr("count(*) AS id_count"), expr("sum(names) AS name_count")
    )
    return lookup_join(members, sizes, ["cluster_id"]).select(
        "artist_id", "cluster_id", "id_count", "name_count"
    )
