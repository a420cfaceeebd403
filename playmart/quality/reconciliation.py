"""Reconciliation reports that explain row count differences between listens and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from playmart.functions.clock import event_date
from playmart.operators.joins import lookup_join
from playmart.star.plays import (
    IS_LISTEN,
    SONG_KEY,
    count_catalog_copies,
    keyed_catalog,
    listens,
)
from playmart.storage.scratch import materialize


def fanout(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the played songs that have multiple catalog rows, with the number of extra plays each causes."""
    catalog_groups = keyed_catalog(catalog, "song_id").groupBy(*SONG_KEY)
    catalog_counts = catalog_groups.agg(
        expr("count(*) AS catalog_rows"), expr("count(DISTINCT song_id) AS song_ids")
    )
    listen_counts = (
        listens(events).groupBy(*SONG_KEY).agg(expr("count(*) AS event_count"))
    )
    return (
        catalog_counts.filter("catalog_rows > 1")
        .join(listen_counts, SONG_KEY)
        .withColumn("extra_plays", expr("event_count * (catalog_rows - 1)"))
        .withColumnsRenamed({"artist": "artist_name", "song": "title"})
    )


def daily_match_rate(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count events, listens, matched listens and resulting plays per date, and compute the match rate."""
    dated_events = events.select(*SONG_KEY, event_date().alias("event_date"))
    daily_groups = lookup_join(
        dated_events, count_catalog_copies(catalog), SONG_KEY, "left"
    ).groupBy("event_date")
    return daily_groups.agg(
        expr("count(*) AS event_count"),
        expr(f"count_if({IS_LISTEN}) AS listen_count"),
        expr("count(copies) AS matched_count"),
        expr("nvl(sum(copies), 0) AS play_count"),
    ).withColumn("match_rate", expr("try_divide(matched_count, listen_count)"))


def missing_songs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the songs that have listens but no catalog row, flagging whether the artist is in the catalog."""
    listen_events = listens(events).select(*SONG_KEY, "user_id")
    catalog_keys = keyed_catalog(catalog)
    unmatched_groups = lookup_join(
        listen_events, catalog_keys.distinct(), SONG_KEY, "anti", measured=catalog_keys
    ).groupBy(*SONG_KEY)
    songs = materialize(
        unmatched_groups.agg(
            expr("count(*) AS listen_count"),
            expr("count(DISTINCT user_id) AS user_count"),
        )
    )
    known_artists = catalog.selectExpr(
        "artist_name AS artist", "true AS artist_known"
    ).distinct()
    return lookup_join(songs, known_artists, ["artist"], "left").fillna(
        False, ["artist_known"]
    )


def lost_events(events: DataFrame) -> DataFrame:
    """Count missing events per session start date, based on gaps in `item_in_session`.

    Clients number the events of a session from 0. Events lost after the last received event cannot be detected.
    """
    sequenced_events = events.filter(
        "user_id IS NOT NULL AND session_id IS NOT NULL AND item_in_session >= 0"
    )
    sessions = sequenced_events.groupBy("user_id", "session_id").agg(
        F.min(event_date()).alias("start_date"),
        expr("max(item_in_session) + 1L AS sent"),
        expr("count(DISTINCT item_in_session) AS received"),
    )
    return sessions.groupBy("start_date").agg(
        expr("count(*) AS session_count"),
        expr("count_if(received < sent) AS incomplete_sessions"),
        expr("sum(sent) AS sent_count"),
        expr("sum(sent - received) AS lost_count"),
    )
