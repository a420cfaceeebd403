"""Song rankings by week and artist rankings by location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.functions.clock import event_date, has_event_time, week_start
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import ranking_order, top_n_per_group, top_n_with_share
from playmart.star.plays import play_counts, weighted_plays
from playmart.star.tables import min_name_per_artist, min_title_per_song
from playmart.storage.scratch import materialize


def weekly_chart(events: DataFrame, catalog: DataFrame, size: int = 20) -> DataFrame:
    """Return the most played songs per week with their previous week's rank, even if it was outside the top `size`.

    To avoid fully sorting each week, the previous rank is computed by counting the songs ranked at or above the song.
    """
    week = week_start(event_date()).alias("week_start")
    plays = weighted_plays(
        events.filter(has_event_time()), catalog, [week], ["song_id"]
    )
    counts = materialize(play_counts(plays, "week_start", "song_id"))

    top_songs = top_n_per_group(
        counts, ["week_start"], ranking_order("play_count", "song_id"), size
    )
    prev_counts = counts.selectExpr(
        "date_add(week_start, 7) AS week_start",
        "song_id",
        "play_count AS previous_count",
    )
    chart = materialize(top_songs.join(prev_counts, ["week_start", "song_id"], "left"))

    song_pairs = lookup_join(
        prev_counts.toDF("week_start", "rival_id", "rival_count"), chart, ["week_start"]
    )
    prev_ranks = (
        song_pairs.filter(
            "rival_count > previous_count OR (rival_count = previous_count AND rival_id <= song_id)"
        )
        .groupBy("week_start", "song_id")
        .agg(expr("int(count(*)) AS previous_rank"))
    )
    ranked = chart.join(prev_ranks, ["week_start", "song_id"], "left").join(
        min_title_per_song(catalog), "song_id"
    )
    return ranked.select(
        "week_start", "rank", "song_id", "title", "play_count", "previous_rank"
    )


def local_favourites(events: DataFrame, catalog: DataFrame, size: int = 3) -> DataFrame:
    """Return the most played artists per listener location, with their share of that location's plays."""
    plays = weighted_plays(
        events.filter("location IS NOT NULL"),
        catalog.filter("artist_id IS NOT NULL"),
        ["location"],
        ["artist_id"],
    )
    top_n = top_n_with_share(
        play_counts(plays, "location", "artist_id"),
        ["location"],
        "play_count",
        ["artist_id"],
        size,
    )
    with_names = lookup_join(
        materialize(top_n), min_name_per_artist(catalog), ["artist_id"], "left"
    )
    return with_names.select(
        "location", "rank", "artist_id", "artist_name", "play_count", "share"
    )
