"""Distribution of plays across the catalogue by release decade, artist origin and popularity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from playmart.operators.frames import union_all
from playmart.star.plays import counted_plays, play_counts, weighted_plays


def decade_mix(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate plays by subscription level and release decade. Null or non-positive years map to a null decade."""
    decade = expr("if(year > 0, year - year % 10, NULL) AS decade")
    grouped = counted_plays(events, catalog, ["level"], ["song_id", decade]).groupBy(
        "level", "decade"
    )
    totals = grouped.agg(
        expr("sum(plays) AS play_count"), expr("count(DISTINCT song_id) AS song_count")
    )
    return totals.withColumn(
        "share", expr("play_count / sum(play_count) OVER (PARTITION BY level)")
    )


def origin_grid(events: DataFrame, catalog: DataFrame, degrees: int = 5) -> DataFrame:
    """Count plays, artists and listeners per artist-location grid cell, identified by its south-west corner."""

    def bucketize(axis: str) -> Column:
        floor_expr = f"int(floor(artist_{axis}))"
        return expr(f"{floor_expr} - pmod({floor_expr}, {degrees}) AS cell_{axis}")

    geocoded = catalog.filter(
        "abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180"
    )
    plays = weighted_plays(
        events,
        geocoded,
        ["user_id"],
        [bucketize("latitude"), bucketize("longitude"), "artist_id"],
    )
    return plays.groupBy("cell_latitude", "cell_longitude").agg(
        expr("sum(plays) AS play_count"),
        expr("count(DISTINCT artist_id) AS artist_count"),
        expr("count(DISTINCT user_id) AS user_count"),
    )


def long_tail(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count songs and plays per catalogue decile, with the most played songs in the first decile.

    Songs with equal play counts are interchangeable, which avoids a global sort. They are grouped into a histogram by
    play count, with at most sqrt(2 * total plays) buckets, and the buckets are split at the decile boundaries.
    """
    plays = counted_plays(events, catalog, of_song=["song_id"])
    per_song = play_counts(
        union_all([plays, catalog.selectExpr("song_id", "0L AS plays")]), "song_id"
    )
    histogram = per_song.groupBy(expr("play_count AS plays")).agg(
        expr("count(*) AS songs")
    )

    window = Window.orderBy(desc("plays"))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranges = histogram.withColumns(
        {"tier_end": F.sum("songs").over(window), "n": F.sum("songs").over(full_window)}
    )
    overlap_expr = "least(tier_end, (decile * n + 9) div 10) - greatest(tier_end - songs, ((decile - 1) * n + 9) div 10)"
    overlaps = ranges.selectExpr("*", "explode(sequence(1, 10)) AS decile").selectExpr(
        "*", f"{overlap_expr} AS part"
    )

    deciles = (
        overlaps.filter("part > 0")
        .groupBy("decile")
        .agg(
            expr("sum(part) AS song_count"),
            expr("sum(if(plays = 0, part, 0)) AS unplayed_count"),
            expr("sum(part * plays) AS play_count"),
        )
    )
    share_expr = (
        "try_divide(sum(play_count) OVER (ORDER BY decile), sum(play_count) OVER ())"
    )
    return deciles.withColumn("cumulative_share", expr(share_expr))
