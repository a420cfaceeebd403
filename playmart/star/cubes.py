"""OLAP rollup, cube, slice, dice and pivot aggregations over song plays."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from playmart.functions.clock import (
    calendar_fields,
    epoch_hour,
    event_date,
    has_event_time,
    hour_of_day,
    hour_start,
    weekday,
)
from playmart.star.plays import play_counts, weighted_plays

WEEKDAY_NAMES = (
    "sunday",
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
)


def calendar_rollup(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up play counts by year, month, day and hour. `depth` is the number of populated calendar fields."""
    periods = ["year", "month", "day", "hour"]
    plays = weighted_plays(
        events.filter(has_event_time()), catalog, [epoch_hour().alias("epoch_hour")]
    )
    # Pre-aggregate by hour because the rollup expands each input row into five.
    hourly_counts = play_counts(plays, "epoch_hour").withColumns(
        calendar_fields(hour_start("epoch_hour"))
    )
    totals = hourly_counts.rollup(*periods).agg(
        expr(f"{len(periods)} - bit_count(grouping_id()) AS depth"),
        expr("sum(play_count) AS play_count"),
    )
    return totals.select("depth", *periods, "play_count")


def audience_cube(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count plays and distinct users for every grouping set of level, weekday and location.

    `rolled_up` is a bitmask of the aggregated dimensions (level = 4, weekday = 2, location = 1), which distinguishes
    subtotals from null values.
    """
    dimensions = ["level", "weekday", "location"]
    plays = weighted_plays(
        events,
        catalog,
        ["level", weekday(event_date()).alias("weekday"), "location", "user_id"],
    )
    cube = play_counts(plays, *dimensions, "user_id").cube(*dimensions)
    totals = cube.agg(
        expr("int(grouping_id()) AS rolled_up"),
        expr("sum(play_count) AS play_count"),
        expr("count(DISTINCT user_id) AS user_count"),
    )
    return totals.select("rolled_up", *dimensions, "play_count", "user_count")


def level_slice(events: DataFrame, catalog: DataFrame, level: str) -> DataFrame:
    """Count plays and distinct users per artist id for one subscription level."""
    plays = weighted_plays(
        events.filter(col("level") == level), catalog, ["user_id"], ["artist_id"]
    )
    return plays.groupBy("artist_id").agg(
        expr("sum(plays) AS play_count"), expr("count(DISTINCT user_id) AS user_count")
    )


def dice(
    events: DataFrame,
    catalog: DataFrame,
    levels: Collection[str],
    weekdays: Collection[int],
    hours: Collection[int],
) -> DataFrame:
    """Count plays by year, month, level and hour for the given levels, weekdays (0 is Sunday) and hours of the day."""
    with_time = events.withColumns({"date": event_date(), "hour": hour_of_day()})
    filtered = with_time.filter(
        col("level").isin(*levels)
        & weekday("date").isin(*weekdays)
        & col("hour").isin(*hours)
    )
    plays = weighted_plays(
        filtered,
        catalog,
        [expr("year(date) year"), expr("month(date) month"), "level", "hour"],
    )
    return play_counts(plays, "year", "month", "level", "hour")


def week_pivot(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pivot play counts to one row per hour of the day and one column per weekday. Hours without plays are omitted."""
    time_columns = [hour_of_day().alias("hour"), weekday(event_date()).alias("weekday")]
    by_hour = weighted_plays(
        events.filter(has_event_time()), catalog, time_columns
    ).groupBy("hour")
    return (
        by_hour.pivot("weekday", list(range(7)))
        .sum("plays")
        .toDF("hour", *WEEKDAY_NAMES)
        .fillna(0)
    )
