"""Query star schema tables, reports and cubes from a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.clock import (
    calendar_fields,
    event_time,
    has_event_time,
    hour_of_day,
)
from playmart.sources.dataset import Dataset
from playmart.star import cubes, reports, tables
from playmart.star.plays import counted_plays

SATURDAY, SUNDAY = 6, 0


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected row count of each of the seven tables after a load."""
    dataset = Dataset(spark, data_dir)
    return reports.expected_counts(dataset.events, dataset.catalog).drop("rank")


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played titles."""
    dataset = Dataset(spark, data_dir)
    catalog = dataset.catalog
    plays = counted_plays(dataset.events, catalog, of_song=["song_id"])
    return reports.top_songs(plays, tables.songs(catalog), catalog=catalog).drop("rank")


def top_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hours of the day with the most plays."""
    dataset = Dataset(spark, data_dir)
    plays = counted_plays(
        dataset.events.filter(has_event_time()),
        dataset.catalog,
        [hour_of_day().alias("hour_of_day")],
    )
    return reports.most_played(plays, "hour_of_day", 5).drop("rank")


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played artist names."""
    dataset = Dataset(spark, data_dir)
    catalog = dataset.catalog
    plays = counted_plays(dataset.events, catalog, of_song=["artist_id"])
    return reports.top_artists(plays, tables.artists(catalog), catalog=catalog).drop(
        "rank"
    )


def top_songs_unique_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played song ids, counting each event once per id."""
    dataset = Dataset(spark, data_dir)
    return reports.top_song_ids(dataset.events, dataset.catalog)


def top_artists_unique_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played artist ids, counting each event once per id."""
    dataset = Dataset(spark, data_dir)
    return reports.top_artist_ids(dataset.events, dataset.catalog)


def users_first_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct users, with one level per user id."""
    return tables.users_first_level(Dataset(spark, data_dir).events)


def songs_first_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct songs, with one title per song id."""
    return tables.songs_first_title(Dataset(spark, data_dir).catalog)


def artists_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct artists, with one name per artist id."""
    return tables.artists_first_name(Dataset(spark, data_dir).catalog)


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's epoch milliseconds and the corresponding warehouse timestamp."""
    return Dataset(spark, data_dir).events.select(
        "event_id", "ts", event_time().alias("start_time")
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar fields for every event, including non-play events, which add no row to `time`."""
    return (
        epoch_to_timestamp(spark, data_dir)
        .drop("ts")
        .withColumns(calendar_fields("start_time"))
    )


def rollup_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up play counts from hourly totals to the grand total."""
    dataset = Dataset(spark, data_dir)
    return cubes.calendar_rollup(dataset.events, dataset.catalog)


def cube_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and distinct users by level, weekday and location, with all subtotals."""
    dataset = Dataset(spark, data_dir)
    return cubes.audience_cube(dataset.events, dataset.catalog)


def slice_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and distinct users by artist at the paid level."""
    dataset = Dataset(spark, data_dir)
    return cubes.level_slice(dataset.events, dataset.catalog, "paid")


def dice_level_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekend evening plays at the free and paid levels, by year, month, level and hour."""
    dataset = Dataset(spark, data_dir)
    return cubes.dice(
        dataset.events,
        dataset.catalog,
        ["free", "paid"],
        [SATURDAY, SUNDAY],
        range(18, 24),
    )


def pivot_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot play counts by hour of the day and day of the week."""
    dataset = Dataset(spark, data_dir)
    return cubes.week_pivot(dataset.events, dataset.catalog)
