"""Build the fact and dimension tables. Surrogate keys are added at write time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from playmart.functions.clock import calendar_fields, event_time
from playmart.operators.joins import partial_broadcast_join, lookup_join
from playmart.operators.ranking import latest_per_key
from playmart.schema import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    TableSpec,
)
from playmart.star.plays import SONG_KEY, keyed_catalog, listens, weighted_plays
from playmart.storage.scratch import materialize

PERSONAL_COLUMNS = ["first_name", "last_name", "gender"]


def songplays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the fact table by joining events to the catalog on artist name and title.

    Events are not filtered by page. Duplicate catalog rows produce multiple plays with the same `songplay_id`.
    """
    listens_df = listens(events).select(
        *SONG_KEY,
        expr("event_id AS songplay_id"),
        event_time().alias("start_time"),
        *["user_id", "level", "session_id", "location", "user_agent"],
    )
    return partial_broadcast_join(
        listens_df, keyed_catalog(catalog, "song_id", "artist_id"), SONG_KEY
    ).select(*SONGPLAYS.columns)


def users(events: DataFrame) -> DataFrame:
    """Select the user columns of every event, without deduplication.

    `event_id` is not stored. It is a tiebreaker that lets the pre-write sort split a user's identical rows across
    partitions.
    """
    return events.select("user_id", *PERSONAL_COLUMNS, "level", "event_id")


def songs(catalog: DataFrame) -> DataFrame:
    """Return distinct song records. A song id with conflicting records has multiple rows."""
    return catalog.select(
        "song_id", "title", "artist_id", "year", "duration"
    ).distinct()


def artists(catalog: DataFrame) -> DataFrame:
    """Return distinct artist records, including those with a null id."""
    attribute_exprs = (
        f"artist_{name} AS {name}"
        for name in ["name", "location", "latitude", "longitude"]
    )
    return catalog.selectExpr("artist_id", *attribute_exprs).distinct()


def time(plays: DataFrame) -> DataFrame:
    """Return distinct start times, including null, with their calendar fields."""
    return (
        plays.select("start_time").distinct().withColumns(calendar_fields("start_time"))
    )


def has_required_values_sql(spec: TableSpec) -> str:
    """Return a SQL predicate that checks that the table's required columns are non-null."""
    return (
        " AND ".join(
            f"{column.name} IS NOT NULL"
            for column in spec.supplied_fields
            if column.required
        )
        or "true"
    )


def derive_tables_for_counting(
    events: DataFrame, catalog: DataFrame
) -> dict[str, DataFrame]:
    """Derive the seven tables that a load would produce, for row counts only.

    The fact table keeps only its key and timestamp, with duplicate rows represented by a `copies` weight.
    """
    play_columns = [expr("event_id AS songplay_id"), event_time().alias("start_time")]
    plays = weighted_plays(events, catalog, play_columns).withColumnRenamed(
        "plays", "copies"
    )
    return {
        STAGING_EVENTS.name: events,
        STAGING_SONGS.name: catalog,
        SONGPLAYS.name: plays,
        USERS.name: users(events),
        SONGS.name: songs(catalog),
        ARTISTS.name: artists(catalog).filter(has_required_values_sql(ARTISTS)),
        TIME.name: time(plays).filter(has_required_values_sql(TIME)),
    }


def min_title_per_song(catalog: DataFrame) -> DataFrame:
    """Return the minimum `title` per song id, in code point order."""
    return catalog.groupBy("song_id").agg(expr("min(title) AS title"))


def min_name_per_artist(catalog: DataFrame) -> DataFrame:
    """Return the minimum `artist_name` per artist id, in code point order."""
    return (
        catalog.filter("artist_id IS NOT NULL")
        .groupBy("artist_id")
        .agg(expr("min(artist_name) AS artist_name"))
    )


def _with_min_value(df: DataFrame, key: str, column: str) -> DataFrame:
    """Replace `column` with its minimum per key and deduplicate. Rows with a null key are dropped."""
    other_columns = [name for name in df.columns if name != column]
    min_value = F.min(column).alias(column)
    variants = materialize(
        df.filter(col(key).isNotNull()).groupBy(*other_columns).agg(min_value)
    )
    return lookup_join(
        variants.drop(column), variants.groupBy(key).agg(min_value), [key]
    ).select(*df.columns)


def users_first_level(events: DataFrame) -> DataFrame:
    """Return distinct users with a non-null id, each with their alphabetically first level across all events."""
    return _with_min_value(users(events).drop("event_id"), "user_id", "level")


def songs_first_title(catalog: DataFrame) -> DataFrame:
    """Return the songs dimension with a single title per song id."""
    return _with_min_value(songs(catalog), "song_id", "title")


def artists_first_name(catalog: DataFrame) -> DataFrame:
    """Return the artists dimension with a single name per artist id."""
    return _with_min_value(artists(catalog), "artist_id", "name")


def wide_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Denormalize plays with their song, artist, user and calendar attributes.

    Each dimension is first deduplicated to one row per key to avoid join fan-out. User attributes come from the
    user's latest event.
    """
    user_rows = events.filter("user_id IS NOT NULL").select(
        "user_id", *PERSONAL_COLUMNS, "ts", "event_id"
    )
    latest_users = materialize(
        latest_per_key(user_rows, ["user_id"], ["ts", "event_id"]).drop(
            "ts", "event_id"
        )
    )

    # Join titles and names to the catalog first, so the plays go through two joins instead of four.
    enriched_catalog = keyed_catalog(catalog, "song_id", "artist_id")
    enriched_catalog = lookup_join(
        enriched_catalog, min_title_per_song(catalog), ["song_id"], "left"
    )
    enriched_catalog = materialize(
        lookup_join(
            enriched_catalog, min_name_per_artist(catalog), ["artist_id"], "left"
        )
    )

    listens_df = listens(events).select(
        *SONG_KEY,
        expr("event_id AS songplay_id"),
        event_time().alias("start_time"),
        "user_id",
        "level",
    )
    wide_df = lookup_join(
        lookup_join(listens_df, latest_users, ["user_id"], "left"),
        enriched_catalog,
        SONG_KEY,
        sampled=listens_df,
    )
    play_columns = [
        "songplay_id",
        "start_time",
        "user_id",
        "level",
        "song_id",
        "artist_id",
    ]
    wide_df = wide_df.select(*play_columns, "title", "artist_name", *PERSONAL_COLUMNS)
    return wide_df.withColumns(calendar_fields("start_time"))
