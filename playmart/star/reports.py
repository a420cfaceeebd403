"""Row counts and top-N reports.

Reports take plays with a `plays` weight, so the same code works on the stored fact table and the staging tables.
Plays are aggregated to one row per key before joining to a dimension, which avoids skew from popular songs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from playmart.operators.frames import create_small_dataframe, union_all
from playmart.operators.ranking import ranking_order, top_n
from playmart.schema import ARTISTS, SONGPLAYS, SONGS, TIME
from playmart.star.plays import counted_plays, join_counts_to_rows, play_counts
from playmart.star.tables import (
    min_name_per_artist,
    min_title_per_song,
    derive_tables_for_counting,
)

TITLES = {
    "counts": "Rows in each table",
    "top_songs": "Most played songs",
    "top_hours": "Busiest hours of the day",
    "top_artists": "Most played artists",
}


def row_weight(df: DataFrame) -> str:
    """Return the SQL expression for a row's weight: `copies` if that column exists, otherwise 1."""
    return "copies" if "copies" in df.columns else "1"


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` of each table, ranked in input order."""
    return union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            f"nvl(sum({row_weight(df)}), 0) AS row_count",
            f"{rank} AS rank",
        )
        for rank, (name, df) in enumerate(tables.items(), start=1)
    )


def compare_table_counts(**states: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts per `table_name`, with one column per named state. Missing tables count as 0."""
    tagged_rows = union_all(
        df.selectExpr(f"'{name}' AS table_name", f"'{state}' AS state")
        for state, tables in states.items()
        for name, df in tables.items()
    )
    table_names = [
        (name,) for name in {name for tables in states.values() for name in tables}
    ]
    tagged_rows = union_all(
        [
            tagged_rows,
            create_small_dataframe(
                tagged_rows.sparkSession, table_names, "table_name string"
            ),
        ]
    )
    return tagged_rows.groupBy("table_name").agg(
        *(expr(f"count_if(state = '{state}') AS {state}") for state in states)
    )


def expected_counts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the `table_counts` expected after loading these events and songs."""
    tables = derive_tables_for_counting(events, catalog)
    plays_per_second = (
        tables[SONGPLAYS.name].groupBy("start_time").agg(expr("sum(copies) AS copies"))
    )
    # Both counts reference both columns, so Spark can join the events once and reuse the shuffle.
    distinct_times = plays_per_second.withColumn(
        "copies", expr("nvl2(start_time, least(copies, 1), 0)")
    )
    return table_counts(
        tables | {SONGPLAYS.name: plays_per_second, TIME.name: distinct_times}
    )


def most_played(plays: DataFrame, label: str, n: int) -> DataFrame:
    """Return the top `n` values of `label` by plays, with `play_count` and `rank`."""
    return top_n(play_counts(plays, label), ranking_order("play_count", label), n)


def _join_dimension_labels(
    plays: DataFrame,
    dimension: DataFrame,
    source: DataFrame | None,
    key: str,
    label: str,
) -> DataFrame:
    """Join play totals per key to dimension labels. A key with two dimension rows has its plays counted twice."""
    plays_per_key = plays.groupBy(key).agg(expr("sum(plays) AS plays"))
    labels = dimension.selectExpr(key, label)
    return join_counts_to_rows(
        plays_per_key, labels, [key], labels if source is None else source
    )


def top_songs(
    plays: DataFrame, songs: DataFrame, n: int = 10, catalog: DataFrame | None = None
) -> DataFrame:
    """Return the most played titles. Different songs with the same title are counted together.

    If `songs` is derived rather than read from storage, pass its source `catalog`.
    """
    source = None if catalog is None else catalog.select("song_id", "title")
    return most_played(
        _join_dimension_labels(plays, songs, source, "song_id", "title AS song_title"),
        "song_title",
        n,
    )


def top_hours(plays: DataFrame, time: DataFrame, n: int = 5) -> DataFrame:
    """Return the hours of the day with the most plays."""
    plays_per_second = plays.groupBy("start_time").agg(expr("sum(plays) AS plays"))
    return most_played(
        plays_per_second.join(time, "start_time").withColumnRenamed(
            "hour", "hour_of_day"
        ),
        "hour_of_day",
        n,
    )


def top_artists(
    plays: DataFrame, artists: DataFrame, n: int = 10, catalog: DataFrame | None = None
) -> DataFrame:
    """Return the most played artist names. All plays of an artist id are attributed to each of its names.

    If `artists` is derived rather than read from storage, pass its source `catalog`.
    """
    source = None if catalog is None else catalog.select("artist_id", "artist_name")
    return most_played(
        _join_dimension_labels(
            plays, artists, source, "artist_id", "name AS artist_name"
        ),
        "artist_name",
        n,
    )


def _most_played_ids(
    events: DataFrame, catalog: DataFrame, key: str, n: int
) -> DataFrame:
    deduped_catalog = (
        catalog.filter(col(key).isNotNull())
        .select("artist_name", "title", key)
        .distinct()
    )
    return broadcast(
        most_played(counted_plays(events, deduped_catalog, of_song=[key]), key, n)
    )


def top_song_ids(events: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """Return the song ids with the most matching events, ignoring duplicate catalog rows."""
    ranked_songs = min_title_per_song(catalog).join(
        _most_played_ids(events, catalog, "song_id", n), "song_id"
    )
    return ranked_songs.selectExpr(
        "rank", "song_id", "title AS song_title", "play_count"
    )


def top_artist_ids(events: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """Return the artist ids with the most matching events. Name and location variants do not inflate the counts."""
    ranked_artists = min_name_per_artist(catalog).join(
        _most_played_ids(events, catalog, "artist_id", n), "artist_id"
    )
    return ranked_artists.select("rank", "artist_id", "artist_name", "play_count")


def build_all_reports(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build reports from the seven stored tables, keyed by section. Each has a label, a value and a `rank` column."""
    plays = tables[SONGPLAYS.name].withColumn("plays", lit(1))
    return {
        "counts": table_counts(tables),
        "top_songs": top_songs(plays, tables[SONGS.name]),
        "top_hours": top_hours(plays, tables[TIME.name]),
        "top_artists": top_artists(plays, tables[ARTISTS.name]),
    }


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports into one DataFrame with `section`, `position`, `label` and `value` columns."""
    return union_all(
        report.toDF("label", "value", "position").selectExpr(
            f"'{section}' AS section", "position", "string(label) AS label", "value"
        )
        for section, report in reports.items()
    )
