"""Count listens and plays without building the fact table.

A *listen* is an event with a non-null artist and song. A *play* is a listen joined to a catalog row on exact artist
name and title, so a listen that matches three catalog rows counts as three plays. Duplicate catalog rows are
aggregated into a weight, which avoids join fan-out when a popular song has many duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from playmart.operators.frames import repartition_if_small
from playmart.operators.joins import (
    broadcast_join,
    fits_broadcast,
    lookup_join,
    salted_join,
    prefilter_by_keys,
)
from playmart.storage.scratch import materialize

SONG_KEY = ["artist", "song"]
IS_LISTEN = "artist IS NOT NULL AND song IS NOT NULL"
VARIANT_COUNT_THRESHOLD = 16


def listens(events: DataFrame) -> DataFrame:
    return events.filter(IS_LISTEN)


def keyed_catalog(catalog: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the catalog's join keys, aliased to `artist` and `song`, plus `columns`. Drop rows with a null key."""
    return listens(
        catalog.select(expr("artist_name AS artist"), expr("title AS song"), *columns)
    )


def prefilter_catalog(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Prefilter a large catalog for a small batch of events. The result may still include unmatched rows."""
    return prefilter_by_keys(
        catalog, listens(events).selectExpr("artist AS artist_name", "song AS title")
    )


def count_catalog_copies(catalog: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate `keyed_catalog`, recording each row's number of occurrences in `copies`."""
    keyed = keyed_catalog(catalog, *columns)
    return keyed.groupBy(*keyed.columns).agg(expr("count(*) AS copies"))


def _count_listens(listens_df: DataFrame) -> DataFrame:
    return listens_df.groupBy(*listens_df.columns).agg(expr("count(*) AS listens"))


def _listens_to_plays(matched: DataFrame) -> DataFrame:
    return matched.withColumn("plays", expr("listens * copies")).drop(
        *SONG_KEY, "listens", "copies"
    )


def join_counts_to_rows(
    counts: DataFrame, dimension: DataFrame, on: Sequence[str], source: DataFrame
) -> DataFrame:
    """Join `counts`, with few rows per key, to a catalog or dimension table that may have many rows per key.

    Broadcast `dimension` if it is small; otherwise salt its hot keys. Size and skew are estimated from `source`, which
    holds the same columns before aggregation, so the aggregation runs only once.
    """
    if fits_broadcast(source):
        return broadcast_join(counts, dimension, on)
    return salted_join(dimension, counts, on, sampled=source)


def weighted_plays(
    events: DataFrame,
    catalog: DataFrame,
    of_event: Sequence[Column | str] = (),
    of_song: Sequence[Column | str] = (),
) -> DataFrame:
    """Join listens to the catalog, returning the `of_event` and `of_song` columns and a `plays` weight per row.

    Use for high-cardinality event columns, such as users or dates. Pre-aggregating listens saves little in that case,
    so it is done only if a join key has enough catalog variants to cause significant fan-out.
    """
    listens_df = listens(events).select(*SONG_KEY, *of_event)
    catalog_counts = count_catalog_copies(catalog, *of_song)
    has_high_fanout = (
        of_song
        and not catalog_counts.groupBy(*SONG_KEY)
        .count()
        .filter(f"count > {VARIANT_COUNT_THRESHOLD}")
        .isEmpty()
    )
    listen_counts = (
        repartition_if_small(materialize(_count_listens(listens_df)))
        if has_high_fanout
        else listens_df.withColumn("listens", lit(1))
    )
    ungrouped_catalog = keyed_catalog(catalog, *of_song, expr("1L AS copies"))
    return _listens_to_plays(
        lookup_join(listen_counts, catalog_counts, SONG_KEY, measured=ungrouped_catalog)
    )


def counted_plays(
    events: DataFrame,
    catalog: DataFrame,
    of_event: Sequence[Column | str] = (),
    of_song: Sequence[Column | str] = (),
) -> DataFrame:
    """Like `weighted_plays`, but always pre-aggregate listens. Use for low-cardinality event columns.

    Even the most played song is reduced to a few rows, so only catalog variants can cause join skew.
    """
    listen_counts = _count_listens(listens(events).select(*SONG_KEY, *of_event))
    catalog_counts = count_catalog_copies(catalog, *of_song)
    if not of_song:
        return _listens_to_plays(listen_counts.join(catalog_counts, SONG_KEY))
    return _listens_to_plays(
        join_counts_to_rows(
            listen_counts,
            catalog_counts,
            SONG_KEY,
            keyed_catalog(catalog, *of_song, expr("1L copies")),
        )
    )


def play_counts(plays: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum weighted plays into a `play_count` per group."""
    return plays.groupBy(*keys).agg(expr("sum(plays) AS play_count"))
