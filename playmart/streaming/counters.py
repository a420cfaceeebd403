"""Streaming hourly and daily play counts.

Distinct user counts and rankings cannot be updated incrementally from their previous values. Each stream therefore
also stores partial aggregates, and recomputes only the hours or days affected by a micro-batch, however old they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.functions.clock import (
    epoch_hour,
    has_event_time,
    hour_start,
    week_partition_sql,
)
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import ranking_order, top_n_per_group
from playmart.plans.marts import daily_plays
from playmart.schema import TableSpec, make_fields
from playmart.star.plays import (
    SONG_KEY,
    prefilter_catalog,
    listens,
    play_counts,
    weighted_plays,
)
from playmart.storage.scratch import cached
from playmart.storage.warehouse import Warehouse
from playmart.streaming.micro_batches import MicroBatch, Stream

HOURLY_PLAYS = TableSpec(
    "hourly_plays",
    make_fields(
        hour_start="timestamp_ntz",
        level="string",
        play_count="bigint",
        user_count="bigint",
    ),
    upsert_key=("hour_start", "level"),
)
HOURLY_PARTIALS = TableSpec(
    "hourly_plays_partials",
    make_fields(hour="bigint", level="string", user_id="bigint", play_count="bigint"),
    partition_by={"week": week_partition_sql("hour", per_day=24)},
)

DAILY_TOP_SONGS = TableSpec(
    "daily_top_songs",
    make_fields(play_date="date", rank="int", song_id="string", play_count="bigint"),
    upsert_key=("play_date", "rank"),
)
DAILY_PARTIALS = TableSpec(
    "daily_top_songs_partials",
    make_fields(play_date="date", song_id="string", play_count="bigint"),
    partition_by={"week": week_partition_sql("unix_date(play_date)", per_day=1)},
)


def _update_periods(
    batch: MicroBatch,
    new_counts_df: DataFrame,
    period_col: str,
    partials_spec: TableSpec,
    results_spec: TableSpec,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    with cached(new_counts_df):
        counts_df = new_counts_df
        if batch.has_history(partials_spec):
            existing_df = batch.history_beside(partials_spec, new_counts_df)
            counts_df = new_counts_df.unionByName(
                lookup_join(
                    existing_df,
                    new_counts_df.select(period_col).distinct(),
                    [period_col],
                    "semi",
                )
            )
        # Write results first to avoid double counting: if they are pending on a retry, so are the batch's partials.
        batch.upsert(results_spec, aggregate(counts_df))
        batch.append(partials_spec, new_counts_df)


def hourly_plays(warehouse: Warehouse, events: DataFrame, catalog: DataFrame) -> Stream:
    """Maintain the play count and exact distinct user count per clock hour and subscription level."""

    def aggregate_by_hour(counts_df: DataFrame) -> DataFrame:
        grouped = counts_df.groupBy(hour_start("hour").alias("hour_start"), "level")
        return grouped.agg(
            expr("sum(play_count) AS play_count"),
            expr("count(DISTINCT user_id) AS user_count"),
        )

    def write_batch(batch: MicroBatch) -> None:
        grain = ["hour", "level", "user_id"]
        new_counts_df = play_counts(
            weighted_plays(batch.rows, prefilter_catalog(batch.rows, catalog), grain),
            *grain,
        )
        _update_periods(
            batch,
            new_counts_df,
            "hour",
            HOURLY_PARTIALS,
            HOURLY_PLAYS,
            aggregate_by_hour,
        )

    listens_df = (
        listens(events)
        .filter(has_event_time())
        .select(*SONG_KEY, epoch_hour().alias("hour"), "level", "user_id")
    )
    return Stream(
        HOURLY_PLAYS.name,
        warehouse,
        listens_df,
        [HOURLY_PLAYS, HOURLY_PARTIALS],
        write_batch,
    )


def daily_top_songs(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame, size: int = 10
) -> Stream:
    """Maintain the top `size` songs per day. A song that drops out and re-enters keeps its full play count."""

    def rank_songs(counts_df: DataFrame) -> DataFrame:
        totals_df = counts_df.groupBy("play_date", "song_id").agg(
            expr("sum(play_count) AS play_count")
        )
        return top_n_per_group(
            totals_df, ["play_date"], ranking_order("play_count", "song_id"), size
        )

    def write_batch(batch: MicroBatch) -> None:
        new_counts_df = daily_plays(batch.rows, prefilter_catalog(batch.rows, catalog))
        _update_periods(
            batch,
            new_counts_df,
            "play_date",
            DAILY_PARTIALS,
            DAILY_TOP_SONGS,
            rank_songs,
        )

    listens_df = listens(events).select(*SONG_KEY, "ts")
    return Stream(
        DAILY_TOP_SONGS.name,
        warehouse,
        listens_df,
        [DAILY_TOP_SONGS, DAILY_PARTIALS],
        write_batch,
    )
