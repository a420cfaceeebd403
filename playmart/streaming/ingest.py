"""Streaming ingestion of log lines into staging and the star schema, and of song files into the current catalog."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from playmart.functions.clock import week_partition_sql
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import latest_per_key
from playmart.plans.incremental import catch_up
from playmart.plans.load import TABLES_WITH_QUARANTINE, prepare_events
from playmart.quality.duplicates import first_copies, unknown_events
from playmart.schema import (
    ARTISTS,
    FILE_PROVENANCE_FIELDS,
    LINE_SHIFTS,
    LOG_REJECTS,
    SONG_REJECTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    TableSpec,
    key_buckets,
    quarantine_of,
    make_fields,
)
from playmart.sources.path_list import DEFAULT_PATHS, PathList
from playmart.star import staging
from playmart.storage.scratch import cached, materialize
from playmart.storage.warehouse import Warehouse
from playmart.streaming.micro_batches import MicroBatch, Stream

CURRENT_SONGS = TableSpec(
    "current_songs",
    (
        *STAGING_SONGS.fields,
        *FILE_PROVENANCE_FIELDS,
        *make_fields(version_count="bigint"),
    ),
    sort_key=("song_id",),
    partition_by=key_buckets("song_id"),
    upsert_key=("song_id",),
)

UNIQUE_EVENTS = TableSpec(
    "unique_events", STAGING_EVENTS.fields, partition_by={"week": week_partition_sql()}
)


def _stage_lines(batch: MicroBatch, paths: PathList) -> None:
    if batch.is_pending(STAGING_EVENTS):
        validated_df = staging.check_log_lines(batch.rows, paths)
        pending_commit, invalid_df = prepare_events(
            batch.warehouse, validated_df, progress=batch.progress
        )
        batch.append(LOG_REJECTS, staging.select_rejected(invalid_df))
        batch.warehouse[STAGING_EVENTS].commit(pending_commit)


def staged_events(
    warehouse: Warehouse, lines_df: DataFrame, paths: PathList = DEFAULT_PATHS
) -> Stream:
    """Stage each valid log line exactly once, and quarantine invalid lines."""
    write_batch = partial(_stage_lines, paths=paths)
    return Stream(
        "log_lines",
        warehouse,
        lines_df,
        [STAGING_EVENTS, LOG_REJECTS],
        write_batch,
        [LINE_SHIFTS],
    )


def songplays(
    warehouse: Warehouse, lines_df: DataFrame, paths: PathList = DEFAULT_PATHS
) -> Stream:
    """Stage events like `staged_events`, then join them to the staged songs and incrementally load the star schema.

    The two streams share a checkpoint, so either can resume from the other without staging a line twice.
    """

    def write_batch(batch: MicroBatch) -> None:
        _stage_lines(batch, paths)
        catch_up(warehouse)

    tables = [STAGING_EVENTS, STAGING_SONGS, LOG_REJECTS, SONGPLAYS, TIME]
    side_tables = [
        LINE_SHIFTS,
        USERS,
        SONGS,
        ARTISTS,
        *map(quarantine_of, TABLES_WITH_QUARANTINE),
    ]
    return Stream("log_lines", warehouse, lines_df, tables, write_batch, side_tables)


def summarize_staged_files(warehouse: Warehouse) -> DataFrame:
    """Return the staged and rejected line counts and the event time range for each log file."""
    staged_df = warehouse[STAGING_EVENTS].read(extras=True).select("file_path", "ts")
    lines_df = staged_df.unionByName(
        warehouse[LOG_REJECTS].read().select("file_path", "reason"),
        allowMissingColumns=True,
    )
    return lines_df.groupBy("file_path").agg(
        expr("count_if(reason IS NULL) AS staged_count"),
        expr("count(reason) AS rejected_count"),
        expr("min(ts) AS min_ts"),
        expr("max(ts) AS max_ts"),
    )


def _latest_versions(songs_df: DataFrame) -> DataFrame:
    total_versions = expr("sum(version_count) AS versions")
    latest_df = latest_per_key(
        songs_df, ["song_id"], ["modified_at", "file_path"], total_versions
    )
    return latest_df.drop("version_count").withColumnRenamed(
        "versions", "version_count"
    )


def _store_songs(batch: MicroBatch) -> None:
    with cached(staging.check_song_files(batch.rows)) as validated_df:
        batch.append(SONG_REJECTS, staging.select_rejected(validated_df))
        songs_df = staging.select_accepted(validated_df).withColumn(
            "version_count", lit(1)
        )
        if batch.has_history(CURRENT_SONGS):
            existing_df = batch.history_beside(CURRENT_SONGS, songs_df)
            matched_df = lookup_join(
                existing_df, songs_df.select("song_id").distinct(), ["song_id"], "semi"
            )
            songs_df = songs_df.unionByName(matched_df)
        batch.upsert(CURRENT_SONGS, _latest_versions(songs_df))


def current_songs(warehouse: Warehouse, files: DataFrame) -> Stream:
    """Maintain the latest record per song id by file modification time, regardless of arrival order."""
    return Stream(
        CURRENT_SONGS.name,
        warehouse,
        files,
        [CURRENT_SONGS, SONG_REJECTS],
        _store_songs,
    )


def _store_deduplicated_events(batch: MicroBatch) -> None:
    incoming_df = first_copies(batch.rows)
    if batch.has_history(UNIQUE_EVENTS):
        incoming_df = materialize(incoming_df)
        incoming_df = unknown_events(
            incoming_df, batch.history_beside(UNIQUE_EVENTS, incoming_df)
        )
    batch.append(UNIQUE_EVENTS, incoming_df)


def unique_events(warehouse: Warehouse, events: DataFrame) -> Stream:
    """Deduplicate events, keeping the first occurrence no matter how late its duplicates arrive.

    `dropDuplicates` would keep a second copy of every event in the state store, and shuffle all duplicates of an event
    to one task. Here the target table serves as the state. Duplicates share a timestamp, so a batch is compared only
    with the week partitions it falls in.
    """
    return Stream(
        UNIQUE_EVENTS.name,
        warehouse,
        events,
        [UNIQUE_EVENTS],
        _store_deduplicated_events,
    )
