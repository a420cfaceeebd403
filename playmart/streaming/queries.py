"""Streaming queries over a dataset folder.

Each query processes the available files into a temporary warehouse and returns the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from playmart.schema import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS, TableSpec
from playmart.sources.dataset import Dataset
from playmart.storage.warehouse import Warehouse
from playmart.streaming import counters, ingest, listeners
from playmart.streaming.micro_batches import Stream


def _run_and_read_table(spec: TableSpec, stream: Stream) -> DataFrame:
    stream.run()
    return stream.warehouse[spec].read()


def stream_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream log lines into staging and return the staged and rejected counts per file."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    ingest.staged_events(warehouse, dataset.stream("log_lines"), dataset.paths).run()
    return ingest.summarize_staged_files(warehouse)


def stream_song_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each song id in the stream of song files."""
    files_df = Dataset(spark, data_dir).stream("song_files")
    return _run_and_read_table(
        ingest.CURRENT_SONGS, ingest.current_songs(Warehouse.temporary(spark), files_df)
    )


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated events from the stream."""
    events_df = Dataset(spark, data_dir).stream("listen_events")
    return _run_and_read_table(
        ingest.UNIQUE_EVENTS,
        ingest.unique_events(Warehouse.temporary(spark), events_df),
    )


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play count and distinct user count per clock hour and subscription level."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return _run_and_read_table(
        counters.HOURLY_PLAYS,
        counters.hourly_plays(
            warehouse, dataset.stream("listen_events"), dataset.catalog
        ),
    )


def stream_daily_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played songs per day."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    stream = counters.daily_top_songs(
        warehouse, dataset.stream("listen_events"), dataset.catalog
    )
    return _run_and_read_table(counters.DAILY_TOP_SONGS, stream)


def stream_user_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current subscription level."""
    events_df = Dataset(spark, data_dir).stream("listen_events")
    return _run_and_read_table(
        listeners.USER_LEVELS,
        listeners.user_levels(Warehouse.temporary(spark), events_df),
    )


def stream_listening_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's listening spells (gap-based sessions)."""
    events_df = Dataset(spark, data_dir).stream("listen_events")
    return _run_and_read_table(
        listeners.SPELLS,
        listeners.listening_spells(Warehouse.temporary(spark), events_df),
    )


def stream_song_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each like or dislike with the song it is attributed to."""
    events_df = Dataset(spark, data_dir).stream("listen_events")
    return _run_and_read_table(
        listeners.REACTIONS,
        listeners.song_reactions(Warehouse.temporary(spark), events_df),
    )
