"""Build and refresh the analyst-facing data marts derived from song plays."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from playmart.functions.clock import event_date, has_event_time, in_month
from playmart.operators.frames import union_all
from playmart.operators.joins import lookup_join
from playmart.plans.incremental import checked_events
from playmart.quality.duplicates import first_copies
from playmart.schema import SONGPLAYS, STAGING_EVENTS, TIME, TableSpec, make_fields
from playmart.sources.line_numbers import with_provisional_line_numbers
from playmart.sources.path_list import DEFAULT_PATHS, PathList
from playmart.star import staging, tables
from playmart.star.plays import play_counts, weighted_plays
from playmart.storage.scratch import scratch_scope
from playmart.storage.warehouse import Warehouse

MONTHLY_SONGPLAYS = replace(
    SONGPLAYS,
    name="songplays_by_month",
    partition_by={"year": "year(start_time)", "month": "month(start_time)"},
)

WIDE_PLAYS = TableSpec(
    "wide_plays",
    (
        *SONGPLAYS.fields[:6],
        *make_fields(
            title="string",
            artist_name="string",
            first_name="string",
            last_name="string",
            gender="string",
        ),
        *TIME.fields[1:],
    ),
)

CLEAN_EVENTS = TableSpec(
    "clean_events", (*STAGING_EVENTS.fields, *make_fields(copies="bigint"))
)

DAILY_PLAYS = TableSpec(
    "daily_plays",
    make_fields(play_date="date", song_id="string", play_count="bigint"),
    sort_key=("play_date", "song_id"),
    partition_by={"year": "year(play_date)", "month": "month(play_date)"},
    provenance=make_fields(refresh="int", added_count="bigint"),
)

APPLIED_FILES = TableSpec(
    "daily_plays_files",
    make_fields(file_path="string"),
    partition_by={"refresh": "refresh"},
)


def reload_month(
    warehouse: Warehouse,
    events_df: DataFrame,
    catalog_df: DataFrame,
    year: int,
    month: int,
) -> None:
    """Overwrite one partition of the monthly fact table with plays from that month's deduplicated events.

    Duplicates share a timestamp, so only that month's events are read and compared.
    """
    deduplicated_plays_df = tables.songplays(
        first_copies(events_df.filter(in_month(year, month))), catalog_df
    )
    warehouse[MONTHLY_SONGPLAYS].replace_partitions(
        {(year, month)}, deduplicated_plays_df
    )


def daily_plays(events_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Compute `play_count` by date and song ID."""
    plays_df = weighted_plays(
        events_df.filter(has_event_time()),
        catalog_df,
        [event_date().alias("play_date")],
        ["song_id"],
    )
    return play_counts(plays_df, "play_date", "song_id")


def initialize_daily_plays(
    warehouse: Warehouse, events_df: DataFrame, catalog_df: DataFrame
) -> None:
    """Fully recompute the daily summary and reset the tracking of applied files."""
    warehouse[DAILY_PLAYS].replace(daily_plays(events_df, catalog_df), {"refresh": 0})


def refresh_daily_plays(
    warehouse: Warehouse,
    lines_df: DataFrame,
    catalog_df: DataFrame,
    paths: PathList = DEFAULT_PATHS,
) -> DataFrame:
    """Merge plays from unprocessed log files into the summary, and return it with this run's `added_count`.

    Only month partitions with new plays are rewritten. Each refresh has a sequential ID, and the files in its manifest
    count as applied once the summary is committed with that ID. If a run stops before then, the next run overwrites
    its manifest.
    """
    summary_table = warehouse[DAILY_PLAYS]
    manifest_table = warehouse[APPLIED_FILES].create()
    refresh_id = summary_table.progress("refresh") + 1
    lines_df = with_provisional_line_numbers(lines_df)
    if refresh_id > 1:
        applied_files_df = manifest_table.read(
            partitions={(previous_id,) for previous_id in range(1, refresh_id)}
        )
        lines_df = lookup_join(lines_df, applied_files_df, ["file_path"], "anti")
    manifest_table.replace_partitions(
        {(refresh_id,)},
        lines_df.select("file_path").distinct().withColumn("refresh", lit(refresh_id)),
    )

    with scratch_scope():
        events_df = staging.select_accepted(checked_events(warehouse, lines_df, paths))
        new_counts_df = daily_plays(events_df, catalog_df).withColumn(
            "added_count", col("play_count")
        )
        affected_partitions = summary_table.partitions_of(new_counts_df)
        merged_df = (
            union_all(
                [summary_table.read(partitions=affected_partitions), new_counts_df]
            )
            .groupBy("play_date", "song_id")
            .agg(
                expr("sum(play_count) AS play_count"),
                expr("sum(added_count) AS added_count"),
            )
        )
        summary_table.replace_partitions(
            affected_partitions,
            merged_df.withColumn("refresh", lit(refresh_id)),
            {"refresh": refresh_id},
        )

    added_count_sql = (
        f"coalesce(if(refresh = {refresh_id}, added_count, NULL), 0) AS added_count"
    )
    return summary_table.read(extras=True).selectExpr(
        *DAILY_PLAYS.columns, added_count_sql
    )
