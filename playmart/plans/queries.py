"""Warehouse jobs that run against a dataset directory.

Each job writes to a temporary warehouse on shared storage and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from playmart.operators.frames import create_small_dataframe, union_all
from playmart.plans import load, marts, rebuild, upkeep
from playmart.plans.load import Load
from playmart.schema import (
    ARTISTS,
    LOG_REJECTS,
    SONG_REJECTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
    TableSpec,
    names,
    quarantine_of,
)
from playmart.sources.dataset import Dataset
from playmart.star import reports, staging, tables
from playmart.storage.scratch import scratch_folder
from playmart.storage.warehouse import Warehouse

TRIAL_FOLDERS = ("songs/A/B/", "songs/B/B/")


def _load_history(
    dataset: Dataset, *star_tables: TableSpec, into: Warehouse | None = None
) -> Warehouse:
    """Stage the typed historical data, build the given star tables and return the warehouse."""
    initial_load = Load(into or Warehouse.temporary(dataset.spark))
    initial_load.stage_typed(dataset.events, dataset.catalog)
    initial_load.build_star(only=star_tables)
    return initial_load.warehouse


def _append_delivery(dataset: Dataset, warehouse: Warehouse) -> None:
    append_load = Load(warehouse, mode="append")
    append_load.stage_raw(dataset.log_lines, dataset.song_files, dataset.paths)
    append_load.build_star()


def _load_table(spec: TableSpec, *source_dfs: DataFrame) -> DataFrame:
    warehouse = Warehouse.temporary(source_dfs[0].sparkSession)
    Load(warehouse).fill(spec, *source_dfs)
    return warehouse[spec].read()


def _count_table_rows(
    table_dfs: dict[str, DataFrame], count_column: str = "row_count"
) -> DataFrame:
    return reports.table_counts(table_dfs).selectExpr(
        "table_name", f"row_count AS {count_column}"
    )


def _stage_song_files(files_df: DataFrame) -> DataFrame:
    warehouse = Warehouse.temporary(files_df.sparkSession)
    Load(warehouse, mode="append").stage_songs(files_df)
    return (
        warehouse[STAGING_SONGS]
        .read(extras=True)
        .select("file_path", *STAGING_SONGS.columns)
    )


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw delivery end to end, then return the table row counts and reports."""
    dataset = Dataset(spark, data_dir)
    job = Load(Warehouse.temporary(spark))
    return reports.union_reports(
        load.load_warehouse(job, dataset.log_lines, dataset.song_files, dataset.paths)
    )


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the historical data, rebuild the warehouse and describe its seven empty tables."""
    warehouse = _load_history(Dataset(spark, data_dir))
    rebuild.rebuild(warehouse)
    return rebuild.describe_warehouse(warehouse)


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw log lines and return typed events with their source file, line number and new `event_id`."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    Load(warehouse).stage_events(dataset.log_lines, dataset.paths)
    return (
        warehouse[STAGING_EVENTS]
        .read(extras=True)
        .selectExpr("file_path", "line_no", *STAGING_EVENTS.columns)
    )


def stage_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw song files and return the typed records."""
    return _stage_song_files(Dataset(spark, data_dir).song_files)


def stage_songs_subset(
    spark: SparkSession, data_dir: str, folders: tuple[str, ...] = TRIAL_FOLDERS
) -> DataFrame:
    """Stage only the song files under the given folders, as a trial load."""
    return _stage_song_files(
        staging.filter_by_folders(Dataset(spark, data_dir).song_files, folders)
    )


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log lines that fail validation, with the rejection reason and the offending column."""
    dataset = Dataset(spark, data_dir)
    checked_df = staging.check_log_lines(dataset.log_lines, dataset.paths)
    return Warehouse.temporary(spark).store(
        LOG_REJECTS, staging.select_rejected(checked_df)
    )


def song_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song files that fail validation, with the rejection reason and the offending column."""
    checked_df = staging.check_song_files(Dataset(spark, data_dir).song_files)
    return Warehouse.temporary(spark).store(
        SONG_REJECTS, staging.select_rejected(checked_df)
    )


def strict_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each log file on an all-or-nothing basis and return the per-file report."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    Load(warehouse).stage_events(dataset.log_lines, dataset.paths, whole_files=True)
    return warehouse[load.LOG_FILE_REPORT].read()


def load_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the songplays fact table."""
    dataset = Dataset(spark, data_dir)
    return _load_table(SONGPLAYS, dataset.events, dataset.catalog)


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the users dimension, with one row per event."""
    return _load_table(USERS, Dataset(spark, data_dir).events)


def load_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the songs dimension."""
    return _load_table(SONGS, Dataset(spark, data_dir).catalog)


def load_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the artists dimension."""
    return _load_table(ARTISTS, Dataset(spark, data_dir).catalog)


def load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the time dimension."""
    dataset = Dataset(spark, data_dir)
    return _load_table(
        TIME,
        tables.derive_tables_for_counting(dataset.events, dataset.catalog)[
            SONGPLAYS.name
        ],
    )


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five star tables and count the loaded and quarantined rows of each."""
    warehouse = _load_history(Dataset(spark, data_dir), *STAR_TABLES)
    rejected_dfs = {
        spec.name: warehouse[quarantine_of(spec)].create().read()
        for spec in STAR_TABLES
    }
    return _count_table_rows(warehouse.read(STAR_TABLES)).join(
        _count_table_rows(rejected_dfs, "rejected_count"), "table_name"
    )


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical data and return the row counts and top-N reports."""
    return reports.union_reports(
        load.run_reports(_load_history(Dataset(spark, data_dir), *STAR_TABLES))
    )


def append_second_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts before and after appending the delivery to the historical data without a rebuild."""
    dataset = Dataset(spark, data_dir)
    warehouse = _load_history(dataset, *STAR_TABLES)
    first_counts_df = _count_table_rows(warehouse.read(), "first_count")
    _append_delivery(dataset, warehouse)
    return first_counts_df.join(
        _count_table_rows(warehouse.read(), "second_count"), "table_name"
    )


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure before `songs` is committed, resume the load and report which run wrote each table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    interrupted_load = Load(warehouse, "history")
    interrupted_load.stage_typed(dataset.events, dataset.catalog)
    interrupted_load.build_star(only=[SONGPLAYS, USERS])
    warehouse[SONGS].prepare(tables.songs(warehouse[STAGING_SONGS].read()))

    resumed_load = Load(warehouse, "history")
    resumed_load.stage_typed(dataset.events, dataset.catalog)
    resumed_load.build_star()
    table_runs = [
        (spec.name, resumed_load.written_in_run(spec)) for spec in WAREHOUSE_TABLES
    ]
    table_runs_df = create_small_dataframe(
        spark, table_runs, "table_name string, written_in_run int"
    )
    return _count_table_rows(warehouse.read()).join(table_runs_df, "table_name")


def denormalized_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema into one wide table, then store and return it."""
    dataset = Dataset(spark, data_dir)
    return Warehouse.temporary(spark).store(
        marts.WIDE_PLAYS, tables.wide_plays(dataset.events, dataset.catalog)
    )


def refresh_daily_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical plays by day and song, then incrementally refresh the counts with the delivered logs."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    marts.initialize_daily_plays(warehouse, dataset.events, dataset.catalog)
    return marts.refresh_daily_plays(
        warehouse, dataset.log_lines, dataset.catalog, dataset.paths
    )


def reload_month(
    spark: SparkSession, data_dir: str, year: int = 2025, month: int = 1
) -> DataFrame:
    """Partition plays by month, reload one month from deduplicated events and count each month before and after."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    monthly_table = warehouse[marts.MONTHLY_SONGPLAYS]
    monthly_table.replace(tables.songplays(dataset.events, dataset.catalog))
    before_df = monthly_table.read(extras=True).selectExpr(
        "year", "month", "true AS is_before"
    )
    marts.reload_month(warehouse, dataset.events, dataset.catalog, year, month)
    after_df = monthly_table.read(extras=True).selectExpr(
        "year", "month", "false AS is_before"
    )
    return (
        union_all([before_df, after_df])
        .groupBy("year", "month")
        .agg(
            expr("count_if(is_before) AS rows_before"),
            expr("count_if(NOT is_before) AS rows_after"),
        )
        .withColumn(
            "reloaded", col("year").eqNullSafe(year) & col("month").eqNullSafe(month)
        )
    )


def reclaim_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, rebuild and load twice more, then report the seven tables' disk usage before and after maintenance."""
    dataset = Dataset(spark, data_dir)
    warehouse = _load_history(dataset, *STAR_TABLES)
    rebuild.rebuild(warehouse)
    _append_delivery(dataset, _load_history(dataset, *STAR_TABLES, into=warehouse))
    return upkeep.reclaim_storage(warehouse).filter(
        col("table_name").isin(names(WAREHOUSE_TABLES))
    )


def publish_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the historical data, republish after appending the delivery and profile the published columns."""
    dataset = Dataset(spark, data_dir)
    target_dir = scratch_folder(spark)
    warehouse = _load_history(dataset, *STAR_TABLES)
    upkeep.publish(warehouse, target_dir)
    _append_delivery(dataset, warehouse)
    return upkeep.describe_publication(upkeep.publish(warehouse, target_dir))
