"""Reclaim warehouse storage and publish tables for downstream tools.

Both operations delete only folders written by the current application. Folders from earlier runs are reported or raise
an error instead, so a misconfigured path cannot cause data loss.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from playmart.operators.frames import (
    create_small_dataframe,
    run_concurrently,
    union_all,
)
from playmart.plans import dimensions, load, marts
from playmart.quality.audits import distinct_profile
from playmart.schema import (
    LINE_SHIFTS,
    LOG_REJECTS,
    SONG_REJECTS,
    STAR_TABLES,
    WAREHOUSE_TABLES,
    quarantine_of,
)
from playmart.star.reports import compare_table_counts
from playmart.storage.files import Folder
from playmart.storage.table import TableNotFoundError
from playmart.storage.warehouse import Warehouse
from playmart.streaming import counters, ingest, listeners

ALL_TABLES = (
    *WAREHOUSE_TABLES,
    *(LOG_REJECTS, SONG_REJECTS, *map(quarantine_of, STAR_TABLES)),
    *(
        LINE_SHIFTS,
        load.BLANK_LINES,
        load.LOG_FILE_REPORT,
        dimensions.CURRENT_USERS,
        dimensions.LEVEL_HISTORY,
    ),
    *(
        marts.MONTHLY_SONGPLAYS,
        marts.WIDE_PLAYS,
        marts.CLEAN_EVENTS,
        marts.DAILY_PLAYS,
        marts.APPLIED_FILES,
    ),
    *(ingest.CURRENT_SONGS, ingest.UNIQUE_EVENTS),
    *(
        counters.HOURLY_PLAYS,
        counters.HOURLY_PARTIALS,
        counters.DAILY_TOP_SONGS,
        counters.DAILY_PARTIALS,
    ),
    *(
        listeners.USER_LEVELS,
        listeners.SPELLS,
        listeners.REACTIONS,
        listeners.REACTION_EVENTS,
    ),
)


class IncompletePublicationError(RuntimeError):
    """Raised when a published folder's row count does not match its source table."""


def reclaim_storage(warehouse: Warehouse) -> DataFrame:
    """Compact each table's small files and vacuum superseded data. Requires exclusive access to the warehouse.

    Returns:
        One row per table with its row count, the `rows_on_disk` across all remaining files, and file and byte counts
        before and after. `rows_on_disk` exceeds the row count while `Warehouse.unused_folders` still lists folders.
    """
    tables = {
        spec.name: warehouse[spec] for spec in ALL_TABLES if warehouse[spec].exists()
    }
    if not tables:
        raise TableNotFoundError(f"There are no tables at {warehouse.location}")
    usage_before = {name: table.disk_usage() for name, table in tables.items()}
    run_concurrently(
        warehouse.spark, *(table.unite_small_files for table in tables.values())
    )
    warehouse.free()

    usage_df = create_small_dataframe(
        warehouse.spark,
        [
            (name, *usage_before[name], *table.disk_usage())
            for name, table in tables.items()
        ],
        "table_name string, files_before bigint, bytes_before bigint, files_after bigint, bytes_after bigint",
    )
    row_counts_df = compare_table_counts(
        row_count={name: table.read() for name, table in tables.items()},
        rows_on_disk={name: table.read_all_files() for name, table in tables.items()},
    )
    usage_df = usage_df.select(
        "table_name", "files_before", "files_after", "bytes_before", "bytes_after"
    )
    return row_counts_df.join(usage_df, "table_name")


def publish(warehouse: Warehouse, target_dir: str) -> dict[str, DataFrame]:
    """Export the seven tables' current rows as plain Parquet to `target_dir/<table>` and read them back.

    Output previously published by this application is overwritten. Any other conflicting folder raises
    `FileExistsError` before anything is written.
    """
    spark = warehouse.spark
    folder = Folder(warehouse.spark, target_dir)
    table_dfs = warehouse.read()
    if conflicts := [
        name for name in table_dfs if folder.exists(name) and not folder.is_own(name)
    ]:
        raise FileExistsError(
            f"{folder.locate(conflicts[0])} is from an earlier run; delete it or publish elsewhere"
        )

    def publish_table(name: str) -> DataFrame:
        folder.remove_own(name)
        folder.write(name, table_dfs[name])
        return spark.read.parquet(folder.locate(name))

    published_dfs = dict(
        zip(
            table_dfs,
            run_concurrently(
                spark, *(partial(publish_table, name) for name in table_dfs)
            ),
            strict=True,
        )
    )
    if (
        mismatch := compare_table_counts(stored=table_dfs, published=published_dfs)
        .filter("stored != published")
        .first()
    ):
        raise IncompletePublicationError(
            f"{mismatch.table_name} has {mismatch.stored} rows, but {mismatch.published} were published"
        )
    return published_dfs


def describe_publication(published_dfs: dict[str, DataFrame]) -> DataFrame:
    """Return the data type and the row, null and distinct counts of every published column."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_types = create_map(
            *(lit(item) for name_and_type in df.dtypes for item in name_and_type)
        )
        return distinct_profile(name, df).withColumn(
            "column_type", column_types[col("column_name")]
        )

    profile_df = union_all(
        profile_table(name, df) for name, df in published_dfs.items()
    )
    return profile_df.select(
        "table_name",
        "column_name",
        "column_type",
        "row_count",
        "null_count",
        "distinct_count",
    )
