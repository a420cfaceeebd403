"""Full load: ingest raw JSON into two staging tables, then build the star schema from them."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.operators.frames import run_concurrently
from playmart.operators.joins import lookup_join
from playmart.schema import (
    ARTISTS,
    LINE_SHIFTS,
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
    quarantine_of,
    make_fields,
)
from playmart.sources import line_numbers
from playmart.sources.path_list import DEFAULT_PATHS, PathList
from playmart.star import reports, staging, tables
from playmart.storage.scratch import materialize
from playmart.storage.table import Commit, Progress
from playmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

Mode = Literal["replace", "append"]

LOG_FILE_REPORT = TableSpec(
    "log_file_report",
    make_fields(
        file_path="string",
        line_count="bigint",
        bad_lines="bigint",
        first_bad_line="bigint",
        loaded="boolean",
        rows_loaded="bigint",
    ),
)

BLANK_LINES = TableSpec(
    "log_blank_lines", make_fields(file_path="string", blank_count="bigint")
)

# Maps each star table to its transform function and the source tables that the transform reads.
DERIVATIONS: dict[str, tuple[Callable[..., DataFrame], tuple[TableSpec, ...]]] = {
    SONGPLAYS.name: (tables.songplays, (STAGING_EVENTS, STAGING_SONGS)),
    USERS.name: (tables.users, (STAGING_EVENTS,)),
    SONGS.name: (tables.songs, (STAGING_SONGS,)),
    ARTISTS.name: (tables.artists, (STAGING_SONGS,)),
    TIME.name: (tables.time, (SONGPLAYS,)),
}
# These tables require a column that is nullable in their source. The others' NOT NULL checks happen in staging.
TABLES_WITH_QUARANTINE = (ARTISTS, TIME)


class RejectedInputError(ValueError):
    """Raised when a strict load encounters records that cannot be staged."""


def build_file_report(checked_df: DataFrame) -> DataFrame:
    """Summarize each log file's rejected lines and the number of rows an all-or-nothing load stages from it."""
    file_stats_df = checked_df.groupBy("file_path").agg(
        expr("count(*) AS line_count"),
        expr(f"count_if({staging.IS_REJECTED}) AS bad_lines"),
        expr(f"min(line_no) FILTER (WHERE {staging.IS_REJECTED}) AS first_bad_line"),
        expr(f"count_if({staging.IS_ACCEPTED}) AS good_lines"),
    )
    status_exprs = [
        "bad_lines = 0 AS loaded",
        "if(bad_lines = 0, good_lines, 0) AS rows_loaded",
    ]
    return file_stats_df.selectExpr("* EXCEPT (good_lines)", *status_exprs)


def prepare_events(
    warehouse: Warehouse,
    checked_df: DataFrame,
    mode: Mode = "append",
    progress: Progress | None = None,
) -> tuple[Commit, DataFrame]:
    """Write checked log lines in one pass. Return the pending commit of accepted lines and the remaining lines."""
    events_table = warehouse[STAGING_EVENTS]
    pending_commit, excluded_df = events_table.prepare_sifted(
        checked_df, staging.IS_ACCEPTED, mode, progress
    )
    if not line_numbers.has_provisional_line_numbers(checked_df):
        return pending_commit, excluded_df
    offsets_df = materialize(
        line_numbers.compute_block_offsets(
            events_table.read_written(pending_commit), excluded_df
        )
    )
    warehouse[LINE_SHIFTS].append(offsets_df)
    return pending_commit, line_numbers.apply_block_offsets(excluded_df, offsets_df)


def with_resolved_line_numbers(warehouse: Warehouse, events_df: DataFrame) -> DataFrame:
    """Resolve the actual `line_no` of staged events that were read with their provenance columns."""
    offsets_table = warehouse[LINE_SHIFTS]
    return (
        line_numbers.apply_block_offsets(events_df, offsets_table.read())
        if offsets_table.exists()
        else events_df
    )


class Load:
    """A resumable warehouse load that commits each table independently.

    Each commit records the load's name, so a load restarted under the same name skips the tables it already committed
    and writes only the rest.

    Args:
        name: Identifies the load across restarts. If omitted, a new load is started.
        mode: `replace` overwrites each table. `append` keeps existing rows and adds the full result over all staged
            rows, which duplicates earlier rows; use `plans.incremental` to add only new ones.
        strict: Fail before staging a source that has any rejected record.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str | None = None,
        mode: Mode = "replace",
        strict: bool = False,
    ):
        if mode not in ("replace", "append"):
            raise ValueError(f"Unknown load mode: {mode!r}")
        self.warehouse = warehouse
        self.name = name or uuid.uuid4().hex[:12]
        self.mode = mode
        self.strict = strict
        self._writer = f"load:{self.name}"
        self.run = 1 + max(map(self.written_in_run, WAREHOUSE_TABLES))

    def written_in_run(self, spec: TableSpec) -> int:
        """Return the 1-based run of this load that committed the table, or 0 if none has yet."""
        return self.warehouse[spec].progress(self._writer)

    def write(
        self, spec: TableSpec, df: DataFrame, source_versions: Progress | None = None
    ) -> None:
        """Commit rows to a table, unless this load has already committed it."""
        if not self.written_in_run(spec):
            self._commit(
                spec,
                self.warehouse[spec].prepare(
                    df, self.mode, self._progress(source_versions)
                ),
            )

    def stage_events(
        self,
        lines_df: DataFrame,
        paths: PathList = DEFAULT_PATHS,
        whole_files: bool = False,
    ) -> None:
        """Stage log lines and quarantine invalid ones. With `whole_files`, skip any file that has an invalid line."""
        if self.written_in_run(STAGING_EVENTS):
            return
        checked_df = staging.check_log_lines(lines_df, paths)
        if whole_files:
            resolved_df = line_numbers.resolve_line_numbers(checked_df)
            self._set_aside(
                resolved_df, line_numbers.has_provisional_line_numbers(checked_df)
            )
            self._stage_clean_files(resolved_df)
        else:
            pending_commit, excluded_df = prepare_events(
                self.warehouse, checked_df, self.mode, self._progress()
            )
            self._set_aside(
                excluded_df, line_numbers.has_provisional_line_numbers(checked_df)
            )
            self._commit(STAGING_EVENTS, pending_commit)

    def stage_songs(self, files_df: DataFrame) -> None:
        """Stage song files and quarantine invalid ones."""
        if not self.written_in_run(STAGING_SONGS):
            table = self.warehouse[STAGING_SONGS]
            checked_df = staging.check_song_files(files_df)
            pending_commit, excluded_df = table.prepare_sifted(
                checked_df, staging.IS_ACCEPTED, self.mode, self._progress()
            )
            self._quarantine(
                SONG_REJECTS, staging.select_rejected(excluded_df), STAGING_SONGS
            )
            self._commit(STAGING_SONGS, pending_commit)

    def stage_raw(
        self,
        lines_df: DataFrame,
        files_df: DataFrame,
        paths: PathList = DEFAULT_PATHS,
        whole_files: bool = False,
    ) -> None:
        """Load both staging tables from raw JSON."""
        run_concurrently(
            self.warehouse.spark,
            partial(self.stage_events, lines_df, paths, whole_files),
            partial(self.stage_songs, files_df),
        )

    def stage_typed(self, events_df: DataFrame, catalog_df: DataFrame) -> None:
        """Load both staging tables from rows that are already typed, such as a historical export."""
        run_concurrently(
            self.warehouse.spark,
            partial(self.write, STAGING_EVENTS, events_df),
            partial(self.write, STAGING_SONGS, catalog_df),
        )

    def fill(
        self,
        spec: TableSpec,
        *source_dfs: DataFrame,
        source_versions: Progress | None = None,
    ) -> None:
        """Write one star table from the given sources, quarantining rows that are missing a required value."""
        transform, _ = DERIVATIONS[spec.name]
        if spec not in TABLES_WITH_QUARANTINE:
            self.write(spec, transform(*source_dfs), source_versions)
        elif not self.written_in_run(spec):
            table = self.warehouse[spec]
            progress = self._progress(source_versions)
            pending_commit, rejected_df = table.prepare_sifted(
                transform(*source_dfs),
                tables.has_required_values_sql(spec),
                self.mode,
                progress,
            )
            self._write_beside(quarantine_of(spec), rejected_df, spec)
            self._commit(spec, pending_commit)

    def build_star(self, only: Collection[TableSpec] = STAR_TABLES) -> None:
        """Write the star tables from the stored staging tables, and `time` from the stored fact table."""

        def build_in_order(*specs: TableSpec) -> None:
            for spec in specs:
                if spec in only and not self.written_in_run(spec):
                    self._build(spec)

        dependency_chains = [(SONGPLAYS, TIME), (USERS,), (SONGS,), (ARTISTS,)]
        run_concurrently(
            self.warehouse.spark,
            *(partial(build_in_order, *chain) for chain in dependency_chains),
        )

    def _build(self, spec: TableSpec) -> None:
        _, source_specs = DERIVATIONS[spec.name]
        versions = {
            source.name: self.warehouse[source].version() for source in source_specs
        }
        source_dfs = [
            self.warehouse[source].read(version=versions[source.name])
            for source in source_specs
        ]
        self.fill(spec, *source_dfs, source_versions=versions)

    def _progress(self, source_versions: Progress | None = None) -> Progress:
        return {self._writer: self.run, **(source_versions or {})}

    def _commit(self, spec: TableSpec, pending_commit: Commit) -> None:
        self.warehouse[spec].commit(pending_commit)
        log.info(
            "Load %s committed %s as version %d",
            self.name,
            spec.name,
            pending_commit.version,
        )

    def _write_beside(
        self, spec: TableSpec, df: DataFrame, parent_spec: TableSpec
    ) -> None:
        """Commit the rejected rows or report associated with the next version of the `parent_spec` table.

        The write is tracked for that version only, so a load that reuses its name after a rebuild writes them again.
        """
        table = self.warehouse[spec]
        parent_version = self.warehouse[parent_spec].version() + 1
        if self.mode == "replace" or table.progress(self._writer) != parent_version:
            self._commit(
                spec, table.prepare(df, self.mode, {self._writer: parent_version})
            )

    def _set_aside(self, lines_df: DataFrame, from_files: bool) -> None:
        """Quarantine invalid lines. For file sources, also count blank lines so that every line is accounted for."""
        self._quarantine(LOG_REJECTS, staging.select_rejected(lines_df), STAGING_EVENTS)
        if from_files:
            blanks_df = (
                lines_df.filter("reason = 'blank'")
                .groupBy("file_path")
                .agg(expr("count(*) AS blank_count"))
            )
            self._write_beside(BLANK_LINES, blanks_df, STAGING_EVENTS)

    def _stage_clean_files(self, checked_df: DataFrame) -> None:
        report_df = materialize(build_file_report(checked_df))
        self._write_beside(LOG_FILE_REPORT, report_df, STAGING_EVENTS)
        bad_files_df = report_df.filter("NOT loaded").select("file_path")
        self.write(
            STAGING_EVENTS,
            lookup_join(
                staging.select_accepted(checked_df), bad_files_df, ["file_path"], "anti"
            ),
        )

    def _quarantine(
        self, spec: TableSpec, rejected_df: DataFrame, parent_spec: TableSpec
    ) -> None:
        if self.strict and (rejected_count := rejected_df.count()):
            # Don't record this under the load's name: once the input is fixed, the same load must validate it again.
            self.warehouse[spec].append(rejected_df)
            raise RejectedInputError(
                f"{rejected_count} records cannot be staged; the table {spec.name} says why"
            )
        self._write_beside(spec, rejected_df, parent_spec)


def run_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the row counts and the three top-N reports for a loaded warehouse, keyed by label."""
    return reports.build_all_reports(warehouse.read())


def load_warehouse(
    load: Load,
    lines_df: DataFrame,
    files_df: DataFrame,
    paths: PathList = DEFAULT_PATHS,
    whole_files: bool = False,
) -> dict[str, DataFrame]:
    """Stage a raw delivery, build the star schema and return reports on the stored tables."""
    load.stage_raw(lines_df, files_df, paths, whole_files)
    load.build_star()
    return run_reports(load.warehouse)
