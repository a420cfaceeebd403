"""Full load from folders of JSON files, with per-file reconciliation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, regexp_replace

from playmart.operators.frames import union_all
from playmart.operators.joins import anti_join_after_aggregation
from playmart.plans.load import BLANK_LINES, Load, RejectedInputError
from playmart.schema import (
    LOG_REJECTS,
    SONG_REJECTS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
)
from playmart.sources.json_folders import SourceFolder, tasks_sized_for_parsing
from playmart.sources.path_list import DEFAULT_PATHS, PathList
from playmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ["staged_count", "rejected_count", "blank_count"]


def _find_unread_logs(warehouse: Warehouse, logs: SourceFolder) -> list[str]:
    """Return the non-empty log files with no staged, rejected or blank lines.

    Song files need no such check because each always produces a record.
    """
    output_dfs = (
        warehouse[spec].create().read(extras=True)
        for spec in (STAGING_EVENTS, LOG_REJECTS, BLANK_LINES)
    )
    unmatched = anti_join_after_aggregation(
        logs.files,
        union_all(df.select("file_path") for df in output_dfs),
        ["file_path"],
    )
    return [
        file.file_path
        for file in unmatched.toLocalIterator()
        if logs.size(file.file_path)
    ]


def load_folders(
    load: Load,
    logs: SourceFolder,
    songs: SourceFolder,
    paths: PathList = DEFAULT_PATHS,
    whole_files: bool = False,
) -> None:
    """Stage both sources, check that no file was skipped, and build the star schema."""
    with tasks_sized_for_parsing(load.warehouse.spark):
        load.stage_raw(logs.records(), songs.records(), paths, whole_files)
    if unread_files := _find_unread_logs(load.warehouse, logs):
        message = (
            f"{len(unread_files)} log files gave no line, such as {min(unread_files)}"
        )
        if load.strict:
            raise RejectedInputError(message)
        log.warning(message)
    load.build_star()


def build_file_audit(
    warehouse: Warehouse, logs: SourceFolder, songs: SourceFolder
) -> DataFrame:
    """Return the stored record and play counts for each input file, with paths relative to the source folder."""
    plays = (
        warehouse[SONGPLAYS]
        .read()
        .groupBy(expr("songplay_id AS event_id"))
        .agg(expr("count(*) AS play_count"))
    )
    events = warehouse[STAGING_EVENTS].read(extras=True).join(plays, "event_id", "left")
    audit_inputs = [
        ("logs", logs.files, []),
        ("logs", events, ["1 AS staged_count", "play_count"]),
        ("logs", warehouse[LOG_REJECTS].read(), ["1 AS rejected_count", "line_no"]),
        ("logs", warehouse[BLANK_LINES].read(), ["blank_count"]),
        ("songs", songs.files, []),
        ("songs", warehouse[STAGING_SONGS].read(extras=True), ["1 AS staged_count"]),
        ("songs", warehouse[SONG_REJECTS].read(), ["1 AS rejected_count"]),
    ]
    metrics = union_all(
        df.selectExpr(f"'{source}' AS source", "file_path", *exprs)
        for source, df, exprs in audit_inputs
    )
    audit = metrics.groupBy("source", "file_path").agg(
        *(expr(f"nvl(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS),
        expr("min(line_no) AS first_bad_line"),
        expr("nvl(sum(play_count), 0) AS play_count"),
    )
    return audit.withColumn("file_path", regexp_replace("file_path", "^[^/]*/", ""))
