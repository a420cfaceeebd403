"""The `playmart` command: build, load, update and query a warehouse of song plays."""

from __future__ import annotations

import argparse
import configparser
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from playmart.analyses import ANALYSES, analyze, dataset_jobs
from playmart.plans import corrections, folders, incremental, load, rebuild, upkeep
from playmart.quality import audits
from playmart.schema import WAREHOUSE_TABLES
from playmart.session import build_session
from playmart.sources import json_folders, path_list
from playmart.star import reports
from playmart.storage.scratch import materialize
from playmart.storage.table import (
    ConcurrentWriteError,
    TableNotFoundError,
    TableReplacedError,
)
from playmart.storage.warehouse import Warehouse
from playmart.streaming import ingest

LOCATIONS = {
    "warehouse": "folder of the warehouse tables",
    "logs": "folder of the JSON activity logs, at any depth",
    "songs": "folder of the JSON song files, at any depth",
    "log_paths": "file that lists the JSON path of each logged column (default: the column names in camel case)",
    "data": "folder of the Parquet inputs listen_events, song_catalog, log_lines, log_paths and song_files",
}


class ReferentialIntegrityError(Exception):
    """The fact table references keys that are missing from a dimension."""


class IncompleteErasureError(Exception):
    """Superseded files may still contain erased rows and must be deleted by their owner."""


EXPECTED_FAILURES = (
    *(
        FileNotFoundError,
        FileExistsError,
        TableNotFoundError,
        TableReplacedError,
        ConcurrentWriteError,
    ),
    *(
        ReferentialIntegrityError,
        IncompleteErasureError,
        load.RejectedInputError,
        upkeep.IncompletePublicationError,
    ),
)


def _load_log_paths(
    warehouse: Warehouse, options: argparse.Namespace
) -> path_list.PathList:
    return (
        path_list.from_file(warehouse.spark, options.log_paths)
        if options.log_paths
        else path_list.DEFAULT_PATHS
    )


def _print_reports(sections: Mapping[str, DataFrame]) -> None:
    for section, report in sections.items():
        print(reports.TITLES[section])
        report.orderBy("rank").drop("rank").show(truncate=False)


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _rebuild(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Drop the seven tables and recreate them empty."""
    rebuild.rebuild(warehouse)


def _load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Stage the logs and song files, build the star schema and print the reports."""
    logs = json_folders.SourceFolder(warehouse.spark, options.logs, options.log_folders)
    songs = json_folders.SourceFolder(
        warehouse.spark, options.songs, options.song_folders, one_record_per_file=True
    )
    job = load.Load(warehouse, options.name, options.mode, options.strict)
    folders.load_folders(
        job, logs, songs, _load_log_paths(warehouse, options), options.whole_files
    )
    if options.ledger:
        folders.build_file_audit(warehouse, logs, songs).write.parquet(options.ledger)
    _print_reports(load.run_reports(warehouse))


def _build(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rebuild the five star schema tables from the staging tables."""
    load.Load(warehouse).build_star()


def _update(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Incrementally load new songs and events, and the resulting plays, into an existing warehouse."""
    log_lines = json_folders.read_log_lines(
        warehouse.spark, options.logs, options.log_folders
    )
    if options.songs:
        song_files = json_folders.read_song_files(
            warehouse.spark, options.songs, options.song_folders
        )
        print(
            f"Plays recovered by new songs: {incremental.backfill_songs(warehouse, song_files).count()}"
        )
    print(
        f"Plays of new events: {incremental.append_new_events(warehouse, log_lines, _load_log_paths(warehouse, options)).count()}"
    )


def _apply(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge the song files, add the new events, correct earlier plays to match, and print what changed."""
    log_lines = json_folders.read_log_lines(
        warehouse.spark, options.logs, options.log_folders
    )
    song_files = json_folders.read_song_files(
        warehouse.spark, options.songs, options.song_folders
    )
    corrections.apply_delivery(
        warehouse, log_lines, song_files, _load_log_paths(warehouse, options)
    ).show(truncate=False)


def _replay(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Reload records quarantined only for oversized text, truncating it to fit."""
    _output_result(
        corrections.replay_rejects(warehouse, _load_log_paths(warehouse, options)),
        options,
    )


def _erase(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Erase users from the seven tables, and list the folders that must be deleted to complete the erasure."""
    corrections.erase_users(
        warehouse, warehouse.spark.read.parquet(options.users)
    ).show(truncate=False)
    if stale_folders := warehouse.unused_folders(WAREHOUSE_TABLES):
        print(*stale_folders, sep="\n")
        raise IncompleteErasureError(
            "The folders above are from earlier runs and may hold erased rows; delete them"
        )


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load each log file once as it arrives, and keep the star schema up to date."""
    log_lines = json_folders.stream_log_lines(warehouse.spark, options.logs)
    stream = ingest.songplays(warehouse, log_lines, _load_log_paths(warehouse, options))
    replace(stream, name=options.name or stream.name).start(
        options.every
    ).awaitTermination()


def _report(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Print the row counts and the top songs, hours and artists."""
    _print_reports(load.run_reports(warehouse))


def _check(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Print a referential integrity audit for each dimension, and fail if any play has an orphaned key."""
    audit = materialize(audits.orphan_audit(warehouse.read()))
    audit.show()
    if not audit.filter("orphan_plays > 0").isEmpty():
        raise ReferentialIntegrityError(
            "Some plays are missing from a dimension; `playmart build` repairs that"
        )


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run Spark SQL over the seven tables."""
    warehouse.create_views()
    _output_result(warehouse.spark.sql(options.statement), options)


def _analyze(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run an audit, an analysis or a model on the staged events and songs."""
    _output_result(analyze(warehouse, options.analysis, options.cutoff), options)


def _run(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run any job on a folder of Parquet inputs. The tables that it stores are temporary."""
    _output_result(dataset_jobs()[options.name](warehouse.spark, options.data), options)


def _publish(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Write the current rows of the seven tables as plain Parquet folders that any tool can read."""
    upkeep.publish(warehouse, options.output)


def _reclaim(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Compact the small files of all tables, and list the folders that can then be deleted."""
    upkeep.reclaim_storage(warehouse)
    for folder in warehouse.unused_folders():
        print(folder)


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Compact small writes in the seven tables, and list the folders that can be deleted across all tables."""
    for spec in WAREHOUSE_TABLES:
        warehouse[spec].compact(options.above, recent_only=not options.whole)
    for folder in warehouse.unused_folders():
        print(folder)


def _flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playmart", description="A star-schema warehouse of song plays on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        job: Callable,
        required: Sequence[str] = ("warehouse",),
        optional: Sequence[str] = (),
    ):
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, needs=required)
        subparser.add_argument(
            "--config", help="INI file with the sections [locations] and [spark]"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        for location in [*required, *optional]:
            subparser.add_argument(_flag(location), help=LOCATIONS[location])
        return subparser

    add_command("rebuild", _rebuild)

    load_cmd = add_command(
        "load", _load, required=["warehouse", "logs", "songs"], optional=["log_paths"]
    )
    load_cmd.add_argument(
        "--mode",
        choices=["replace", "append"],
        default="replace",
        help="what becomes of stored rows",
    )
    load_cmd.add_argument(
        "--name", help="start a stopped load again under its name to finish it"
    )
    load_cmd.add_argument(
        "--strict", action="store_true", help="fail if any record is rejected"
    )
    load_cmd.add_argument(
        "--whole-files",
        action="store_true",
        help="hold back every log file that has a bad line",
    )
    load_cmd.add_argument(
        "--ledger", help="write what became of each file to this new Parquet folder"
    )

    add_command("build", _build)

    update_cmd = add_command(
        "update",
        _update,
        required=["warehouse", "logs"],
        optional=["songs", "log_paths"],
    )
    apply_cmd = add_command(
        "apply", _apply, required=["warehouse", "logs", "songs"], optional=["log_paths"]
    )
    for cmd in (load_cmd, update_cmd, apply_cmd):
        cmd.add_argument(
            "--log-folders",
            nargs="+",
            help="read only these subfolders, such as 2025/03",
        )
        cmd.add_argument(
            "--song-folders", nargs="+", help="read only these subfolders, such as A/B"
        )

    stream_cmd = add_command(
        "stream", _stream, required=["warehouse", "logs"], optional=["log_paths"]
    )
    stream_cmd.add_argument(
        "--every",
        help="keep running and look for files this often, such as '5 minutes'",
    )
    stream_cmd.add_argument(
        "--name", help="a new name reads all files again, as is needed after a rebuild"
    )

    add_command("report", _report)
    add_command("check", _check)

    sql_cmd = add_command("sql", _sql)
    sql_cmd.add_argument("statement")

    analyze_cmd = add_command("analyze", _analyze)
    analyze_cmd.add_argument(
        "analysis", choices=ANALYSES, metavar="analysis", help=", ".join(ANALYSES)
    )
    today = datetime.now(timezone.utc).date()
    analyze_cmd.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        default=today,
        help="first date to predict (today)",
    )

    run_cmd = add_command("run", _run, required=["data"])
    run_cmd.add_argument(
        "name",
        choices=dataset_jobs(),
        metavar="name",
        help="one of the jobs in docs/jobs.md",
    )

    add_command("erase", _erase).add_argument(
        "users", help="a Parquet table with the column user_id"
    )
    replay_cmd = add_command("replay", _replay, optional=["log_paths"])

    for cmd in (sql_cmd, analyze_cmd, run_cmd, replay_cmd):
        cmd.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        cmd.add_argument(
            "--rows", type=int, default=20, help="rows to print if there is no --output"
        )

    add_command("reclaim", _reclaim)
    add_command("publish", _publish).add_argument(
        "--output", required=True, help="a new folder for the tables"
    )

    compact_cmd = add_command("compact", _compact)
    compact_cmd.add_argument(
        "--whole", action="store_true", help="rewrite the large old files too"
    )
    compact_cmd.add_argument(
        "--above",
        type=int,
        default=16,
        help="leave tables of up to this many writes as they are",
    )
    return parser


def _read_config(path: str | None) -> tuple[dict[str, str], dict[str, str]]:
    config = configparser.ConfigParser(interpolation=None)
    config.optionxform = str
    config.read_dict({"locations": {}, "spark": {}})
    if path:
        with open(path, encoding="utf-8") as file:
            config.read_file(file)
    return dict(config["locations"]), dict(config["spark"])


def main(argv: Sequence[str] | None = None) -> int:
    parser = _parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    try:
        locations, spark_conf = _read_config(options.config)
        for name in LOCATIONS:
            setattr(options, name, getattr(options, name, None) or locations.get(name))
        if missing := [
            _flag(name) for name in options.needs if not getattr(options, name)
        ]:
            parser.error(
                f"give {' and '.join(missing)} here or under [locations] in the --config file"
            )
        spark = build_session(options.master, spark_conf)
        options.job(
            (
                Warehouse(spark, options.warehouse)
                if options.warehouse
                else Warehouse.temporary(spark)
            ),
            options,
        )
    except EXPECTED_FAILURES as error:
        print(f"playmart: {error}", file=sys.stderr)
        return 1
    return 0
