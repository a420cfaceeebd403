"""Test raw JSON ingestion from nested folders. All records, including malformed ones, are synthetic test data."""

import gzip
import os
import zlib
from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql import DataFrameReader

from playmart.plans.folders import build_file_audit, load_folders
from playmart.plans.load import Load, RejectedInputError, with_resolved_line_numbers
from playmart.schema import LOG_REJECTS, SONG_REJECTS, STAGING_EVENTS
from playmart.sources import hidden_files, json_folders
from playmart.sources.line_numbers import resolve_line_numbers
from playmart.storage import scratch
from playmart.storage.files import Folder
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    physical_plan,
    settings,
    write_files,
)


def test_log_lines_keep_file_path_and_line_number(spark, tmp_path):
    contents = {"2025/03/one.json": "a\r\n\nb\rc", "2025/04/deep/t wo+.json": "d\n"}
    root = write_files(tmp_path / "a b+c%20" / "logs", contents)
    with gzip.open(f"{root}/packed.json.gz", "wt") as gzip_file:
        gzip_file.write("e\nf\n")
    expected = [
        *[
            ("logs/2025/03/one.json", 1, "a\r"),
            ("logs/2025/03/one.json", 2, ""),
            ("logs/2025/03/one.json", 3, "b\rc"),
        ],
        *[
            ("logs/2025/04/deep/t wo+.json", 1, "d"),
            ("logs/packed.json.gz", 1, "e"),
            ("logs/packed.json.gz", 2, "f"),
        ],
    ]
    assert_same_rows(
        resolve_line_numbers(json_folders.read_log_lines(spark, root)).select(
            "file_path", "line_no", "line"
        ),
        expected,
    )


@pytest.mark.parametrize("joins", [{}, NO_BROADCASTS], ids=["broadcast", "shuffle"])
def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, joins):
    text = "".join(f"{number}{' ' * (number % 90)}\n" for number in range(1, 2_001))
    root = write_files(tmp_path / "logs", {"a.json": text, "b.json": text})
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "9000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, small_split_conf | joins):
        lines = resolve_line_numbers(json_folders.read_log_lines(spark, root)).collect()
    assert len(lines) == 4_000 and all(int(row.line) == row.line_no for row in lines)


def test_staging_split_files_keeps_line_numbers_without_copying_text(
    spark, tmp_path, warehouse
):
    lines = [
        f"bad {n}" if n % 97 == 0 else "" if n % 50 == 0 else f'{{"ts": {n}}}'
        for n in range(1, 2_001)
    ]
    root = write_files(
        tmp_path / "logs", {"a.json": "\n".join(lines), "b.json": "\n".join(lines)}
    )
    with mock.patch.object(
        scratch, "write_parquet", wraps=scratch.write_parquet
    ) as scratch_writes:
        for split_bytes in ("4000", "7000"):
            with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
                Load(warehouse, mode="append").stage_events(
                    json_folders.read_log_lines(spark, root)
                )
    assert {tuple(call.args[0].columns) for call in scratch_writes.call_args_list} == {
        ("block", "shift")
    }

    warehouse[STAGING_EVENTS].compact()
    events = with_resolved_line_numbers(
        warehouse, warehouse[STAGING_EVENTS].read(extras=True)
    )
    assert_same_rows(
        events.select("ts", "line_no"),
        [(n, n) for n in range(1, 2_001) if n % 97 and n % 50] * 4,
    )
    rejects = warehouse[LOG_REJECTS].read().select("line", "line_no")
    assert_same_rows(rejects, [(f"bad {n}", n) for n in range(97, 2_001, 97)] * 4)


def test_load_and_audit_include_empty_and_hidden_files(spark, tmp_path, warehouse):
    edge_case_names = [
        "A/g+o d%.json",
        "A/_under.json",
        "A/B/C/.dö t.json",
        "_late/D/[1].json",
        "A/up._COPYING_",
        "_a=b/c",
    ]
    body = '{"song_id": "S",\n"artist_name": "a", "title": "s"}'
    lines = '\n{"artist": "a", "song": "s"}\n{\n{}'
    write_files(
        tmp_path / "so ngs",
        dict.fromkeys(edge_case_names, body) | {"empty": "", "A/_SUCCESS": ""},
    )
    write_files(
        tmp_path / "_logs",
        dict.fromkeys(edge_case_names, lines) | {"empty": "", ".empty": ""},
    )
    logs = json_folders.SourceFolder(spark, str(tmp_path / "_logs"))
    songs = json_folders.SourceFolder(
        spark, str(tmp_path / "so ngs"), one_record_per_file=True
    )
    load_folders(Load(warehouse), logs, songs)

    expected = [
        *(("logs", name, 2, 1, 1, 3, len(edge_case_names)) for name in edge_case_names),
        *(("logs", name, 0, 0, 0, None, 0) for name in ("empty", ".empty")),
        *(("songs", name, 1, 0, 0, None, 0) for name in edge_case_names),
        *(("songs", name, 0, 1, 0, None, 0) for name in ("empty", "A/_SUCCESS")),
    ]
    assert_same_rows(build_file_audit(warehouse, logs, songs), expected)
    assert_same_rows(
        warehouse[SONG_REJECTS].read().select("reason", "body"), [("malformed", "")] * 2
    )
    assert (
        json_folders.read_log_lines(
            spark, str(tmp_path / "_logs"), ["_late/D", "A/B"]
        ).count()
        == 8
    )


def test_strict_load_fails_on_empty_song_file_or_unread_log(spark, tmp_path, warehouse):
    root = write_files(
        tmp_path,
        {
            "songs/good/a": '{"song_id": "S"}',
            "songs/empty": "",
            "logs/a": "{}",
            "logs/b": "",
        },
    )
    with pytest.raises(RejectedInputError, match="1 records"):
        Load(warehouse, strict=True).stage_songs(
            json_folders.read_song_files(spark, f"{root}/songs")
        )

    logs = json_folders.SourceFolder(spark, f"{root}/logs")
    songs = json_folders.SourceFolder(
        spark, f"{root}/songs/good", one_record_per_file=True
    )
    write_files(tmp_path, {"logs/b": "{}"})
    with pytest.raises(RejectedInputError, match="gave no line, such as logs/b"):
        load_folders(Load(warehouse, strict=True), logs, songs)


def test_reads_only_selected_folders_without_duplicates(spark, tmp_path):
    root = write_files(
        tmp_path / "songs",
        {f"{folder}/x.json": "{\n}" for folder in ["A/B/C", "A/BB", "B/B", "C"]},
    )
    os.utime(f"{root}/B/B/x.json", (0, 1_741_487_400.25))
    files = json_folders.read_song_files(spark, root, ["A/B", "A/B/C/", "B/B/"])
    assert_same_rows(
        files.drop("modified_at"),
        [("songs/A/B/C/x.json", "{\n}"), ("songs/B/B/x.json", "{\n}")],
    )
    assert files.filter(
        "file_path = 'songs/B/B/x.json'"
    ).first().modified_at == datetime(2025, 3, 9, 2, 30, 0, 250_000)


def test_missing_or_empty_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no files"):
        json_folders.read_log_lines(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        json_folders.read_log_lines(spark, str(tmp_path / "nowhere"))
    with pytest.raises(FileNotFoundError):
        json_folders.read_song_files(spark, str(tmp_path), ["A/B"])


def test_distributed_song_file_reader_matches_spark_reader(spark, tmp_path):
    contents = {
        f"{n % 3}/{n % 70}/é {n % 2}/{n}+%.json": f"\ufeff{n}\r\n" * (n % 5)
        for n in range(300)
    } | {"_top": "t"}
    root = write_files(tmp_path / "songs", contents)
    (tmp_path / "songs" / "packed.gz").write_bytes(gzip.compress(b"g"))
    with (
        mock.patch.object(DataFrameReader, "text", side_effect=AssertionError),
        mock.patch.object(Folder, "count_files", side_effect=AssertionError),
    ):
        files = json_folders.read_song_files(spark, root)
    expected = [
        (f"songs/{name}", text)
        for name, text in (contents | {"packed.gz": "g"}).items()
    ]
    assert_same_rows(files.drop("modified_at"), expected)
    with mock.patch.object(hidden_files, "can_reach", return_value=False):
        assert_same_rows(json_folders.read_song_files(spark, root), files)


def test_falls_back_to_spark_for_files_pyarrow_cannot_open(spark, tmp_path):
    root = write_files(tmp_path / "songs", {"plain": "p"})
    (tmp_path / "songs" / "packed.deflate").write_bytes(zlib.compress(b"d"))
    assert_same_rows(
        json_folders.read_song_files(spark, root).select("body"), [("p",), ("d",)]
    )
    assert not hidden_files.can_reach("viewfs://mounts/songs")


def test_small_log_files_are_coalesced_into_fewer_partitions(
    spark, tmp_path, warehouse
):
    cores = spark.sparkContext.defaultParallelism
    # Pad with blank lines so the input is too large to be repartitioned by a shuffle.
    contents = {
        f"logs/{n}.json": " " * 2**18 + f'\n{{"ts": {n}}}' for n in range(16 * cores)
    }
    root = write_files(tmp_path, contents | {"songs/a": '{"song_id": "S"}'})
    logs = json_folders.SourceFolder(spark, f"{root}/logs")
    songs = json_folders.SourceFolder(spark, f"{root}/songs", one_record_per_file=True)
    session_conf = {
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.files.openCostInBytes": "4m",
    }
    with settings(spark, session_conf):
        load_folders(Load(warehouse), logs, songs)
        assert {key: spark.conf.get(key) for key in session_conf} == session_conf

    events = warehouse[STAGING_EVENTS].read(extras=True)
    assert len(events.inputFiles()) <= 2 * cores
    expected = [(f"logs/{n}.json", 2, n) for n in range(16 * cores)]
    assert_same_rows(
        with_resolved_line_numbers(warehouse, events).select(
            "file_path", "line_no", "ts"
        ),
        expected,
    )


def test_song_file_reads_are_clustered_by_folder(spark, tmp_path):
    root = write_files(tmp_path, {f"{n % 20}/{n}.json": "{}" for n in range(400)})
    files = hidden_files.read_text(
        hidden_files.list_files(spark, [Folder(spark, root).location]), whole=True
    )
    assignments = files.selectExpr(
        "split_part(_metadata.file_path, '/', -2)", "spark_partition_id()"
    ).collect()
    assert len(assignments) == 400 and len(set(assignments)) < 20 + len(
        {partition for _, partition in assignments}
    )


def test_empty_song_files_are_detected_without_join(spark, tmp_path):
    files = json_folders.read_song_files(
        spark, write_files(tmp_path / "songs", {"a": "", "B/b": ""})
    )
    assert_same_rows(files, [("songs/a", None, ""), ("songs/B/b", None, "")])
    assert "Join" not in physical_plan(files)
