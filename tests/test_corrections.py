"""Test that the star schema matches a fresh build after corrections and maintenance, even if interrupted.

All records, including malformed ones, are synthetic test data.
"""

from importlib import import_module
from pathlib import Path
from pkgutil import walk_packages

import pyarrow.parquet as pq
import pytest

import playmart
from playmart.plans import queries, rebuild, upkeep
from playmart.plans.load import Load
from playmart.schema import (
    STAGING_EVENTS,
    WAREHOUSE_TABLES,
    TableSpec,
    names,
)
from playmart.sql_definitions import sql_definition
from playmart.storage import files, table
from playmart.streaming.listeners import USER_LEVELS
from tests.support import (
    assert_same_rows,
    to_multiset,
    data_dir,
    make_song_files,
    make_log_lines,
    local_files,
    run_sql,
)

OVERLONG_TEXT = "é" * 127 + "😀 and more"


def listen(song, ts, user=1, **extra_fields):
    return {"artist": "Ana", "song": song, "ts": ts, "userId": user, **extra_fields}


def record(song_id, title, artist_id="A1"):
    return {
        "song_id": song_id,
        "artist_id": artist_id,
        "artist_name": "Ana",
        "title": title,
    }


@pytest.fixture
def loaded(spark, warehouse):
    events = [
        listen("Hit", 1_000),
        listen("Hit", 1_500, 2),
        listen("Other", 2_000),
        listen("Late", 3_000, None),
    ]
    songs = [
        record("S1", "Hit"),
        record("S2", "Other", "A2"),
        record("S3", OVERLONG_TEXT),
        "{",
    ]
    job = Load(warehouse)
    job.stage_raw(
        make_log_lines(
            spark, [*events, listen(OVERLONG_TEXT, 4_000, gender="x" * 9), "{"]
        ),
        make_song_files(spark, songs),
    )
    job.build_star()
    return warehouse


def snapshot_tables(warehouse):
    return {name: to_multiset(df) for name, df in warehouse.read().items()}


def test_compaction_skips_large_files(spark, warehouse, monkeypatch):
    monkeypatch.setattr(table, "SMALL_FILE_BYTES", 20_000)
    for row_count in (3, 20_000, 3):
        lines = spark.range(row_count, numPartitions=2).selectExpr(
            "md5(hex(id)) file_path", "id line_no", "'{}' AS line"
        )
        Load(warehouse, mode="append").stage_events(lines)
    large_files = [
        file
        for file in local_files(warehouse[STAGING_EVENTS].read())
        if Path(file).stat().st_size > 20_000
    ]
    warehouse[STAGING_EVENTS].unite_small_files()
    files_after = local_files(warehouse[STAGING_EVENTS].read())
    assert (
        large_files
        and set(large_files) < set(files_after)
        and len(files_after) == len(large_files) + 1
    )


def test_maintenance_covers_all_declared_tables():
    packages = ("playmart.schema", "playmart.plans.", "playmart.streaming.")
    module_names = (
        name
        for _, name, _ in walk_packages(playmart.__path__, "playmart.")
        if name.startswith(packages)
    )
    members = (
        value for name in module_names for value in vars(import_module(name)).values()
    )
    assert {value.name for value in members if isinstance(value, TableSpec)} <= set(
        names(upkeep.ALL_TABLES)
    )


def test_folders_from_previous_run_are_not_deleted(loaded, tmp_path, monkeypatch):
    upkeep.publish(loaded, str(tmp_path / "published"))
    rebuild.rebuild(loaded)
    files_before = sorted(tmp_path.rglob("*.parquet"))
    monkeypatch.setattr(files, "_own_folders", set())
    loaded.free()
    with pytest.raises(FileExistsError, match="earlier run"):
        upkeep.publish(loaded, str(tmp_path / "published"))
    assert (
        sorted(tmp_path.rglob("*.parquet")) == files_before
        and len(loaded.unused_folders()) >= 7
    )


def test_publish_exports_current_rows_as_plain_parquet(loaded, tmp_path):
    for _ in range(2):
        column_stats = upkeep.describe_publication(
            upkeep.publish(loaded, str(tmp_path / "published"))
        )
        published = {
            name: pq.read_table(tmp_path / "published" / name)
            for name in names(WAREHOUSE_TABLES)
        }
        assert {
            name: to_multiset(rows) for name, rows in published.items()
        } == snapshot_tables(loaded)
        columns = (
            (spec, field, published[spec.name][field.name])
            for spec in WAREHOUSE_TABLES
            for field in spec.fields
        )
        expected = [
            (
                spec.name,
                field.name,
                field.type,
                len(values),
                values.null_count,
                len(values.drop_null().unique()),
            )
            for spec, field, values in columns
        ]
        assert_same_rows(column_stats, expected)
        rebuild.rebuild(loaded)


def test_reclaim_storage_keeps_rows_from_last_two_of_three_loads(spark):
    folder = data_dir("sf0.001")
    expected_counts = run_sql(
        sql_definition(queries.append_second_load), folder
    ).select([0, 2, 2])
    report = queries.reclaim_storage(spark, folder).filter("files_after < files_before")
    assert_same_rows(
        report.select("table_name", "row_count", "rows_on_disk"), expected_counts
    )
