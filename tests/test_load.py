"""Test full loads, rebuilds and failure recovery. All records, including malformed ones, are synthetic test data."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from playmart.plans import load, rebuild
from playmart.plans.load import Load, RejectedInputError
from playmart.schema import (
    ARTISTS,
    LOG_REJECTS,
    SONG_REJECTS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    WAREHOUSE_TABLES,
    quarantine_of,
)
from playmart.sources.dataset import Dataset
from playmart.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    data_dir,
    make_song_files,
    make_log_lines,
    local_files,
    settings,
    stop_after_each_commit,
)

PLAY_EVENT = {"artist": "Ana", "song": "Hit", "userId": "1"}
LOG_LINES = [
    {**PLAY_EVENT, "ts": -1_500},
    {**PLAY_EVENT, "ts": 1_735_516_800_999},
    {**PLAY_EVENT, "ts": 1_741_487_400_000, "page": "Home"},
    PLAY_EVENT,
    {"artist": "ana", "song": "Hit", "ts": 5},
    {"userId": ""},
    "not JSON",
]
SONG_RECORDS = [
    {"song_id": "S1", "artist_id": "A1", "artist_name": "Ana", "title": "Hit"},
    {"song_id": "S2", "artist_name": "Ana", "title": "Hit"},
    {
        "song_id": "S3",
        "artist_id": "A1",
        "artist_name": "Ana feat. Bo",
        "title": "Other",
    },
    {"title": "No id"},
]
EXPECTED_COUNTS = [6, 3, 8, 6, 3, 2, 3]
QUARANTINE_TABLES = [
    LOG_REJECTS,
    SONG_REJECTS,
    quarantine_of(ARTISTS),
    quarantine_of(TIME),
]


def run_load(warehouse, **options):
    spark = warehouse.spark
    job = Load(Warehouse(spark, warehouse.location), **options)
    return load.load_warehouse(
        job, make_log_lines(spark, LOG_LINES), make_song_files(spark, SONG_RECORDS)
    )


def counts(warehouse, specs=WAREHOUSE_TABLES):
    return [df.count() for df in warehouse.read(specs).values()]


def test_small_load_matches_hand_computed_results(warehouse):
    reports = run_load(warehouse)
    assert counts(warehouse) == EXPECTED_COUNTS and counts(
        warehouse, QUARANTINE_TABLES
    ) == [1, 1, 1, 1]
    assert_same_rows(
        warehouse[TIME].read(),
        [
            (datetime(1969, 12, 31, 23, 59, 59), 23, 31, 1, 12, 1969, 3),
            (datetime(2024, 12, 30), 0, 30, 1, 12, 2024, 1),
            (datetime(2025, 3, 9, 2, 30), 2, 9, 10, 3, 2025, 0),
        ],
    )
    assert_same_rows(reports["top_songs"], [("Hit", 8, 1)])
    assert_same_rows(reports["top_hours"], [(0, 2, 1), (2, 2, 2), (23, 2, 3)])
    assert_same_rows(reports["top_artists"], [("Ana", 4, 1), ("Ana feat. Bo", 4, 2)])


def test_reload_replaces_all_tables(warehouse):
    run_load(warehouse)
    run_load(warehouse)
    assert counts(warehouse) == EXPECTED_COUNTS and counts(
        warehouse, QUARANTINE_TABLES
    ) == [1, 1, 1, 1]


def test_append_load_resumes_after_each_commit_without_duplicates(warehouse):
    assert (
        stop_after_each_commit(
            lambda: run_load(warehouse, name="nightly", mode="append")
        )
        == 11
    )
    assert counts(warehouse) == EXPECTED_COUNTS and counts(
        warehouse, QUARANTINE_TABLES
    ) == [1, 1, 1, 1]
    assert [warehouse[spec].version() for spec in WAREHOUSE_TABLES] == [1] * 7


def test_strict_load_stages_nothing_until_input_is_valid(spark, warehouse):
    with pytest.raises(RejectedInputError, match="log_rejects"):
        Load(warehouse, "nightly", strict=True).stage_events(
            make_log_lines(spark, LOG_LINES)
        )
    with pytest.raises(RejectedInputError, match="song_rejects"):
        Load(warehouse, "nightly", strict=True).stage_songs(
            make_song_files(spark, SONG_RECORDS)
        )
    assert (
        not warehouse[STAGING_EVENTS].exists() and not warehouse[STAGING_SONGS].exists()
    )
    assert warehouse[LOG_REJECTS].read().first().line == "not JSON"

    Load(warehouse, "nightly", strict=True).stage_events(
        make_log_lines(spark, LOG_LINES[:-1])
    )
    assert counts(warehouse, [STAGING_EVENTS, LOG_REJECTS]) == [6, 0]


def test_rebuild_truncates_only_staging_and_star_tables(warehouse):
    run_load(warehouse)
    for _ in range(2):
        rebuild.rebuild(warehouse)
        columns = rebuild.describe_warehouse(warehouse).collect()
        assert len(columns) == 63 and {column.row_count for column in columns} == {0}
    assert sorted(
        f"{column.table_name}.{column.column_name}"
        for column in columns
        if column.required
    ) == [
        *[
            "artists.artist_id",
            "artists.id",
            "songplays.songplay_id",
            "songs.id",
            "songs.song_id",
        ],
        *[
            "staging_events_table.event_id",
            "staging_songs_table.song_id",
            "time.start_time",
            "users.id",
        ],
    ]
    for name, df in warehouse.read().items():
        assert df.dtypes == [
            column[2:4] for column in sorted(columns) if column.table_name == name
        ]
    assert counts(warehouse, QUARANTINE_TABLES) == [1, 1, 1, 1]


@pytest.mark.parametrize(
    "mode, earlier", [("replace", []), ("append", [("not JSON",)])]
)
def test_load_name_reused_after_rebuild_still_writes_rejects(
    spark, warehouse, mode, earlier
):
    run_load(warehouse, name="nightly")
    rebuild.rebuild(warehouse)
    second_load = Load(Warehouse(spark, warehouse.location), "nightly", mode)
    load.load_warehouse(
        second_load,
        make_log_lines(spark, [PLAY_EVENT, "new", "newer"]),
        make_song_files(spark, [*SONG_RECORDS[:2], "{"]),
    )
    assert_same_rows(
        warehouse[LOG_REJECTS].read().select("line"), [*earlier, ("new",), ("newer",)]
    )
    assert counts(warehouse, QUARANTINE_TABLES[1:]) == [1 + len(earlier)] * 3
    assert warehouse[SONG_REJECTS].read().filter("body = '{'").count() == 1


def test_files_follow_declared_layout(spark, warehouse):
    data = Dataset(spark, data_dir("sf0.001"))
    job = Load(warehouse)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        job.stage_typed(data.events, data.catalog)
        job.build_star()
    for spec in STAR_TABLES:
        files = [
            pq.read_table(file, columns=list(spec.sort_key))
            for file in local_files(warehouse[spec].read())
        ]
        assert len(files) > 1
        assert all(
            file == file.sort_by([(name, "ascending") for name in spec.sort_key])
            for file in files
        )
        if spec is SONGPLAYS:
            keys = [
                key
                for file in files
                for key in file["songplay_id"].unique().to_pylist()
            ]
            assert len(keys) == len(set(keys))
