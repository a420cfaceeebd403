"""Check that streams produce the same tables regardless of micro-batch boundaries and restarts."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from playmart.functions.clock import DAY_MILLIS, MINUTE_MILLIS
from playmart.plans.load import Load, with_resolved_line_numbers
from playmart.schema import SONG_REJECTS, SONGPLAYS, STAGING_EVENTS, STAGING_SONGS, TIME
from playmart.sources import json_folders
from playmart.sources.dataset import Dataset
from playmart.sql_definitions import sql_definition
from playmart.star import staging, tables
from playmart.storage.table import KeyedTable
from playmart.storage.warehouse import Warehouse
from playmart.streaming import counters, ingest, listeners, micro_batches, queries
from tests.awkward_data import generate_edge_case_rows, write_part
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_catalog,
    local_files,
    stop_after_each_commit,
)

WEEK_BOUNDARY_MILLIS = 2_870 * 7 * DAY_MILLIS

# Maps each query to its source name, stream factory and target table spec.
STREAMS = {
    queries.stream_song_upserts: (
        "song_files",
        ingest.current_songs,
        ingest.CURRENT_SONGS,
    ),
    queries.stream_dedupe_events: (
        "listen_events",
        ingest.unique_events,
        ingest.UNIQUE_EVENTS,
    ),
    queries.stream_user_levels: (
        "listen_events",
        listeners.user_levels,
        listeners.USER_LEVELS,
    ),
    queries.stream_listening_spells: (
        "listen_events",
        listeners.listening_spells,
        listeners.SPELLS,
    ),
    queries.stream_song_reactions: (
        "listen_events",
        listeners.song_reactions,
        listeners.REACTIONS,
    ),
    queries.stream_hourly_plays: (
        "listen_events",
        counters.hourly_plays,
        counters.HOURLY_PLAYS,
    ),
    queries.stream_daily_top_songs: (
        "listen_events",
        counters.daily_top_songs,
        counters.DAILY_TOP_SONGS,
    ),
}


@pytest.fixture(autouse=True)
def early_compaction(monkeypatch):
    monkeypatch.setattr(KeyedTable, "MAX_WRITES", 1)
    monkeypatch.setattr(micro_batches, "WRITES_BEFORE_COMPACTION", 1)


def run_stream_with_restarts(spark, base_dir, source, make_stream, num_parts=3):
    """Stream the edge-case data in parts, stopping and restarting after every commit of the second part."""
    inputs = generate_edge_case_rows()
    dataset = Dataset(spark, str(base_dir))
    for name in inputs.keys() - {source}:
        write_part(base_dir, name, 0, inputs[name])

    def run_stream():
        make_stream(
            Warehouse(spark, str(base_dir / "warehouse")),
            dataset.stream(source),
            dataset,
        ).run()

    for part in range(num_parts):
        write_part(base_dir, source, part, inputs[source][part::num_parts])
        if part == 1:
            assert stop_after_each_commit(run_stream, StreamingQueryException) > 0
        else:
            run_stream()


@pytest.mark.parametrize("query", STREAMS)
def test_batching_and_restarts_do_not_change_result(spark, tmp_path, warehouse, query):
    source, stream_factory, spec = STREAMS[query]

    def make_stream(target_warehouse, source_df, dataset):
        return (
            stream_factory(target_warehouse, source_df, dataset.catalog)
            if stream_factory.__module__ == counters.__name__
            else stream_factory(target_warehouse, source_df)
        )

    run_stream_with_restarts(spark, tmp_path, source, make_stream)
    stored_df = warehouse[spec].read()
    actual_df = (
        stored_df.drop("event_id") if spec is ingest.UNIQUE_EVENTS else stored_df
    )
    assert_matches_sql(actual_df, sql_definition(query), tmp_path)
    if spec is ingest.CURRENT_SONGS:
        rejected_df = staging.select_rejected(
            staging.check_song_files(Dataset(spark, str(tmp_path)).song_files)
        )
        assert_same_rows(
            warehouse[SONG_REJECTS].read(), rejected_df.select(*SONG_REJECTS.columns)
        )


def test_compaction_bounds_folder_count_without_rewriting_history(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(micro_batches, "WRITES_BEFORE_COMPACTION", 3)
    line_expr = """concat('{"artist": "a", "song": "s", "userId": ', id, ', "ts": ', id, '000}') AS line"""
    initial_load = Load(warehouse)
    initial_load.stage_events(
        spark.range(100, 50_100).selectExpr(
            "'old' AS file_path", "id AS line_no", line_expr
        )
    )
    initial_load.write(
        STAGING_SONGS,
        make_catalog(spark, [{"song_id": "S", "artist_name": "a", "title": "s"}]),
    )
    initial_load.build_star()
    initial_files = {
        name: set(local_files(df)) for name, df in warehouse.read().items()
    }

    for part in range(8):
        event_json = json.dumps({"artist": "a", "song": "s", "ts": part * 1_000})
        write_part(
            tmp_path,
            "log_lines",
            part,
            [{"file_path": "new", "line_no": part, "line": event_json}],
        )
        stream = ingest.songplays(
            warehouse, Dataset(spark, str(tmp_path)).stream("log_lines")
        )
        stream.run()
        assert all(
            len(warehouse[spec].head().folders) <= 3
            for spec in (*stream.tables, *stream.side_tables)
        )
    assert all(
        initial_files[name] <= set(local_files(df))
        for name, df in warehouse.read().items()
    )
    assert (
        warehouse[SONGPLAYS].read().select("songplay_id").distinct().count() == 50_008
    )
    assert warehouse[TIME].read().count() == 50_008


def stream_event_batches(spark, base_dir, warehouse, stream_factory, *batches):
    for part, batch in enumerate(batches):
        rows = [
            {"event_id": n, "user_id": 1, "session_id": 1, **row}
            for n, row in enumerate(batch, 100 * part)
        ]
        write_part(base_dir, "listen_events", part, rows)
        stream_factory(
            warehouse, Dataset(spark, str(base_dir)).stream("listen_events")
        ).run()


def test_late_event_merges_multi_week_session_with_next_session(
    spark, tmp_path, warehouse
):
    timeout_millis = listeners.IDLE_TIMEOUT_MILLIS
    long_session = [
        {"ts": WEEK_BOUNDARY_MILLIS - step * timeout_millis} for step in range(1, 1_001)
    ]
    next_week_events = [
        {"ts": WEEK_BOUNDARY_MILLIS + timeout_millis},
        {"ts": WEEK_BOUNDARY_MILLIS + 2 * timeout_millis + 1},
    ]
    late_batch = [{"ts": WEEK_BOUNDARY_MILLIS, "artist": "a", "song": "s"}]
    stream_event_batches(
        spark,
        tmp_path,
        warehouse,
        listeners.listening_spells,
        long_session + next_week_events,
        late_batch,
    )
    assert_same_rows(
        warehouse[listeners.SPELLS].read(),
        [
            (1, long_session[-1]["ts"], next_week_events[0]["ts"], 1_002, 1),
            (1, next_week_events[1]["ts"], next_week_events[1]["ts"], 1, 0),
        ],
    )


def test_late_listen_updates_reaction_attribution_across_week_boundary(
    spark, tmp_path, warehouse
):
    listen_ts = WEEK_BOUNDARY_MILLIS - MINUTE_MILLIS
    reactions = [
        {"page": "Like", "ts": listen_ts + listeners.ATTRIBUTION_WINDOW_MILLIS + delay}
        for delay in (0, 1)
    ]
    late_batch = [{"artist": "a", "song": "s", "ts": listen_ts}]
    stream_event_batches(
        spark, tmp_path, warehouse, listeners.song_reactions, reactions, late_batch
    )
    expected = [(0, 1, "Like", 100, "a", "s"), (1, 1, "Like", None, None, None)]
    assert_same_rows(warehouse[listeners.REACTIONS].read(), expected)


def test_running_stream_picks_up_new_files(spark, tmp_path, warehouse):
    write_part(
        tmp_path,
        "listen_events",
        0,
        [{"event_id": 0, "user_id": 1, "ts": 5, "level": "paid"}],
    )
    write_part(
        tmp_path / "later",
        "listen_events",
        1,
        [{"event_id": 1, "user_id": 1, "ts": 9, "level": "free"}],
    )
    streaming_query = listeners.user_levels(
        warehouse, Dataset(spark, str(tmp_path)).stream("listen_events")
    ).start("1 second")
    try:
        streaming_query.processAllAvailable()
        part_path = "listen_events.parquet/part-1.parquet"
        (tmp_path / part_path).hardlink_to(tmp_path / "later" / part_path)
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert_same_rows(warehouse[listeners.USER_LEVELS].read(), [(1, "free", 9, 5, 2)])


def test_json_files_are_streamed_from_nested_folders(spark, tmp_path, warehouse):
    # The malformed line is synthetic.
    for month in (1, 2):
        (tmp_path / f"logs/2025/0{month}").mkdir(parents=True)
        (tmp_path / f"logs/2025/0{month}/events.json").write_text(
            f'{{"ts": {month}}}\n\nbroken\n{{"ts": 9}}\n'
        )
        (tmp_path / f"songs/A/{month}").mkdir(parents=True)
        (tmp_path / f"songs/A/{month}/song.json").write_text(
            json.dumps({"song_id": "S", "year": month}, indent=1)
        )
        ingest.staged_events(
            warehouse, json_folders.stream_log_lines(spark, str(tmp_path / "logs"))
        ).run()
        ingest.current_songs(
            warehouse, json_folders.stream_song_files(spark, str(tmp_path / "songs"))
        ).run()

    assert_same_rows(
        with_resolved_line_numbers(
            warehouse, warehouse[STAGING_EVENTS].read(extras=True)
        ).select("file_path", "line_no", "ts"),
        [
            (f"logs/2025/0{month}/events.json", *line)
            for month in (1, 2)
            for line in [(1, month), (4, 9)]
        ],
    )
    songs_df = warehouse[ingest.CURRENT_SONGS].read()
    assert_same_rows(
        songs_df.select("file_path", "year", "version_count"),
        [("songs/A/2/song.json", 2, 2)],
    )
