"""Compare approximate analytics with exact results, and matching jobs with brute-force results."""

from collections import Counter

import pytest

from playmart.analytics import artists, queries, sketches
from playmart.quality import matching
from playmart.quality import queries as quality
from playmart.sources.dataset import Dataset
from playmart.sql_definitions import sql_definition, expand_shared_ctes
from tests.awkward_data import generate_edge_case_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_catalog,
    data_dir,
    make_events,
    levenshtein,
    run_sql,
)


@pytest.fixture(params=["typical", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir("sf0.1")


def run_exact_query(sql, folder):
    return [
        tuple(row.values())
        for row in run_sql(expand_shared_ctes("WITH {star} " + sql), folder).to_pylist()
    ]


def assert_close_counts(estimated_df, expected):
    estimates, exact_counts = (
        {tuple(row[:-1]): row[-1] for row in rows}
        for rows in (estimated_df.collect(), expected)
    )
    assert estimates == pytest.approx(exact_counts, rel=0.03)


def test_listeners_per_artist(spark, folder):
    sql = "SELECT artist_id, count(*), count(DISTINCT user_id) FROM plays WHERE artist_id IS NOT NULL GROUP BY 1"
    assert_close_counts(
        queries.approx_artist_listeners(spark, folder), run_exact_query(sql, folder)
    )


def test_listeners_per_period(spark, folder):
    sql = """
        SELECT 3 - bit_count(grouping(y, m, d)), y, m, d, count(*), count(DISTINCT user_id)
        FROM (SELECT user_id, year(start_time) y, month(start_time) m, day(start_time) d FROM listens)
        WHERE user_id IS NOT NULL AND y IS NOT NULL GROUP BY ROLLUP (y, m, d)"""
    assert_close_counts(
        queries.approx_listener_rollup(spark, folder), run_exact_query(sql, folder)
    )


def assert_heavy_hitters(rows, counts):
    total = sum(counts.values())
    rows_by_song = {(row.artist, row.song): row for row in rows}
    assert {
        song for song, count in counts.items() if count >= total / 1_000
    } <= rows_by_song.keys()
    for song, row in rows_by_song.items():
        assert (
            counts[song] >= total / 2_000 >= abs(row.listen_estimate - counts[song])
            and row.total_listens == total
        )


def test_heavy_songs(spark, folder):
    counts = {
        row[:2]: row[2]
        for row in run_exact_query(
            "SELECT artist, song, count(*) FROM listens GROUP BY ALL", folder
        )
    }
    assert_heavy_hitters(queries.approx_heavy_songs(spark, folder).collect(), counts)


def test_heavy_songs_when_cardinality_exceeds_sketch_capacity(spark):
    song_expr = "CASE WHEN id % 3 = 0 THEN 'hit' WHEN id % 990 = 1 THEN 'in' WHEN id % 2100 = 2 THEN 'out' ELSE hex(id) END"
    events = spark.range(400_000).selectExpr("'1:a' AS artist", f"{song_expr} AS song")
    counts = {
        tuple(row[:2]): row[2]
        for row in events.groupBy("artist", "song").count().collect()
    }
    assert_heavy_hitters(sketches.heavy_songs(events).collect(), counts)


def test_session_quantiles(spark, folder):
    sql = """
        SELECT year(began), month(began), list(length ORDER BY length)
        FROM (
            SELECT min(start_time) AS began, max(ts) - min(ts) AS length FROM timed_events
            WHERE start_time IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL GROUP BY user_id, session_id
        ) GROUP BY ALL"""
    lengths_by_month = {row[:2]: row[2] for row in run_exact_query(sql, folder)}
    rows = queries.approx_session_quantiles(spark, folder).collect()
    assert {row[:2]: row.session_count for row in rows} == {
        month: len(lengths) for month, lengths in lengths_by_month.items()
    }
    for row in rows:
        lengths, n = lengths_by_month[row[:2]], row.session_count
        for q, value in zip([0.5, 0.9, 0.99], row[3:], strict=True):
            assert value in [
                length
                for rank, length in enumerate(lengths, 1)
                if abs(rank - q * n) <= n / 200 + 1
            ]


def test_flow_rank_uses_artist_transitions_within_session(spark):
    listens = [(1, 3, "b"), (1, 1, "a"), (1, 2, "a"), (1, 3, "c")]
    listens += [(2, 4, "d"), (1, None, "e"), (None, 2, "f"), (1, 2, None)]
    rows = [
        {"user_id": user, "session_id": 1, "ts": ts, "artist": artist, "song": "s"}
        for user, ts, artist in listens
    ]
    ranked = sorted(artists.flow_rank(make_events(spark, rows)).collect())
    assert [(row.artist, row.moves_in, row.moves_out) for row in ranked] == [
        ("a", 0, 1),
        ("b", 1, 1),
        ("c", 1, 0),
    ]
    scores = [1, 1.85, 1 + 0.85 * 1.85]
    assert [row.score for row in ranked] == pytest.approx(
        [score / sum(scores) for score in scores], rel=1e-3
    )


def test_matches_misspelled_titles(spark, awkward_dir):
    inputs = generate_edge_case_rows()
    listen_counts = Counter(
        (event["artist"], event["song"]) for event in inputs["listen_events"]
    )
    expected = []
    for (artist, song), count in listen_counts.items():
        artist_songs = [
            row
            for row in inputs["song_catalog"]
            if row["artist_name"] == artist and row["title"] is not None
        ]
        if artist is not None and song is not None and artist_songs:
            candidates = [
                (levenshtein(song, row["title"]), row["title"], row["song_id"])
                for row in artist_songs
            ]
            distance, title, song_id = min(candidates)
            expected += [(artist, song, song_id, title, distance, count)] * (
                distance in (1, 2)
            )
    assert len(expected) > 5
    assert_same_rows(quality.match_misspelled(spark, awkward_dir), expected)


def test_duration_match_finds_nearest_recording_outside_shortlist(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    matched = matching.by_duration(data.events, data.catalog, shortlist_size=1)
    assert_matches_sql(matched, sql_definition(quality.match_by_duration), awkward_dir)


@pytest.mark.parametrize("shortlist_size", [1, 32, 100])
def test_duration_match_breaks_rounding_ties_by_smallest_song_id(spark, shortlist_size):
    durations = {f"S{number:03d}": float(number) for number in range(1, 101)}
    lengths = [1e17, -1e17, 1e300, 2.0**53 + 100, 50.5, 77.2]
    catalog = [
        {"artist_name": "a", "title": "s", "song_id": key, "duration": n}
        for key, n in durations.items()
    ]
    events = make_events(
        spark, [{"artist": "a", "song": "s", "length": length} for length in lengths]
    )
    expected = [
        min(durations, key=lambda song_id: abs(length - durations[song_id]))
        for length in lengths
    ]
    matched = matching.by_duration(events, make_catalog(spark, catalog), shortlist_size)
    assert expected[0] == "S088"
    assert_same_rows(matched.select("event_id", "song_id"), enumerate(expected))
