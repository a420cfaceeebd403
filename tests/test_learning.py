"""Test that models outperform simple baselines on held-out data and do not leak post-cutoff data."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod

from playmart.analytics.sessions import moves
from playmart.functions.clock import HOUR_MILLIS, midnight_millis
from playmart.learning import forecast, outcomes, queries, segments, tastes, vectors
from playmart.learning.queries import FORECAST_CUTOFF, USER_CUTOFF
from playmart.operators.frames import create_small_dataframe
from playmart.sources.dataset import Dataset
from tests.support import (
    NO_BROADCASTS,
    roc_auc,
    assert_same_rows,
    data_dir,
    make_events,
    run_sql,
    settings,
)

CUTOFF = midnight_millis(USER_CUTOFF)
FOUR_WEEKS_MILLIS = 28 * 24 * HOUR_MILLIS
IS_LISTEN = "artist IS NOT NULL AND song IS NOT NULL"

INACTIVE_USERS_SQL = f"""
    SELECT user_id, count(*) FILTER (ts < {CUTOFF}) AS recent_events, max(ts) < {CUTOFF} FROM listen_events
    WHERE user_id IS NOT NULL AND ts >= {CUTOFF - FOUR_WEEKS_MILLIS} AND ts < {CUTOFF + FOUR_WEEKS_MILLIS}
    GROUP BY user_id HAVING recent_events > 0"""
UPGRADED_USERS_SQL = f"""
    SELECT user_id, count(*) FILTER (ts < {CUTOFF} AND page = 'Plans'),
        bool_or(level = 'paid' AND ts >= {CUTOFF} AND ts < {CUTOFF + FOUR_WEEKS_MILLIS})
    FROM listen_events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY user_id HAVING last(level ORDER BY ts, event_id) FILTER (ts < {CUTOFF}) = 'free'"""


def fetch_sql_rows(sql, folder=None):
    return [
        tuple(row.values())
        for row in run_sql(sql, folder or data_dir("sf0.1")).to_pylist()
    ]


def test_inactivity_risk_outperforms_recent_events_baseline(spark):
    users = queries.predict_inactive_users(spark, data_dir("sf0.1")).collect()
    assert_same_rows([user[:3] for user in users], fetch_sql_rows(INACTIVE_USERS_SQL))
    baseline_auc = roc_auc((-user.recent_events, user.went_inactive) for user in users)
    assert (
        roc_auc((user.risk, user.went_inactive) for user in users) > baseline_auc + 0.05
    )


def test_upgrade_propensity_outperforms_plans_views_baseline(spark):
    users = queries.predict_upgrades(spark, data_dir("sf0.1")).collect()
    assert_same_rows([user[:3] for user in users], fetch_sql_rows(UPGRADED_USERS_SQL))
    baseline_auc = roc_auc((user.plans_views, user.upgraded) for user in users)
    assert (
        roc_auc((user.propensity, user.upgraded) for user in users)
        > baseline_auc + 0.05
    )


@pytest.mark.parametrize(
    "model, sql",
    [
        (outcomes.inactivity_risk, INACTIVE_USERS_SQL),
        (outcomes.upgrade_propensity, UPGRADED_USERS_SQL),
    ],
    ids=["inactivity", "upgrade"],
)
def test_predicted_probabilities_ignore_post_cutoff_events(
    spark, awkward_dir, model, sql
):
    events = Dataset(spark, awkward_dir).events
    users = model(events, USER_CUTOFF).collect()
    assert_same_rows([user[:3] for user in users], fetch_sql_rows(sql, awkward_dir))
    assert users and all(0 <= user[3] <= 1 for user in users)

    events = events.unionByName(Dataset(spark, data_dir("sf0.01")).events)
    full_result, pre_cutoff_result = (
        model(df, USER_CUTOFF).collect()
        for df in (events, events.filter(f"ts < {CUTOFF}"))
    )
    assert len({user[3] for user in full_result}) > 50
    assert {user[0]: user[3] for user in full_result} == pytest.approx(
        {user[0]: user[3] for user in pre_cutoff_result}
    )


def test_recommendations_outperform_popularity_baseline(spark):
    listens_sql = f"SELECT DISTINCT user_id, artist FROM listen_events WHERE {IS_LISTEN} AND user_id IS NOT NULL"
    train_pairs, test_pairs = (
        set(fetch_sql_rows(f"{listens_sql} AND ts {op} {CUTOFF}", data_dir("sf0.01")))
        for op in ("<", ">=")
    )
    ranked_artists = [
        artist
        for artist, _ in Counter(
            sorted(artist for _, artist in train_pairs)
        ).most_common()
    ]
    users = {user for user, _ in train_pairs}
    baseline = {
        (user, artist)
        for user in users
        for artist in [a for a in ranked_artists if (user, a) not in train_pairs][:10]
    }

    rows = queries.recommend_artists(spark, data_dir("sf0.01")).collect()
    recommended = {(row.user_id, row.artist) for row in rows}
    assert (
        len(rows) == len(recommended) == 10 * len(users)
        and not recommended & train_pairs
    )
    assert len(recommended & test_pairs) > 2 * len(baseline & test_pairs)


def test_recommendations_ignore_post_cutoff_events(spark):
    events = Dataset(spark, data_dir("sf0.001")).events
    full_result, pre_cutoff_result = (
        tastes.recommendations(df, USER_CUTOFF)
        for df in (events, events.filter(f"ts < {CUTOFF}"))
    )
    assert not events.filter(f"ts >= {CUTOFF}").isEmpty()
    assert_same_rows(full_result, pre_cutoff_result)


def test_recommends_all_unheard_artists_when_fewer_than_limit(spark, awkward_dir):
    listens_sql = f"SELECT DISTINCT user_id, artist FROM listen_events WHERE {IS_LISTEN} AND user_id IS NOT NULL"
    heard_pairs = set(fetch_sql_rows(f"{listens_sql} AND ts < {CUTOFF}", awkward_dir))
    unheard_pairs = {
        (user, artist) for user, _ in heard_pairs for _, artist in heard_pairs
    } - heard_pairs
    rows = sorted(queries.recommend_artists(spark, awkward_dir).collect())
    assert {(row.user_id, row.artist) for row in rows} <= unheard_pairs
    unheard_counts = Counter(user for user, _ in unheard_pairs)
    assert [row[:2] for row in rows] == [
        (user, n + 1)
        for user in sorted(unheard_counts)
        for n in range(min(unheard_counts[user], 10))
    ]
    assert all(
        0 < b.score <= a.score for a, b in pairwise(rows) if a.user_id == b.user_id
    )


def test_top_unheard_artists_match_brute_force_scoring(spark):
    rng = random.Random(3)
    communities = {f"artist {number}": number % 4 for number in range(40)}
    history = {
        user: set(rng.sample(sorted(communities), count))
        for user, count in enumerate([1, 2, 5, 9, 20, 37, 39, 40])
    }
    listeners = Counter(artist for artists in history.values() for artist in artists)
    community_totals = {
        group: sum(
            listeners[artist] for artist in communities if communities[artist] == group
        )
        for group in range(4)
    }

    def score(user, artist):
        overlap = sum(
            communities[other] == communities[artist] for other in history[user]
        )
        weight = listeners[artist] / listeners.total() + overlap * (
            listeners[artist] / community_totals[communities[artist]]
        )
        return weight / (len(history[user]) + 1)

    expected = [
        (user, rank, artist, score(user, artist))
        for user in history
        for rank, artist in enumerate(
            sorted(
                communities.keys() - history[user], key=lambda a: (-score(user, a), a)
            )[:5],
            1,
        )
    ]
    history_df = create_small_dataframe(
        spark,
        [(user, a) for user in history for a in history[user]],
        "user_id bigint, artist string",
    )
    artist_rows = [
        (artist, communities[artist], listeners[artist]) for artist in communities
    ]
    artists = create_small_dataframe(
        spark, artist_rows, "item string, community int, baskets bigint"
    )
    assert_same_rows(tastes.recommend_unheard_artists(history_df, artists, 5), expected)


def make_session_events(spark, sessions):
    rows = (
        {
            "user_id": session_id % 5,
            "session_id": session_id,
            "ts": position,
            "artist": artist,
            "song": "theme",
        }
        for session_id, artists in enumerate(sessions)
        for position, artist in enumerate(artists)
    )
    return make_events(spark, [*rows, {}, {"artist": "no session", "song": "theme"}])


def generate_genre_sessions(count):
    """Generate sessions of six artists from one of three 15-artist genres, plus one random artist as noise."""
    rng = random.Random(5)
    genres = [
        [f"{genre} {number}" for number in range(15)]
        for genre in ("folk", "jazz", "punk")
    ]
    return [
        [*rng.sample(genres[number % 3], 6), rng.choice(rng.choice(genres))]
        for number in range(count)
    ]


def test_community_detection_recovers_genres_and_isolated_components(spark):
    sessions = generate_genre_sessions(150) + [
        ["duo a", "duo b"],
        ["duo b", "duo c"],
        ["solo a"],
    ]
    communities = defaultdict(set)
    for row in tastes.scenes(make_session_events(spark, sessions)).collect():
        communities[row.scene, row.scene_size].add(row.artist)
        assert 0.5 < row.home_share <= 1 or (row.artist, row.home_share) == (
            "no session",
            0,
        )
        assert row.session_count == sum(row.artist in session for session in sessions)
    assert sorted(len(artists) for artists in communities.values()) == [
        1,
        1,
        3,
        15,
        15,
        15,
    ]
    for (label, size), artists in communities.items():
        assert size == len(artists) and {artist.split()[0] for artist in artists} == {
            label.split()[0]
        }


@pytest.mark.parametrize("joins", [{}, NO_BROADCASTS], ids=["broadcast", "shuffle"])
def test_community_detection_separates_many_sparsely_connected_genres(spark, joins):
    rng = random.Random(6)
    genres = [[f"{genre} {number}" for number in range(10)] for genre in range(500)]
    sessions = [rng.sample(genre, 5) for genre in genres for _ in range(24)]
    for session in sessions[::3]:
        session.append(rng.choice(rng.choice(genres)))
    with settings(spark, joins):
        rows = (
            tastes.scenes(make_session_events(spark, sessions))
            .filter("session_count > 0")
            .collect()
        )
    assert len(rows) == 5_000
    assert (
        len({row.scene for row in rows})
        == len({(row.scene, row.artist.split()[0]) for row in rows})
        == 500
    )


def test_song_vectors_distinguish_held_out_neighbours_from_random_pairs(spark):
    events = Dataset(spark, data_dir("sf0.01")).events
    train_df = events.filter("session_id % 5 > 0")
    test_df = events.filter("session_id % 5 = 0")
    embeddings = {
        row[:2]: np.array(row.vector)
        for row in vectors.song_vectors(train_df).collect()
    }
    assert np.allclose([vector @ vector for vector in embeddings.values()], 1)

    held_out = sorted(
        (row[:2], row[2:4]) for row in moves(test_df, "artist", "song").collect()
    )
    sources, targets = zip(
        *((a, b) for a, b in held_out if a in embeddings and b in embeddings),
        strict=True,
    )
    shuffled = random.Random(1).sample(targets, len(targets))
    scored = [
        (embeddings[a] @ embeddings[b], candidates is targets)
        for candidates in (targets, shuffled)
        for a, b in zip(sources, candidates, strict=True)
    ]
    assert roc_auc(scored) > 0.7


def test_sharded_song_vectors_cluster_by_genre(spark):
    rows = vectors.song_vectors(
        make_session_events(spark, generate_genre_sessions(150)), neighbours_per_shard=8
    ).collect()
    assert len(rows) == 46
    rows = [row for row in rows if row.neighbour_count]
    similarity = np.inner(*[[row.vector for row in rows]] * 2)
    pairs = [(a, b) for a in range(len(rows)) for b in range(a)]
    assert len(rows) == 45
    assert (
        roc_auc(
            (similarity[a, b], rows[a].artist[:4] == rows[b].artist[:4])
            for a, b in pairs
        )
        > 0.95
    )


def test_isolated_song_falls_back_to_artist_or_global_centroid(spark):
    isolated_df = make_events(spark, [{"artist": "folk 1", "song": "rare"}])
    rows = vectors.song_vectors(
        make_session_events(spark, generate_genre_sessions(30)).union(isolated_df),
        iterations=2,
    ).collect()
    actual = {row[:2]: row[2:] for row in rows}
    centroid = np.sum([row.vector for row in rows if row.neighbour_count], 0)
    assert actual["folk 1", "rare"] == (0, pytest.approx(actual["folk 1", "theme"][1]))
    assert actual["no session", "theme"] == (
        0,
        pytest.approx(centroid / np.linalg.norm(centroid)),
    )
    assert_same_rows(
        vectors.song_vectors(isolated_df, dimensions=2),
        [("folk 1", "rare", 0, [1.0, 0.0])],
    )


def test_segments_converge_and_match_or_beat_daypart_baseline(spark):
    counts = defaultdict(lambda: np.zeros(24))
    hours_sql = f"SELECT user_id, hour(make_timestamp(ts // 1000 * 1000000)) FROM listen_events WHERE {IS_LISTEN}"
    for user, hour in fetch_sql_rows(
        f"{hours_sql} AND user_id IS NOT NULL AND ts IS NOT NULL"
    ):
        counts[user][hour] += 1
    users = queries.listener_segments(spark, data_dir("sf0.1")).collect()
    assert_same_rows(
        [user[:2] for user in users],
        [(user, n.sum()) for user, n in counts.items() if n.sum() >= 20],
    )

    profiles = np.array([counts[user.user_id] / user.listen_count for user in users])

    def compute_squared_distances(labels):
        distances = np.stack(
            [
                ((profiles - profiles[labels == label].mean(0)) ** 2).sum(1)
                for label in range(4)
            ],
            1,
        )
        return distances[np.arange(len(labels)), labels], distances.min(1)

    assigned_dist, nearest_dist = compute_squared_distances(
        np.array([user.segment for user in users])
    )
    assert (
        np.allclose(assigned_dist, [user.distance for user in users])
        and np.mean(assigned_dist <= nearest_dist) >= 0.99
    )
    assert (
        assigned_dist.sum()
        <= compute_squared_distances(profiles.reshape(-1, 4, 6).sum(2).argmax(1))[
            0
        ].sum()
    )


def test_fewer_distinct_profiles_than_segments(spark):
    users = [1] * 20 + [2] * 25 + [3] * 19 + [None] * 30
    rows = [{"user_id": user, "ts": 0, "artist": "a", "song": "s"} for user in users]
    assert_same_rows(
        segments.listener_segments(make_events(spark, rows)),
        [(1, 20, 0, 0.0), (2, 25, 0, 0.0)],
    )


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_forecast_outperforms_previous_week_baseline_without_leakage(spark):
    events = Dataset(spark, data_dir("sf0.1")).events
    start = midnight_millis(FORECAST_CUTOFF)
    hourly_counts_sql = f"SELECT floor((ts - {start}) / {HOUR_MILLIS}), count(*) FROM listen_events WHERE {IS_LISTEN} GROUP BY 1"
    counts = Counter(dict(fetch_sql_rows(hourly_counts_sql)))
    hours = sorted(forecast.hourly_forecast(events, FORECAST_CUTOFF).collect())
    assert [hour[:2] for hour in hours] == [
        (datetime(2025, 2, 13) + timedelta(hours=n), counts[n]) for n in range(168)
    ]

    baseline_rmse = root_mean_square([counts[n] - counts[n - 168] for n in range(168)])
    assert (
        root_mean_square([hour.forecast - hour.actual_listens for hour in hours])
        < 0.85 * baseline_rmse
    )
    pre_cutoff_result = sorted(
        forecast.hourly_forecast(
            events.filter(f"ts < {start}"), FORECAST_CUTOFF
        ).collect()
    )
    assert [hour.forecast for hour in pre_cutoff_result] == pytest.approx(
        [hour.forecast for hour in hours]
    )


def test_forecast_tracks_growth_trend(spark):
    start = midnight_millis(FORECAST_CUTOFF)
    volume_expr = "int((8 + pmod(id, 24)) * pow(1.2, 10 + floor(id / 168)))"
    events = spark.range(-10 * 168, 168).selectExpr(
        f"{start} + id * {HOUR_MILLIS} AS ts",
        "'a' AS artist",
        f"explode(array_repeat('s', {volume_expr})) AS song",
    )
    hours = forecast.hourly_forecast(events, FORECAST_CUTOFF).collect()
    assert [hour.forecast for hour in hours] == pytest.approx(
        [hour.actual_listens for hour in hours], rel=0.05
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.artist_communities,
        queries.recommend_artists,
        queries.song_vectors,
        queries.listener_segments,
        queries.forecast_hourly_listens,
    ],
)
def test_edge_case_data_produces_non_null_finite_values(spark, awkward_dir, query):
    values = [value for row in query(spark, awkward_dir).collect() for value in row]
    assert values and None not in values
    assert all(
        np.isfinite(value).all() for value in values if isinstance(value, (float, list))
    )


def test_songs_are_paired_by_collision_free_hash_codes(spark):
    sessions = generate_genre_sessions(30)
    original_code = vectors._code
    with (
        mock.patch.object(
            vectors,
            "_code",
            lambda attempt: (
                original_code(attempt) if attempt else pmod(original_code(0), lit(7))
            ),
        ),
        mock.patch.object(vectors, "moves", wraps=moves) as moves_spy,
    ):
        vectors_df = vectors.song_vectors(
            make_session_events(spark, sessions), iterations=1
        ).filter("neighbour_count > 0")
    assert moves_spy.call_args.args[1:] == ("code",)
    pairs = {
        frozenset(pair)
        for session in sessions
        for pair in pairwise(session)
        if pair[0] != pair[1]
    }
    assert_same_rows(
        vectors_df.select("artist", "neighbour_count"),
        Counter(a for pair in pairs for a in pair).items(),
    )


def test_block_count_grows_only_when_capacity_is_exceeded():
    assert vectors._block_count(2_000_000) == vectors._block_count(20_000_000)
    assert vectors._block_count(10**9) * vectors.PAIRS_PER_BLOCK >= 10**9
