"""Session-level analytics. Session ids are reused, so sessions use the composite key (user_id, session_id)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.operators.ordered import OrderedGroups
from playmart.operators.ranking import top_n_with_share
from playmart.star.plays import IS_LISTEN, SONG_KEY, listens
from playmart.storage.scratch import materialize

SESSION_KEY = ["user_id", "session_id"]
EVENT_ORDER = ["ts", "event_id"]


def filter_session_events(events: DataFrame) -> DataFrame:
    return events.filter("user_id IS NOT NULL AND session_id IS NOT NULL")


def session_listens(events: DataFrame, *columns: str) -> DataFrame:
    """Select the session key, ordering columns and `columns` from listens with a non-null session key and timestamp."""
    return (
        listens(filter_session_events(events))
        .filter("ts IS NOT NULL")
        .select(*SESSION_KEY, *EVENT_ORDER, *columns)
    )


def moves(events: DataFrame, *columns: str) -> DataFrame:
    """Count in-session transitions between consecutive listens that differ in `columns`, as `next_<column>` pairs."""
    next_columns = [f"next_{name}" for name in columns]
    pairs = (
        OrderedGroups.of(session_listens(events, *columns), SESSION_KEY, EVENT_ORDER)
        .with_next(*columns)
        .rows
    )
    transitions = pairs.filter(
        " OR ".join(f"{name} != next_{name}" for name in columns)
    )
    return transitions.groupBy(*columns, *next_columns).agg(
        expr("count(*) AS transition_count")
    )


def summaries(events: DataFrame) -> DataFrame:
    """Return the event, listen and artist counts, time range, and first and last page of each session."""
    sort_key = "if(ts IS NULL, NULL, struct(ts, event_id))"
    by_session = filter_session_events(events).groupBy(*SESSION_KEY)
    return by_session.agg(
        expr("count(*) AS event_count"),
        expr(f"count_if({IS_LISTEN}) AS listen_count"),
        expr("count(DISTINCT if(song IS NULL, NULL, artist)) AS artist_count"),
        expr("min(ts) AS first_ts"),
        expr("max(ts) AS last_ts"),
        expr(f"min_by(page, {sort_key}) AS first_page"),
        expr(f"max_by(page, {sort_key}) AS last_page"),
    )


def skip_rates(events: DataFrame) -> DataFrame:
    """Compute each song's skip rate, where a skip means the next listen starts before the song's midpoint.

    Listens are deduplicated first, because a duplicate would look like an instant skip. The last listen of each
    session and listens without a valid length cannot be classified and are excluded.
    """
    by_listen = session_listens(events, *SONG_KEY, "length").groupBy(
        *SESSION_KEY, "ts", *SONG_KEY
    )
    deduplicated = by_listen.agg(
        expr("min(event_id) AS event_id"), expr("min_by(length, event_id) AS length")
    )
    with_next_ts = (
        OrderedGroups.of(materialize(deduplicated), SESSION_KEY, EVENT_ORDER)
        .with_next("ts")
        .rows
    )
    eligible_listens = with_next_ts.filter(
        "next_ts IS NOT NULL AND length > 0 AND length < double('Infinity')"
    )
    gap_ms_expr = "nvl(try_subtract(next_ts, ts), double(next_ts) - ts)"
    skip_counts = eligible_listens.groupBy(*SONG_KEY).agg(
        expr("count(*) AS judged_count"),
        expr(f"count_if({gap_ms_expr} < 500 * length) AS skip_count"),
    )
    return skip_counts.withColumn("skip_rate", expr("skip_count / judged_count"))


def next_songs(events: DataFrame, size: int = 3) -> DataFrame:
    """Return the most frequent next songs for each song, with their share of its outgoing transitions."""
    next_song_key = ["next_artist", "next_song"]
    top_transitions = top_n_with_share(
        moves(events, *SONG_KEY), SONG_KEY, "transition_count", next_song_key, size
    )
    return top_transitions.select(
        *SONG_KEY, "rank", *next_song_key, "transition_count", "share"
    )
