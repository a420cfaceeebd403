"""Per-user streams: subscription levels, listening spells (gap-based sessions) and song reaction attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull

from playmart.analytics.sessions import SESSION_KEY, filter_session_events
from playmart.functions.clock import (
    DAY_MILLIS,
    MINUTE_MILLIS,
    has_event_time,
    week_partition_sql,
)
from playmart.operators.joins import lookup_join
from playmart.operators.ordered import OrderedGroups
from playmart.schema import TableSpec, key_buckets, make_fields
from playmart.star.plays import IS_LISTEN
from playmart.storage.scratch import cached, materialize
from playmart.storage.warehouse import Warehouse
from playmart.streaming.micro_batches import MicroBatch, Stream

IDLE_TIMEOUT_MILLIS = 30 * MINUTE_MILLIS
ATTRIBUTION_WINDOW_MILLIS = 10 * MINUTE_MILLIS
IS_REACTION = "page IN ('Like', 'Dislike')"

USER_LEVELS = TableSpec(
    "user_levels",
    make_fields(
        user_id="bigint",
        level="string",
        last_ts="bigint",
        first_paid_ts="bigint",
        event_count="bigint",
    ),
    sort_key=("user_id",),
    partition_by=key_buckets("user_id"),
    upsert_key=("user_id",),
)

# Spells are partitioned by start week. The few that last over a day go to the null partition, which is always read.
SPELLS = TableSpec(
    "listening_spells",
    make_fields(
        user_id="bigint",
        first_ts="bigint",
        last_ts="bigint",
        event_count="bigint",
        listen_count="bigint",
    ),
    partition_by={
        "week": f"if(last_ts - first_ts <= {DAY_MILLIS}, {week_partition_sql('first_ts')}, NULL)"
    },
    upsert_key=("user_id", "first_ts", "last_ts"),
)

REACTIONS = TableSpec(
    "song_reactions",
    make_fields(
        event_id="bigint",
        user_id="bigint",
        page="string",
        listen_event_id="bigint",
        artist="string",
        song="string",
    ),
    partition_by={"week": week_partition_sql()},
    provenance=make_fields(ts="bigint"),
    upsert_key=("event_id",),
)
REACTION_EVENTS = TableSpec(
    "song_reactions_events",
    (
        *make_fields(
            event_id="bigint", user_id="bigint", session_id="bigint", ts="bigint"
        ),
        *make_fields(page="string", artist="string", song="string"),
    ),
    partition_by={"week": week_partition_sql()},
)


def user_levels(warehouse: Warehouse, events: DataFrame) -> Stream:
    """Maintain each user's subscription level as of their latest event, regardless of arrival order.

    Spark keeps one state row per user and emits the rows that changed. They are totals rather than increments, so the
    upsert is idempotent.
    """
    by_user = events.dropna(subset=["user_id", "ts", "level"]).groupBy("user_id")
    levels_df = by_user.agg(
        expr("max_by(level, struct(ts, event_id)) AS level"),
        expr("max(ts) AS last_ts"),
        expr("min(if(level = 'paid', ts, NULL)) AS first_paid_ts"),
        expr("count(*) AS event_count"),
    )
    table = warehouse[USER_LEVELS]
    return Stream(
        USER_LEVELS.name,
        warehouse,
        levels_df,
        [USER_LEVELS],
        lambda batch: table.upsert(batch.rows),
    )


def _aggregate_spells(intervals_df: DataFrame, group_expr: str) -> DataFrame:
    totals_df = intervals_df.groupBy("user_id", expr(group_expr)).agg(
        expr("min(first_ts) AS first_ts"),
        expr("max(last_ts) AS last_ts"),
        expr("sum(event_count) AS event_count"),
        expr("sum(listen_count) AS listen_count"),
    )
    return totals_df.select(*SPELLS.columns)


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge each user's intervals that overlap or are separated by no more than the idle timeout."""
    user_window = Window.partitionBy("user_id").orderBy("first_ts")
    active_until = (
        F.max("last_ts").over(user_window.rangeBetween(Window.unboundedPreceding, -1))
        + IDLE_TIMEOUT_MILLIS
    )
    flagged_df = intervals_df.withColumn("opens", col("first_ts") > active_until)
    return _aggregate_spells(
        flagged_df.withColumn("spell", count_if("opens").over(user_window)), "spell"
    )


def _store_spells(batch: MicroBatch) -> None:
    # A user's events in the same 30-minute bucket always belong to one spell, so pre-aggregating leaves even the
    # busiest user with at most two intervals per hour.
    intervals_df = _aggregate_spells(
        batch.rows, f"floor(first_ts / {IDLE_TIMEOUT_MILLIS})"
    )
    if not batch.has_history(SPELLS):
        batch.upsert(SPELLS, _merge_intervals(intervals_df))
        return
    with cached(intervals_df):
        table = batch.warehouse[SPELLS]
        bounds_expr = f"explode(array(first_ts - {IDLE_TIMEOUT_MILLIS + DAY_MILLIS}, first_ts, last_ts + {IDLE_TIMEOUT_MILLIS})) AS ts"
        weeks = table.partitions_of(
            intervals_df.selectExpr(bounds_expr).selectExpr(
                "ts AS first_ts", "ts AS last_ts"
            )
        )
        candidates_df = table.read(partitions={*weeks, (None,)})
        existing_df = lookup_join(
            candidates_df,
            intervals_df.select("user_id").distinct(),
            ["user_id"],
            "semi",
        )

        previous_df = existing_df.selectExpr(
            *SPELLS.upsert_key, "event_count AS events_before"
        )
        joined_df = _merge_intervals(intervals_df.unionByName(existing_df)).join(
            previous_df, list(SPELLS.upsert_key), "full"
        )
        changes_df = joined_df.filter("event_count IS DISTINCT FROM events_before")
        batch.upsert(SPELLS, changes_df.withColumn("removed", isnull("event_count")))


def listening_spells(warehouse: Warehouse, events: DataFrame) -> Stream:
    """Sessionize each user's events into spells with a 30-minute idle timeout. A late event can merge two spells."""
    valid_df = events.filter("user_id IS NOT NULL").filter(has_event_time())
    intervals_df = valid_df.selectExpr(
        "user_id",
        "ts AS first_ts",
        "ts AS last_ts",
        "1 AS event_count",
        f"int({IS_LISTEN}) AS listen_count",
    )
    return Stream(SPELLS.name, warehouse, intervals_df, [SPELLS], _store_spells)


def attribute_reactions(events: DataFrame) -> DataFrame:
    """Attribute each like or dislike to the latest other listen in its session within a ten-minute lookback window.

    A running max over the ordered listens and reactions avoids a range join. A reaction sorts after all listens with
    the same timestamp. One that is also a listen could match itself, so it gets a second probe row just before itself.
    """
    markers_df = events.selectExpr(
        "*",
        f"""stack(3,
            false, false, {IS_REACTION} AND {IS_LISTEN},
            false, true, {IS_LISTEN},
            true, false, {IS_REACTION}
        ) AS (behind, offers, applies)""",
    )
    sessions = OrderedGroups.of(
        markers_df.filter("applies"),
        SESSION_KEY,
        ["ts", "behind", "event_id", "offers"],
    )
    last_listen_df = sessions.with_running_max(
        "listen", expr("if(offers, struct(ts, event_id, artist, song), NULL)")
    ).rows
    match_condition = (
        f"listen.event_id != event_id AND ts - listen.ts <= {ATTRIBUTION_WINDOW_MILLIS}"
    )
    by_reaction = last_listen_df.filter("NOT offers").groupBy(
        "event_id", "user_id", "page", "ts"
    )
    attributed_df = by_reaction.agg(
        expr(f"max(listen) FILTER (WHERE {match_condition}) AS listen")
    )
    return attributed_df.selectExpr(
        "* EXCEPT (listen)",
        "listen.event_id AS listen_event_id",
        "listen.artist",
        "listen.song",
    )


def _read_attribution_candidates(batch: MicroBatch) -> DataFrame:
    """Read the stored reactions the batch may affect, and the stored listens those or new reactions may match.

    Sessions are split into ten-minute buckets, so an event can only affect its own bucket and the next.
    """
    bucket_col = expr(f"floor(ts / {ATTRIBUTION_WINDOW_MILLIS}) AS slot")
    offsets_df = batch.rows.selectExpr(
        *SESSION_KEY, "ts", "explode(array(-1, 0, 1)) AS step"
    )
    shifted_df = offsets_df.withColumn(
        "ts", expr(f"ts + step * {ATTRIBUTION_WINDOW_MILLIS}")
    )
    buckets_df = shifted_df.groupBy(*SESSION_KEY, bucket_col).agg(
        expr("max(step) >= 0 AS may_change")
    )
    bounds_df = buckets_df.selectExpr(
        f"explode(array(slot * {ATTRIBUTION_WINDOW_MILLIS}, (slot + 1) * {ATTRIBUTION_WINDOW_MILLIS} - 1)) AS ts"
    )
    existing_df = batch.history_beside(REACTION_EVENTS, bounds_df).select(
        "*", bucket_col
    )
    candidates_df = lookup_join(existing_df, buckets_df, [*SESSION_KEY, "slot"])
    return candidates_df.withColumn("page", expr("if(may_change, page, NULL)")).select(
        *REACTION_EVENTS.columns
    )


def _store_reactions(batch: MicroBatch) -> None:
    events_df = batch.rows
    if batch.has_history(REACTION_EVENTS):
        events_df = events_df.unionByName(
            materialize(_read_attribution_candidates(batch))
        )
    # Write reactions first: if they are pending on a retry, the batch's events have not been appended yet.
    batch.upsert(REACTIONS, attribute_reactions(events_df))
    batch.append(REACTION_EVENTS, batch.rows)


def song_reactions(warehouse: Warehouse, events: DataFrame) -> Stream:
    """Maintain the song attributed to each like or dislike. The listen event may arrive after the reaction."""
    filtered_df = (
        filter_session_events(events)
        .filter(has_event_time())
        .filter(f"{IS_REACTION} OR {IS_LISTEN}")
    )
    tables = [REACTIONS, REACTION_EVENTS]
    return Stream(
        REACTIONS.name,
        warehouse,
        filtered_df.select(*REACTION_EVENTS.columns),
        tables,
        _store_reactions,
    )
