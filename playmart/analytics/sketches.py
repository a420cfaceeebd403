"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    month,
    percentile_approx,
    year,
)

from playmart.analytics.sessions import SESSION_KEY, filter_session_events
from playmart.functions.clock import event_date, has_event_time
from playmart.schema import TableSpec, make_fields
from playmart.star.plays import listens, weighted_plays

# HyperLogLog with 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
HLL_BITS = 14
QUANTILE_ACCURACY = 10_000
MERGE_GROUPS = 512

DAILY_LISTENERS = TableSpec(
    "daily_listeners",
    make_fields(listen_date="date", listen_count="bigint", listeners="binary"),
    sort_key=("listen_date",),
)


def artist_listeners(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the exact play count and approximate distinct listener count per artist id."""
    plays = weighted_plays(
        events, catalog.filter("artist_id IS NOT NULL"), ["user_id"], ["artist_id"]
    )
    return plays.groupBy("artist_id").agg(
        expr("sum(plays) AS play_count"),
        hll_sketch_estimate(hll_sketch_agg("user_id", HLL_BITS)).alias(
            "listener_estimate"
        ),
    )


def daily_listeners(events: DataFrame) -> DataFrame:
    """Return the listen count and a mergeable HyperLogLog sketch of listeners per date, excluding null user ids."""
    valid_listens = (
        listens(events).filter("user_id IS NOT NULL").filter(has_event_time())
    )
    by_date = valid_listens.groupBy(event_date().alias("listen_date"))
    return by_date.agg(
        expr("count(*) AS listen_count"),
        hll_sketch_agg("user_id", HLL_BITS).alias("listeners"),
    )


def listener_rollup(daily: DataFrame) -> DataFrame:
    """Roll up `daily_listeners` output into listen counts and listener estimates by day, month, year and overall."""
    dated = daily.selectExpr(
        "*",
        "year(listen_date) AS year",
        "month(listen_date) AS month",
        "day(listen_date) AS day",
    )
    period_totals = dated.rollup("year", "month", "day").agg(
        expr("3 - bit_count(grouping_id()) AS depth"),
        expr("sum(listen_count) AS listen_count"),
        expr("hll_sketch_estimate(hll_union_agg(listeners)) AS listener_estimate"),
    )
    return period_totals.select(
        "depth", "year", "month", "day", "listen_count", "listener_estimate"
    )


def heavy_songs(events: DataFrame, share: float = 0.001) -> DataFrame:
    """Return heavy-hitter songs with estimated listen counts.

    The result includes every song with at least `share` of all listens and none with less than `share / 2`. Each task
    builds a frequent-items sketch, so shuffle size does not grow with the number of songs. Sketches are merged in two
    stages to avoid sending them all to a single task.
    """
    # A sketch with m counters has an error of at most 3.5 / m of the total, which here is `share / 4`.
    num_counters = math.ceil(14 / share)
    # The length prefix lets artist and song be split again, whatever characters they contain.
    items = listens(events).selectExpr(
        "concat(length(artist), ':', artist, song) AS item",
        f"spark_partition_id() % {MERGE_GROUPS} AS merge_group",
    )
    partial_sketches = items.groupBy("merge_group").agg(
        expr(f"approx_top_k_accumulate(item, {num_counters}) AS sketch"),
        expr("count(*) AS listens"),
    )
    # A global merge would fail on empty input, whereas grouping by a constant returns no rows.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        expr("sum(listens) AS total_listens"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {num_counters}))", "total_listens"
    )
    frequent = estimates.filter(col("count") >= col("total_listens") * (0.75 * share))
    return frequent.selectExpr(
        "*", "instr(item, ':') AS colon", "int(left(item, colon - 1)) AS artist_length"
    ).selectExpr(
        "substring(item, colon + 1, artist_length) AS artist",
        "substring(item, colon + 1 + artist_length) AS song",
        "count AS listen_estimate",
        "total_listens",
    )


def session_length_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of session length, grouped by session start month."""
    by_session = (
        filter_session_events(events).filter(has_event_time()).groupBy(*SESSION_KEY)
    )
    durations = by_session.agg(
        expr("min(ts) AS first_ts"), expr("max(ts) - min(ts) AS length_ms")
    )
    start_date = event_date("first_ts")
    monthly_stats = durations.groupBy(
        year(start_date).alias("year"), month(start_date).alias("month")
    ).agg(
        expr("count(*) AS session_count"),
        percentile_approx("length_ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
            "lengths"
        ),
    )
    return monthly_stats.selectExpr(
        "* EXCEPT (lengths)",
        "lengths[0] p50_ms",
        "lengths[1] p90_ms",
        "lengths[2] p99_ms",
    )
