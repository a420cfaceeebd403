"""User engagement, retention and subscription conversion metrics.

Window functions run only on rows pre-aggregated by day, week or second, so the time range bounds partition size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    expr,
    lag,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    trunc,
    when,
)

from playmart.functions.clock import (
    DAY_SECONDS,
    seconds_to_timestamp,
    epoch_second,
    event_date,
    event_time,
    has_event_time,
    week_start,
)
from playmart.operators.frames import union_all
from playmart.operators.joins import lookup_join
from playmart.star.plays import IS_LISTEN, listens, weighted_plays
from playmart.storage.scratch import materialize

WEEK_DAYS, MONTH_DAYS = 7, 28
FUNNEL_STEPS = ("free_listen", "plans", "upgrade", "paid_listen")


def listening_profiles(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build one listening profile per user from their play totals by date, song and artist."""
    user_events = events.filter("user_id IS NOT NULL")
    plays = weighted_plays(
        user_events, catalog, ["user_id", "level", event_time().alias("time")]
    )
    daily_totals = plays.groupBy("user_id", expr("date(time) AS date")).agg(
        expr("sum(plays) AS plays"),
        expr("sum(if(level = 'paid', plays, 0)) AS paid"),
        expr("min(time) AS first_play"),
        expr("max(time) AS last_play"),
    )
    song_and_artist_totals = (
        weighted_plays(user_events, catalog, ["user_id"], ["song_id", "artist_id"])
        .groupingSets(
            [["user_id", "song_id"], ["user_id", "artist_id"]],
            "user_id",
            "song_id",
            "artist_id",
        )
        .agg(expr("sum(plays) AS its_plays"))
    )
    top_artist_expr = "min_by(artist_id, struct(-its_plays, artist_id)) FILTER (WHERE artist_id IS NOT NULL)"
    by_user = union_all([daily_totals, song_and_artist_totals]).groupBy("user_id")
    return by_user.agg(
        expr("sum(plays) AS play_count"),
        expr("count(song_id) AS song_count"),
        expr("count(date) AS active_days"),
        expr("min(first_play) AS first_play"),
        expr("max(last_play) AS last_play"),
        expr("sum(paid) / sum(plays) AS paid_share"),
        expr(f"{top_artist_expr} AS top_artist_id"),
    )


def active_users(events: DataFrame) -> DataFrame:
    """Return exact daily, weekly and monthly active user counts and new user counts for each date with activity.

    Each visit marks its user as active until their next visit or the end of the rolling window. These intervals never
    overlap, so each user is counted once per day and distinct counts can be computed as sums.
    """
    user_events = events.filter(has_event_time()).filter("user_id IS NOT NULL")
    visits = user_events.select("user_id", event_date().alias("date")).distinct()
    window = Window.partitionBy("user_id").orderBy("date")
    days_to_next = least(datediff(lead("date").over(window), "date"), lit(MONTH_DAYS))
    spans = visits.select(
        "date",
        days_to_next.alias("span"),
        lag("date").over(window).isNull().alias("is_first"),
    )
    exploded = (
        spans.groupBy("date", "span", "is_first")
        .count()
        .selectExpr("*", "explode(sequence(0, span - 1)) AS age")
    )
    user_counts = exploded.groupBy(expr("date_add(date, age) AS activity_date")).agg(
        expr("sum(if(age = 0, count, 0)) AS daily_users"),
        expr(f"sum(if(age < {WEEK_DAYS}, count, 0)) AS weekly_users"),
        expr("sum(count) AS monthly_users"),
        expr("sum(if(age = 0 AND is_first, count, 0)) AS new_users"),
    )
    return user_counts.filter("daily_users > 0")


def retention(events: DataFrame) -> DataFrame:
    """Compute weekly listener retention for each registration cohort, starting with the registration week."""
    listen_week = when(expr(IS_LISTEN), week_start(event_date())).alias("listen_week")
    registration_date = F.min(event_date("registration")).alias("registered")
    user_weeks = (
        events.filter("user_id IS NOT NULL")
        .groupBy("user_id", listen_week)
        .agg(registration_date)
    )

    user_window = Window.partitionBy("user_id")
    cohort_activity = user_weeks.select(
        "listen_week",
        week_start(F.min("registered").over(user_window)).alias("cohort_week"),
        (row_number().over(user_window.orderBy("listen_week")) == 1).alias(
            "stands_for_user"
        ),
    )
    cohort_counts = (
        cohort_activity.filter("cohort_week IS NOT NULL")
        .groupBy(
            "cohort_week",
            expr("int(datediff(listen_week, cohort_week) div 7) AS week_offset"),
        )
        .agg(
            expr("count_if(stands_for_user) AS members"),
            expr("count(*) AS active_users"),
        )
        .withColumn("cohort_size", expr("sum(members) OVER (PARTITION BY cohort_week)"))
    )
    return cohort_counts.filter("week_offset >= 0").selectExpr(
        "cohort_week",
        "week_offset",
        "cohort_size",
        "active_users",
        "active_users / cohort_size AS retention",
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count users at each step of the ordered funnel: free listen, plans page view, upgrade, paid listen.

    The first and last steps are aggregated together, which needs one join instead of three. A user completes the
    funnel if an upgrade falls between their first plans page view after a free listen and their last paid listen.
    """
    user_events = events.filter("user_id IS NOT NULL AND ts IS NOT NULL")
    listeners = (
        user_events.filter("page = 'NextSong'")
        .groupBy("user_id")
        .agg(
            expr("min(ts) FILTER (WHERE level = 'free') AS first_free"),
            expr("max(ts) FILTER (WHERE level = 'paid') AS last_paid"),
        )
    )
    free_listeners = materialize(listeners.filter("first_free IS NOT NULL"))
    funnel_events = user_events.filter("page IN ('Plans', 'Upgrade')").select(
        "user_id", "page", "ts"
    )
    step_times = (
        lookup_join(funnel_events, free_listeners, ["user_id"])
        .groupBy("user_id")
        .agg(
            expr(
                "min(ts) FILTER (WHERE page = 'Plans' AND ts > first_free) AS saw_plans"
            ),
            expr("max(ts) FILTER (WHERE page = 'Upgrade') AS last_upgrade"),
            expr(
                "max(ts) FILTER (WHERE page = 'Upgrade' AND ts < last_paid) AS last_used_upgrade"
            ),
        )
    )
    step_counts = free_listeners.unionByName(
        step_times, allowMissingColumns=True
    ).selectExpr(
        """array(count(first_free), count(saw_plans),
            count_if(last_upgrade > saw_plans), count_if(last_used_upgrade > saw_plans)) AS users"""
    )
    steps = step_counts.select(
        "users", posexplode(lit(list(FUNNEL_STEPS))).alias("index", "step_name")
    )
    conversion_expr = "try_divide(users[index], get(users, index - 1)) AS conversion"
    return steps.selectExpr(
        "index + 1 AS step", "step_name", "users[index] AS user_count", conversion_expr
    )


def subscription_movements(events: DataFrame) -> DataFrame:
    """Count new paying users, upgrades, downgrades and month-end paying users for each month.

    A user's month-end level comes from their last event and is carried forward through months with no events.
    """
    user_events = events.filter(has_event_time()).dropna(subset=["user_id", "level"])
    by_user_month = user_events.groupBy(
        "user_id", trunc(event_date(), "month").alias("month")
    )
    month_end_status = by_user_month.agg(
        expr("max_by(level = 'paid', struct(ts, event_id)) AS pays")
    )
    changes = month_end_status.withColumn(
        "paid_before", expr("lag(pays) OVER (PARTITION BY user_id ORDER BY month)")
    )
    totals = changes.groupBy("month").agg(
        expr("count(*) AS active_users"),
        expr("count_if(pays AND paid_before IS NULL) AS joined_paying"),
        expr("count_if(pays AND NOT paid_before) AS upgrades"),
        expr("count_if(paid_before AND NOT pays) AS downgrades"),
    )
    return totals.withColumn(
        "paying_users",
        expr("sum(joined_paying + upgrades - downgrades) OVER (ORDER BY month)"),
    )


def peak_concurrency(events: DataFrame) -> DataFrame:
    """Return the peak number of concurrent listens per date and the earliest listen start time at that peak.

    Uses a sweep line: each listen emits +1 at its start and -1 at its end. A listen that crosses midnight emits
    another +1 at the start of the next day, so each day can be processed independently.
    """
    valid_listens = (
        listens(events)
        .filter(has_event_time())
        .filter(f"length > 0 AND length <= {DAY_SECONDS}")
    )
    intervals = valid_listens.select(
        epoch_second().alias("start"), "length"
    ).selectExpr(
        f"floor(start / {DAY_SECONDS}) AS day",
        f"pmod(start, {DAY_SECONDS}) AS begins",
        "begins + ceil(length) AS ends",
    )
    deltas = intervals.selectExpr(f"""stack(4,
            day, begins, 1, true,
            day, ends, -1, false,
            day + 1, if(ends >= {DAY_SECONDS}, 0L, -1L), 1, false,
            day + 1, ends - {DAY_SECONDS}, -1, false
        ) AS (day, second, change, is_start)""")
    concurrency = (
        deltas.filter(f"second >= 0 AND second < {DAY_SECONDS}")
        .groupBy("day", "second")
        .agg(expr("sum(change) AS change"), expr("any(is_start) AS has_start"))
        .withColumn(
            "load",
            expr(
                "sum(change) OVER (PARTITION BY day ORDER BY second ROWS UNBOUNDED PRECEDING)"
            ),
        )
    )
    by_day = concurrency.filter("has_start").groupBy("day")
    peaks = by_day.agg(
        expr("max(load) AS peak_listens"),
        expr(f"max_by(second, load * {DAY_SECONDS} - second) AS second"),
    )
    peaks_with_time = peaks.withColumn(
        "peak_time", seconds_to_timestamp(f"day * {DAY_SECONDS} + second")
    )
    return peaks_with_time.selectExpr(
        "date(peak_time) AS listen_date", "peak_listens", "peak_time"
    )
