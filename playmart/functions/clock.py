"""Event time and calendar fields.

Logs store epoch milliseconds. Event time is that value truncated toward zero to whole seconds and interpreted as a UTC
TIMESTAMP_NTZ. It is null outside the years 1 to 9999. Nothing here depends on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    dayofweek,
    expr,
    hour,
    lit,
    make_date,
    pmod,
    trunc,
    weekofyear,
)

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
MINUTE_MILLIS = 60_000
HOUR_MILLIS = 1_000 * HOUR_SECONDS
DAY_MILLIS = 1_000 * DAY_SECONDS

EPOCH = datetime(1970, 1, 1)


def to_millis(timestamp: datetime) -> int:
    """Convert a naive UTC datetime to epoch milliseconds."""
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def midnight_millis(day: date) -> int:
    """Return midnight UTC on the given date as epoch milliseconds."""
    return to_millis(datetime(day.year, day.month, day.day))


def _in_datetime_range_sql(millis_col: str) -> str:
    return f"{millis_col} >= {to_millis(datetime.min)} AND {millis_col} <= {to_millis(datetime.max)}"


def _epoch_seconds_sql(millis_col: str) -> str:
    return f"if({_in_datetime_range_sql(millis_col)}, {millis_col} div 1000, NULL)"


def has_event_time(millis_col: str = "ts") -> Column:
    """Return a predicate for rows with a valid event time. It can be pushed down to the Parquet scan."""
    return expr(_in_datetime_range_sql(millis_col))


def in_month(year: int, month: int, millis_col: str = "ts") -> Column:
    """Return a predicate for events in a calendar month. Its bounds on `millis_col` are pushed down to Parquet."""
    start = to_millis(datetime(year, month, 1))
    # Before the epoch, truncating toward zero moves a timestamp forward by up to a second.
    range_filter = col(millis_col).between(start - 1_000, start + 31 * DAY_MILLIS)
    return range_filter & (
        trunc(event_date(millis_col), "month")
        == make_date(lit(year), lit(month), lit(1))
    )


def epoch_second(millis_col: str = "ts") -> Column:
    """Return the event time as seconds since the epoch."""
    return expr(_epoch_seconds_sql(millis_col))


def epoch_hour(millis_col: str = "ts") -> Column:
    """Return the event time as hours since the epoch, rounded down."""
    return expr(f"floor({_epoch_seconds_sql(millis_col)} / {HOUR_SECONDS})")


def hour_of_day(millis_col: str = "ts") -> Column:
    return pmod(epoch_hour(millis_col), 24).cast("int")


def week_partition_sql(time_expr: str = "ts", per_day: int = DAY_MILLIS) -> str:
    """Build SQL for the weekly partition number of an epoch time measured in `per_day` units per day.

    Null times and times before 1970 or after 2100 are clamped to the first or last partition, so bad timestamps
    create no extra partitions.
    """
    return f"int(least(greatest({time_expr} div {7 * per_day}, 0), {(datetime(2101, 1, 1) - EPOCH).days // 7}))"


def seconds_to_timestamp(seconds_expr: str) -> Column:
    """Convert a SQL expression in epoch seconds to a timestamp."""
    return expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '1' SECOND * ({seconds_expr})"
    )


def hour_start(hour_expr: str) -> Column:
    """Return the start timestamp of an `epoch_hour`."""
    return seconds_to_timestamp(f"{hour_expr} * {HOUR_SECONDS}")


def event_time(millis_col: str = "ts") -> Column:
    return seconds_to_timestamp(_epoch_seconds_sql(millis_col))


def event_date(millis_col: str = "ts") -> Column:
    return expr(
        f"date_from_unix_date(int(floor({_epoch_seconds_sql(millis_col)} / {DAY_SECONDS})))"
    )


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def weekday(timestamp: Column | str) -> Column:
    """Return the day of the week, from 0 for Sunday to 6 for Saturday."""
    return dayofweek(timestamp) - 1


def calendar_fields(timestamp: Column | str) -> dict[str, Column]:
    """Return the time dimension columns. `week` is the ISO week, while `year` is the calendar year."""
    return {
        "hour": hour(timestamp),
        "day": dayofmonth(timestamp),
        "week": weekofyear(timestamp),
        "month": F.month(timestamp),
        "year": F.year(timestamp),
        "weekday": weekday(timestamp),
    }
