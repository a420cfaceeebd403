"""Forecast hourly listen counts for the next week.

Events are first aggregated to one count per hour, so later steps scale with the time range, not the event volume.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit

from playmart.functions.clock import (
    HOUR_MILLIS,
    epoch_hour,
    has_event_time,
    hour_start,
    midnight_millis,
)
from playmart.star.plays import listens
from playmart.storage.scratch import materialize

WEEK_HOURS = 168
TRAINING_WEEKS = 6

# Exponential decay factors per week of age. Seasonality changes slowly and volume quickly. Outlier timestamps far in
# the past decay to zero weight.
RHYTHM_MEMORY, VOLUME_MEMORY = 0.9, 0.5

# Base forecasts, ordered from most responsive to most stable.
_BASE_FORECASTS = (
    "last_week",
    "last_volume * hour_of_week_share",
    "usual_volume * hour_of_week_share",
    "usual_volume * weekday_share * hour_of_day_share",
)


def _with_base_forecasts(
    events: DataFrame, first_hour: int, training_weeks: int
) -> DataFrame:
    """Compute base forecasts (`guesses`) for each hour of the forecast and training weeks, using only prior weeks."""
    end_millis = (first_hour + WEEK_HOURS) * HOUR_MILLIS
    valid_listens = (
        listens(events).filter(has_event_time()).filter(f"ts < {end_millis}")
    )
    counts = valid_listens.groupBy((epoch_hour() - first_hour).alias("hour")).count()
    zero_counts = events.sparkSession.range(WEEK_HOURS, numPartitions=1).selectExpr(
        "id AS hour", "0L AS count"
    )

    exploded = counts.unionByName(zero_counts).selectExpr(
        "*", f"explode(sequence(0, {training_weeks})) AS weeks_before"
    )
    with_age = exploded.withColumn(
        "age", expr(f"-weeks_before - floor(hour / {WEEK_HOURS})")
    ).filter("age >= 0")
    slot_stats = with_age.groupBy(
        "weeks_before", expr(f"pmod(hour, {WEEK_HOURS}) AS slot")
    ).agg(
        expr("sum(if(age = 0, count, 0)) AS actual"),
        expr("sum(if(age = 1, count, 0)) AS last_week"),
        expr(f"sum(if(age > 0, count * pow({RHYTHM_MEMORY}, age), 0)) AS rhythm"),
        expr(
            f"sum(if(age > 0, count * pow({VOLUME_MEMORY}, age - 1) * {1 - VOLUME_MEMORY}, 0)) AS volume"
        ),
    )

    def seasonal_share_sql(period: str) -> str:
        subtotal, total = (
            f"sum(rhythm) OVER (PARTITION BY weeks_before{suffix})"
            for suffix in (f", {period}", "")
        )
        return f"nvl(try_divide({subtotal}, {total}), 0)"

    return slot_stats.selectExpr(
        "*",
        "sum(last_week) OVER (PARTITION BY weeks_before) AS last_volume",
        "sum(volume) OVER (PARTITION BY weeks_before) AS usual_volume",
        f"{seasonal_share_sql('slot')} AS hour_of_week_share",
        f"{seasonal_share_sql('slot div 24')} AS weekday_share",
        f"{seasonal_share_sql('slot % 24')} AS hour_of_day_share",
    ).selectExpr(
        "weeks_before",
        "slot",
        "actual",
        f"array({', '.join(_BASE_FORECASTS)}) AS guesses",
    )


def _fit_ensemble_weights(training: DataFrame) -> np.ndarray:
    """Fit least-squares weights for the base forecasts by solving the normal equations."""
    features = [f"guesses[{index}]" for index in range(len(_BASE_FORECASTS))]
    products = (
        f"nvl(sum({feature} * {other}), 0)"
        for feature in features
        for other in [*features, "actual"]
    )
    sums = np.reshape(training.selectExpr(*products).first(), (len(features), -1))
    return np.linalg.lstsq(sums[:, :-1], sums[:, -1], rcond=1e-6)[0]


def hourly_forecast(
    events: DataFrame, cutoff: date, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Return the `forecast` for the 168 hours starting at `cutoff`, with `actual_listens` for evaluation only.

    The forecast is an ensemble of four base forecasts, with weights fitted on the last `training_weeks`. The base
    forecasts use the full history. For a small audience with noisy counts, the weights favor long-term averages. For
    a large or growing one, they favor the latest week.
    """
    first_hour = midnight_millis(cutoff) // HOUR_MILLIS
    base_forecasts = materialize(
        _with_base_forecasts(events, first_hour, training_weeks)
    )
    weights = _fit_ensemble_weights(base_forecasts.filter("weeks_before > 0"))
    ensemble = sum(
        col("guesses")[index] * float(weight) for index, weight in enumerate(weights)
    )
    return base_forecasts.filter("weeks_before = 0").select(
        hour_start(f"(slot + {first_hour})").alias("hour_start"),
        col("actual").alias("actual_listens"),
        greatest(ensemble, lit(0.0)).alias("forecast"),
    )
