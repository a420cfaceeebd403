"""Listener segmentation by time-of-day listening patterns."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from playmart.functions.clock import has_event_time, hour_of_day
from playmart.operators.frames import run_concurrently
from playmart.star.plays import listens
from playmart.storage.scratch import materialize

RESTARTS = 3


def _hourly_array_sql(template: str) -> str:
    return f"array({', '.join(template.format(hour=hour) for hour in range(24))})"


def _cluster_profiles(profiles: DataFrame, count: int) -> DataFrame:
    profiles = profiles.withColumn("features", array_to_vector("profile"))
    # K-means can converge to a poor local optimum, so fit several seeds and keep the lowest-cost model.
    estimators = (KMeans(k=count, maxIter=100, seed=seed) for seed in range(RESTARTS))
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(estimator.fit, profiles) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    segment_ids = np.argsort(
        np.argsort(np.argmax(best_model.clusterCenters(), axis=1))
    ).astype(np.int32)
    return best_model.transform(profiles).withColumn(
        "segment", lit(segment_ids)[col("prediction")]
    )


def listener_segments(
    events: DataFrame, count: int = 4, min_listens: int = 20
) -> DataFrame:
    """Cluster users by the share of their listens in each hour of the day.

    Segments are numbered in order of peak hour. `distance` is the squared distance from a user's profile to their
    segment's centroid. Users with fewer than `min_listens` listens have too little data and are excluded.
    """
    valid_listens = (
        listens(events).filter("user_id IS NOT NULL").filter(has_event_time())
    )
    shares = expr(
        f"{_hourly_array_sql('count_if(hour = {hour}) / count(*)')} AS profile"
    )
    users = (
        valid_listens.withColumn("hour", hour_of_day())
        .groupBy("user_id")
        .agg(expr("count(*) AS listen_count"), shares)
    )
    profiles = materialize(users.filter(f"listen_count >= {min_listens}"))
    if len(profiles.select("profile").distinct().take(2)) < 2:
        return profiles.selectExpr(
            "user_id", "listen_count", "0 AS segment", "0D AS distance"
        )

    segmented = _cluster_profiles(profiles, count)
    centroids = segmented.groupBy("segment").agg(
        expr(f"{_hourly_array_sql('avg(profile[{hour}])')} AS mean")
    )
    distance = "aggregate(zip_with(profile, mean, (a, b) -> (a - b) * (a - b)), 0D, (total, square) -> total + square)"
    return segmented.join(broadcast(centroids), "segment").selectExpr(
        "user_id", "listen_count", "segment", f"{distance} AS distance"
    )
