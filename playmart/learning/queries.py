"""Run the models on a dataset folder. The default cutoffs hold out the end of the history for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.learning import forecast, outcomes, segments, tastes, vectors
from playmart.sources.dataset import Dataset

USER_CUTOFF = date(2025, 1, 23)
FORECAST_CUTOFF = date(2025, 2, 13)


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each artist to a community (`scene`), as a proxy for the genres missing from the metadata."""
    return tastes.scenes(Dataset(spark, data_dir).events)


def recommend_artists(
    spark: SparkSession, data_dir: str, cutoff: date = USER_CUTOFF
) -> DataFrame:
    """Recommend ten unheard artists to each user."""
    return tastes.recommendations(Dataset(spark, data_dir).events, cutoff)


def song_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for each song, so that songs played in similar contexts have similar vectors."""
    return vectors.song_vectors(Dataset(spark, data_dir).events)


def predict_inactive_users(
    spark: SparkSession, data_dir: str, cutoff: date = USER_CUTOFF
) -> DataFrame:
    """Predict the risk that each recently active user is inactive for the next four weeks."""
    return outcomes.inactivity_risk(Dataset(spark, data_dir).events, cutoff)


def predict_upgrades(
    spark: SparkSession, data_dir: str, cutoff: date = USER_CUTOFF
) -> DataFrame:
    """Predict the probability that each free user upgrades in the next four weeks."""
    return outcomes.upgrade_propensity(Dataset(spark, data_dir).events, cutoff)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by their listening hours."""
    return segments.listener_segments(Dataset(spark, data_dir).events)


def forecast_hourly_listens(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast hourly listen counts for the next week."""
    return forecast.hourly_forecast(Dataset(spark, data_dir).events, cutoff)
