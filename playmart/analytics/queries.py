"""Listening analytics jobs that run on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import artists, audience, catalog, charts, sessions, sketches
from playmart.sources.dataset import Dataset
from playmart.storage.warehouse import Warehouse


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most played songs per week, with their previous week's rank."""
    data = Dataset(spark, data_dir)
    return charts.weekly_chart(data.events, data.catalog)


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most played artists per listener location."""
    data = Dataset(spark, data_dir)
    return charts.local_favourites(data.events, data.catalog)


def release_decade_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by subscription level and release decade."""
    data = Dataset(spark, data_dir)
    return catalog.decade_mix(data.events, data.catalog)


def plays_by_artist_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by artist location on a five-degree grid."""
    data = Dataset(spark, data_dir)
    return catalog.origin_grid(data.events, data.catalog)


def catalog_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of plays by catalogue decile."""
    data = Dataset(spark, data_dir)
    return catalog.long_tail(data.events, data.catalog)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per logged session."""
    return sessions.summaries(Dataset(spark, data_dir).events)


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each song is skipped before its midpoint."""
    return sessions.skip_rates(Dataset(spark, data_dir).events)


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent next songs for each song."""
    return sessions.next_songs(Dataset(spark, data_dir).events)


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per listener."""
    data = Dataset(spark, data_dir)
    return audience.listening_profiles(data.events, data.catalog)


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active users for each date with activity."""
    return audience.active_users(Dataset(spark, data_dir).events)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly listener retention for each registration-week cohort."""
    return audience.retention(Dataset(spark, data_dir).events)


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each step of the free-to-paid conversion funnel."""
    return audience.upgrade_funnel(Dataset(spark, data_dir).events)


def subscription_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upgrades, downgrades and paying users per month."""
    return audience.subscription_movements(Dataset(spark, data_dir).events)


def peak_concurrent_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent listens per day."""
    return audience.peak_concurrency(Dataset(spark, data_dir).events)


def artists_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artist pairs that co-occur in at least three sessions."""
    return artists.played_together(Dataset(spark, data_dir).events)


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over artist-to-artist transitions."""
    return artists.flow_rank(Dataset(spark, data_dir).events)


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids that refer to the same artist, based on shared names."""
    return artists.identity_clusters(Dataset(spark, data_dir).catalog)


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct listeners per artist."""
    data = Dataset(spark, data_dir)
    return sketches.artist_listeners(data.events, data.catalog)


def approx_listener_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per period from stored daily sketches."""
    daily = sketches.daily_listeners(Dataset(spark, data_dir).events)
    return sketches.listener_rollup(
        Warehouse.temporary(spark).store(sketches.DAILY_LISTENERS, daily)
    )


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters: songs that account for at least 0.1% of all listens."""
    return sketches.heavy_songs(Dataset(spark, data_dir).events)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session length quantiles per month."""
    return sketches.session_length_quantiles(Dataset(spark, data_dir).events)
