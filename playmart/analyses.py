"""Registry of named jobs: analyses of a loaded warehouse and jobs that run on a dataset directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import artists, audience, catalog, charts, sessions, sketches
from playmart.learning import forecast, outcomes, segments, tastes, vectors
from playmart.plans import dimensions
from playmart.quality import duplicates, matching, reconciliation
from playmart.schema import STAGING_EVENTS, STAGING_SONGS
from playmart.star import cubes, reports, tables
from playmart.storage.warehouse import Warehouse

JOB_PACKAGES = ("plans", "star", "quality", "analytics", "streaming", "learning")

# Each analysis takes a subset of the arguments `events`, `catalog` and `cutoff`.
ANALYSES: dict[str, Callable[..., DataFrame]] = {
    "users_first_level": tables.users_first_level,
    "songs_first_title": tables.songs_first_title,
    "artists_first_name": tables.artists_first_name,
    "denormalized_plays": tables.wide_plays,
    "user_level_history": dimensions.level_history,
    "top_songs_unique_dim": reports.top_song_ids,
    "top_artists_unique_dim": reports.top_artist_ids,
    "rollup_plays": cubes.calendar_rollup,
    "cube_plays": cubes.audience_cube,
    "pivot_weekday_hour": cubes.week_pivot,
    "lost_events": reconciliation.lost_events,
    "dedupe_events": duplicates.first_copies,
    "fanout_audit": reconciliation.fanout,
    "match_rate_daily": reconciliation.daily_match_rate,
    "missing_songs": reconciliation.missing_songs,
    "match_by_duration": matching.by_duration,
    "match_normalized": matching.by_normalized_text,
    "match_misspelled": matching.by_spelling,
    "weekly_song_chart": charts.weekly_chart,
    "top_artists_by_location": charts.local_favourites,
    "release_decade_mix": catalog.decade_mix,
    "plays_by_artist_origin": catalog.origin_grid,
    "catalog_long_tail": catalog.long_tail,
    "session_summary": sessions.summaries,
    "song_skip_rates": sessions.skip_rates,
    "next_song_transitions": sessions.next_songs,
    "user_listening_profile": audience.listening_profiles,
    "active_users_rolling": audience.active_users,
    "retention_cohorts": audience.retention,
    "upgrade_funnel": audience.upgrade_funnel,
    "subscription_movements": audience.subscription_movements,
    "peak_concurrent_listens": audience.peak_concurrency,
    "artists_played_together": artists.played_together,
    "artist_flow_rank": artists.flow_rank,
    "artist_identity_clusters": artists.identity_clusters,
    "approx_artist_listeners": sketches.artist_listeners,
    "approx_heavy_songs": sketches.heavy_songs,
    "approx_session_quantiles": sketches.session_length_quantiles,
    "artist_communities": tastes.scenes,
    "recommend_artists": tastes.recommendations,
    "song_vectors": vectors.song_vectors,
    "predict_inactive_users": outcomes.inactivity_risk,
    "predict_upgrades": outcomes.upgrade_propensity,
    "listener_segments": segments.listener_segments,
    "forecast_hourly_listens": forecast.hourly_forecast,
}


def analyze(warehouse: Warehouse, name: str, cutoff: date) -> DataFrame:
    """Run an analysis on the staged events and songs. Predictive models are trained on data before `cutoff`."""
    events = warehouse[STAGING_EVENTS]
    songs = warehouse[STAGING_SONGS]
    arg_loaders = {
        "events": events.read,
        "catalog": songs.read,
        "cutoff": lambda: cutoff,
    }
    parameters = inspect.signature(ANALYSES[name]).parameters
    return ANALYSES[name](
        **{
            arg_name: load()
            for arg_name, load in arg_loaders.items()
            if arg_name in parameters
        }
    )


def dataset_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each job package's `queries` module, keyed by name."""
    return {
        name: job
        for module in (
            import_module(f"playmart.{package}.queries") for package in JOB_PACKAGES
        )
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
