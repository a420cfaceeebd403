"""Audit and matching jobs that run on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.frames import union_all
from playmart.plans.load import Load
from playmart.plans.marts import CLEAN_EVENTS
from playmart.quality import audits, delivery, matching, reconciliation
from playmart.schema import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
)
from playmart.sources.dataset import Dataset
from playmart.star import staging, tables
from playmart.storage.warehouse import Warehouse

HISTORY = {"listen_events": STAGING_EVENTS, "song_catalog": STAGING_SONGS}


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every text column of the history tables against its byte limit."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        audits.length_violations(name, dataset.read(name), spec)
        for name, spec in HISTORY.items()
    )


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-load check: report the rows that each table would quarantine for a missing required value."""
    dataset = Dataset(spark, data_dir)
    derived_tables = tables.derive_tables_for_counting(dataset.events, dataset.catalog)
    derived_tables |= {
        ARTISTS.name: tables.artists(dataset.catalog),
        TIME.name: tables.time(derived_tables[SONGPLAYS.name]),
    }
    return union_all(
        audits.null_violations(derived_tables[spec.name], spec)
        for spec in WAREHOUSE_TABLES
        if spec != USERS
    )


def identity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-load check: report whether the surrogate keys of the delivery's tables are unique and valid."""
    dataset = Dataset(spark, data_dir)
    load = Load(Warehouse.temporary(spark))
    load.stage_raw(dataset.log_lines, dataset.song_files, dataset.paths)
    load.build_star(only=[USERS, SONGS, ARTISTS])
    identity_specs = [spec for spec in WAREHOUSE_TABLES if spec.identity]
    return union_all(
        audits.surrogate_key_audit(load.warehouse[spec].read(), spec)
        for spec in identity_specs
    )


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-load check: report the stored plays that match zero or multiple rows in each dimension."""
    dataset = Dataset(spark, data_dir)
    load = Load(Warehouse.temporary(spark))
    load.stage_typed(dataset.events, dataset.catalog)
    load.build_star()
    return audits.orphan_audit(load.warehouse.read())


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate keys in each of the seven tables."""
    dataset = Dataset(spark, data_dir)
    return audits.key_audit(
        tables.derive_tables_for_counting(dataset.events, dataset.catalog)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the history tables."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        audits.column_profile(name, dataset.read(name)) for name in HISTORY
    )


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and value types in the raw delivery."""
    dataset = Dataset(spark, data_dir)
    return delivery.key_drift(dataset.log_lines, dataset.song_files, dataset.paths)


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report type coercion outcomes for the numeric columns of the raw delivery."""
    dataset = Dataset(spark, data_dir)
    return delivery.audit_type_coercions(
        dataset.log_lines, dataset.song_files, dataset.paths
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered events by arrival delay in days."""
    dataset = Dataset(spark, data_dir)
    return delivery.count_arrival_delays(
        staging.select_accepted(
            staging.check_log_lines(dataset.log_lines, dataset.paths)
        )
    )


def fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the songs whose duplicate catalog rows cause join fan-out in plays."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.fanout(dataset.events, dataset.catalog)


def match_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging with the fact table by date."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.daily_match_rate(dataset.events, dataset.catalog)


def missing_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songs that have listens but are missing from the catalog."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.missing_songs(dataset.events, dataset.catalog)


def lost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events missing from the log, by session start date."""
    return reconciliation.lost_events(Dataset(spark, data_dir).events)


def match_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one song per matched event, chosen by nearest duration."""
    dataset = Dataset(spark, data_dir)
    return matching.by_duration(dataset.events, dataset.catalog)


def match_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songs that fail to match only because of case, whitespace or Unicode form."""
    dataset = Dataset(spark, data_dir)
    return matching.by_normalized_text(dataset.events, dataset.catalog)


def match_misspelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely song for each slightly misspelled title."""
    dataset = Dataset(spark, data_dir)
    return matching.by_spelling(dataset.events, dataset.catalog)
