"""Test that incremental warehouse updates are idempotent and can resume after any interruption.

All records, including malformed ones, are synthetic test data.
"""

import shutil
from datetime import date, datetime

import pytest

from playmart.functions.clock import to_millis
from playmart.plans import marts
from playmart.plans.load import Load
from playmart.quality.audits import orphan_audit
from playmart.schema import (
    LOG_REJECTS,
)
from playmart.star import tables
from tests.support import (
    assert_same_rows,
    make_catalog,
    make_events,
    make_log_lines,
    local_files,
    stop_after_each_commit,
)

HIT = {"artist": "Ana", "song": "Hit"}
LATE = {"artist": "Ana", "song": "Late"}
CATALOG = [{"song_id": "S1", "artist_id": "A1", "artist_name": "Ana", "title": "Hit"}]
JANUARY = to_millis(datetime(2025, 1, 1))
FEBRUARY = to_millis(datetime(2025, 2, 1))


@pytest.fixture
def loaded(spark, warehouse):
    initial_load = Load(warehouse)
    initial_load.stage_typed(
        make_events(spark, [{**HIT, "ts": 1_000}, {**LATE, "ts": 2_000}]),
        make_catalog(spark, CATALOG),
    )
    initial_load.build_star()
    return warehouse


def test_daily_plays_refresh_counts_each_log_file_once(spark, warehouse):
    catalog = make_catalog(spark, CATALOG)
    marts.initialize_daily_plays(
        warehouse,
        make_events(spark, [{**HIT, "ts": JANUARY}, {**HIT, "ts": 0}]),
        catalog,
    )
    first_batch = make_log_lines(
        spark, [{**HIT, "ts": JANUARY}] * 2 + ["{"], "logs/first.json"
    )
    stop_after_each_commit(
        lambda: marts.refresh_daily_plays(warehouse, first_batch, catalog)
    )

    both_batches = first_batch.union(
        make_log_lines(spark, [{**HIT, "ts": FEBRUARY}], "logs/second.json")
    )
    expected = [
        (date(1970, 1, 1), "S1", 1, 0),
        (date(2025, 1, 1), "S1", 3, 0),
        (date(2025, 2, 1), "S1", 1, 1),
    ]
    assert_same_rows(
        marts.refresh_daily_plays(warehouse, both_batches, catalog), expected
    )
    assert_same_rows(
        marts.refresh_daily_plays(warehouse, both_batches, catalog),
        [(*row[:3], 0) for row in expected],
    )
    assert warehouse[LOG_REJECTS].read().count() == 1


def test_reload_month_preserves_other_partitions(spark, warehouse):
    events = make_events(
        spark,
        [
            {**HIT, "ts": ts}
            for ts in (JANUARY - 1, JANUARY, FEBRUARY - 1, FEBRUARY, None)
        ]
        * 2,
    )
    catalog = make_catalog(spark, CATALOG)
    monthly_table = warehouse[marts.MONTHLY_SONGPLAYS]
    monthly_table.replace(tables.songplays(events, catalog))
    other_partition_files = [
        file
        for file in local_files(monthly_table.read())
        if "/year=2025/month=1/" not in file
    ]
    for year, month in [(2025, 1), (2025, 1), (2031, 7)]:
        marts.reload_month(warehouse, events, catalog, year, month)
        assert sorted(row.songplay_id for row in monthly_table.read().collect()) == [
            0,
            1,
            2,
            3,
            4,
            5,
            8,
            9,
        ]
        assert set(other_partition_files) < set(local_files(monthly_table.read()))
