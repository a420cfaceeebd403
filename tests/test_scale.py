"""Scalability tests: efficient query plans, no join explosion, and safe task retries."""

import re
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from playmart.analytics import queries as analytics
from playmart.operators import joins
from playmart.plans.load import Load
from playmart.schema import LOG_REJECTS, STAGING_EVENTS
from playmart.sources.dataset import Dataset
from playmart.star import queries, reports, staging, tables
from playmart.star.plays import counted_plays, keyed_catalog, weighted_plays
from playmart.storage.scratch import materialize
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    data_dir,
    make_events,
    make_log_lines,
    lose_executor_state,
    physical_plan,
    settings,
)


def test_top_songs_prunes_columns_and_avoids_global_sort(spark):
    plan = physical_plan(queries.top_songs(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<artist:string,song:string>" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("report", [queries.top_songs, queries.top_artists])
def test_report_broadcasts_small_dimension_without_sizing_aggregates(spark, report):
    with mock.patch.object(
        joins, "size_in_bytes", wraps=joins.size_in_bytes
    ) as size_spy:
        plan = physical_plan(report(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert not any(
        "Aggregate" in physical_plan(call.args[0]) for call in size_spy.call_args_list
    )


def test_report_salts_hot_key_of_large_dimension(spark):
    catalog_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS song_id", "hex(id) AS title"
    )
    plays_df = spark.range(3).selectExpr("id AS song_id", "1 AS plays")
    with settings(spark, {joins.BROADCAST_SETTING: "100000"}):
        report_df = reports.top_songs(plays_df, catalog_df.distinct(), 1, catalog_df)
        assert "SortMergeJoin" in physical_plan(report_df) and "_salt" in physical_plan(
            report_df
        )
        assert_same_rows(report_df, [("0", 1, 1)])


def test_fits_broadcast_skips_measuring_table_far_over_threshold(spark):
    catalog_df = keyed_catalog(Dataset(spark, data_dir("sf0.1")).catalog, "song_id")
    with settings(spark, {joins.BROADCAST_SETTING: "1000"}):
        assert joins.fits_broadcast(catalog_df.filter("song_id = 'none'"))
        with mock.patch.object(joins, "size_in_bytes") as size_mock:
            assert not joins.fits_broadcast(catalog_df) and not size_mock.called


def test_slice_filter_is_pushed_down_to_parquet_scan(spark):
    assert "EqualTo(level,paid)" in physical_plan(
        queries.slice_level(spark, data_dir("sf0.001"))
    )


def test_each_line_is_parsed_once(spark):
    plan = physical_plan(
        staging.select_accepted(
            staging.check_log_lines(make_log_lines(spark, ["{}"]))
        ).filter("ts > 0")
    )
    assert len(re.findall("from_json|JsonToStructs", plan)) == 1


@pytest.fixture
def hit(spark):
    """Return a million listen events for one song and a catalog that lists it under 50,000 IDs, twice each."""
    events_df = spark.range(10**6).selectExpr(
        "'a' AS artist", "'s' AS song", "id % 2 AS user_id"
    )
    return events_df, spark.range(10**5).selectExpr(
        "'a' AS artist_name", "'s' AS title", "id div 2 AS song_id"
    )


@pytest.mark.parametrize("plays", [weighted_plays, counted_plays])
def test_play_counts_avoid_join_explosion(hit, plays):
    assert_same_rows(
        plays(*hit, ["user_id"], ["song_id"]).selectExpr("count(*)", "sum(plays)"),
        [(10**5, 10**11)],
    )


def test_top_songs_handles_100_billion_plays(hit):
    report_df = reports.top_songs(
        counted_plays(*hit, of_song=["song_id"]), hit[1].distinct()
    )
    assert_same_rows(report_df, [("s", 10**11, 1)])


def test_fact_join_splits_skewed_catalog_partition(spark):
    events_df = make_events(
        spark,
        [{"artist": "a", "song": str(number)} for number in [*range(50), *[1] * 50]],
    )
    catalog_df = spark.range(200_000, numPartitions=8).selectExpr(
        "'a' AS artist_name",
        "string(if(id % 2 = 0, 0, id)) AS title",
        "md5(hex(id)) AS song_id",
        "'A' AS artist_id",
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, NO_BROADCASTS | skew_join_conf):
        plays_df = tables.songplays(events_df, catalog_df)
        assert plays_df.toArrow().num_rows == 100_075
        assert "SortMergeJoin(skew=true)" in physical_plan(plays_df)


def test_task_retries_stage_each_line_once_with_unique_key(spark, warehouse):
    # The task failure and malformed lines are synthetic.
    @udf("boolean", useArrow=False)
    def fail_on_first_attempt(row_id):
        if row_id % 5_000_000 == 4_000_000 and TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor was lost.")
        return True

    ids_df = (
        spark.range(20_000_000, numPartitions=4)
        .filter("id % 10000 = 0")
        .filter(fail_on_first_attempt("id"))
    )
    line_expr = """if(id % 1000000 = 0, 'bad', concat('{"ts": ', id, '}')) AS line"""
    Load(warehouse).stage_events(
        ids_df.selectExpr("'log' AS file_path", "id AS line_no", line_expr)
    )
    staged_df = warehouse[STAGING_EVENTS].read()
    assert (
        staged_df.selectExpr(
            "count(*)", "count(DISTINCT ts)", "count(DISTINCT event_id)"
        ).first()
        == (1_980,) * 3
    )
    assert warehouse[LOG_REJECTS].read().count() == 20


@pytest.mark.parametrize(
    "query", [analytics.song_skip_rates, analytics.top_artists_by_location]
)
def test_result_is_unchanged_after_executor_state_loss(spark, query):
    with settings(spark, NO_BROADCASTS):
        result_df = query(spark, data_dir("sf0.001"))
        rows_before = result_df.collect()
        lose_executor_state(spark)
        assert_same_rows(result_df.collect(), rows_before)


def test_large_catalog_join_avoids_shuffling_popular_song_events(spark):
    songs = [number % 10 if number % 5 else number for number in range(10_000)]
    events_df = materialize(
        make_events(
            spark, [{"artist": "a", "song": str(song)} for song in songs] + [{}]
        )
    )
    catalog_df = spark.range(4, 2_000, numPartitions=1).selectExpr(
        "'a' AS artist_name",
        "string(id div 2) AS title",
        "string(id % 2) AS song_id",
        "string(NULL) AS artist_id",
    )
    with (
        settings(spark, {joins.BROADCAST_SETTING: "5000"}),
        mock.patch.object(
            joins, "salted_join", wraps=joins.salted_join
        ) as salted_join_spy,
    ):
        plays_df = tables.songplays(events_df, materialize(catalog_df)).select(
            "songplay_id", "song_id"
        )
    assert salted_join_spy.call_args.args[0].count() == 2_000
    assert_same_rows(
        plays_df,
        [
            (n, song_id)
            for n, song in enumerate(songs)
            if 2 <= song < 1_000
            for song_id in "01"
        ],
    )
