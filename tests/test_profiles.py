"""Check that bitmap-based distinct counts match regular exact distinct counts."""

from datetime import datetime, timedelta

from playmart.operators.frames import create_small_dataframe
from playmart.quality import audits
from tests.support import assert_same_rows


def test_bitmap_distinct_counts_are_exact_for_edge_cases(spark):
    integers = [None, -(2**63), 2**63 - 1, *range(-130, 130)]
    start_times = [
        datetime(1, 1, 2),
        datetime(1969, 12, 31, 23, 59),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 3, 30),
    ]
    timestamps = [
        None,
        *(
            start + timedelta(seconds=n // 2, microseconds=n % 2)
            for start in start_times
            for n in range(250)
        ),
    ]
    columns = [
        integers,
        [None, -(2**31), 0, 63, 64],
        timestamps,
        [None, 0.0, -0.0, float("nan"), 0.5],
        [None, "", "a", "A"],
    ]
    rows = (
        [*(column[n % len(column)] for column in columns), None] for n in range(2_000)
    )
    input_df = create_small_dataframe(
        spark,
        rows,
        "bit bigint, whole int, at timestamp_ntz, x double, text string, none int",
    )
    for df in (input_df, input_df.limit(0)):
        profile_df = audits.distinct_profile("odd", df)
        assert_same_rows(
            profile_df, audits.column_profile("odd", df).select(*profile_df.columns)
        )


def test_consecutive_ids_and_timestamps_share_bitmaps(spark):
    df = spark.range(64 * 60).selectExpr(
        "id", "timestamp_ntz'2025-01-01' + make_dt_interval(0, 0, 0, id) AS at"
    )
    assert audits._value_bitmaps(df).count() == 60 + 64
