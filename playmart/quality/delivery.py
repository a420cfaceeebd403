"""Audit a raw delivery for schema drift, numeric type coercion and late-arriving events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, expr, lit

from playmart.functions.clock import event_date
from playmart.functions.json_values import member_types, number_sql
from playmart.functions.text import ascii_lower
from playmart.operators.frames import repartition_if_small, union_all
from playmart.schema import STAGING_EVENTS, STAGING_SONGS, TableSpec
from playmart.sources.path_list import PathList, top_level_key
from playmart.star import staging


def key_drift(lines_df: DataFrame, files_df: DataFrame, paths: PathList) -> DataFrame:
    """Report every top-level key and value type in the raw JSON, and whether staging reads that key."""

    def profile_keys(
        source: str, records_df: DataFrame, json_column: str, is_loaded: Column
    ) -> DataFrame:
        members_df = member_types(
            repartition_if_small(records_df.select("file_path", json_column)),
            json_column,
        )
        by_key_type = (
            members_df.groupBy("json_key", "json_type", "file_path")
            .count()
            .groupBy("json_key", "json_type")
        )
        key_stats_df = by_key_type.agg(
            expr("sum(count) AS record_count"), expr("min(file_path) AS first_file")
        )
        return key_stats_df.select(
            lit(source).alias("source"), "*", is_loaded.alias("is_loaded")
        )

    return union_all(
        [
            profile_keys(
                "logs",
                lines_df,
                "line",
                col("json_key").isin(*map(top_level_key, paths.values())),
            ),
            profile_keys(
                "songs",
                files_df,
                "body",
                ascii_lower("json_key").isin(STAGING_SONGS.columns),
            ),
        ]
    )


def audit_type_coercions(
    lines_df: DataFrame, files_df: DataFrame, paths: PathList
) -> DataFrame:
    """Count each numeric column's values by cast outcome: `converted`, `missing`, `empty` or `invalid`.

    Empty strings are silently loaded as null, so this is the only place they are reported.
    """

    def count_outcomes(source: str, raw_df: DataFrame, spec: TableSpec) -> DataFrame:
        structs_sql = ", ".join(
            f"""struct('{field.name}' AS column_name,
                CASE
                    WHEN {field.name} IS NULL THEN 'missing'
                    WHEN {field.name} = '' THEN 'empty'
                    WHEN {number_sql(field.name, field.type)} IS NULL THEN 'invalid'
                    ELSE 'converted'
                END AS outcome)"""
            for field in spec.supplied_fields
            if not field.is_text
        )
        outcomes_df = raw_df.selectExpr(
            f"'{source}' AS source",
            f"inline(if(is_object, array({structs_sql}), NULL))",
        )
        return outcomes_df.groupBy("source", "column_name", "outcome").agg(
            expr("count(*) AS value_count")
        )

    log_counts_df = count_outcomes(
        "logs", staging.extract_log_fields(lines_df, paths), STAGING_EVENTS
    )
    return log_counts_df.unionByName(
        count_outcomes("songs", staging.extract_song_fields(files_df), STAGING_SONGS)
    )


def count_arrival_delays(staged_events_df: DataFrame) -> DataFrame:
    """Count events by delivery date (parsed from the file name prefix) and number of days late."""
    date_sql = r"regexp_extract(substring_index(file_path, '/', -1), r'\A(?!0000)\d{4}-\d\d-\d\d', 0)"
    dated_df = staged_events_df.withColumn(
        "delivery_date", expr(f"try_cast(nullif({date_sql}, '') AS date)")
    )
    by_date_and_delay = dated_df.groupBy(
        "delivery_date", datediff("delivery_date", event_date()).alias("days_late")
    )
    return by_date_and_delay.agg(expr("count(*) AS event_count"))
