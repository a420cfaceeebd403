"""Audit typed tables against their declared constraints. Each audit scans a table once, regardless of column count."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.operators.frames import create_small_dataframe, union_all
from playmart.schema import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    TableSpec,
)
from playmart.star.reports import row_weight

# The declared key or join key of each table. None of these is enforced.
AUDITED_KEYS = {
    STAGING_EVENTS.name: "event_id",
    STAGING_SONGS.name: "song_id",
    SONGPLAYS.name: "songplay_id",
    USERS.name: "user_id",
    SONGS.name: "song_id",
    ARTISTS.name: "artist_id",
    TIME.name: "start_time",
}


def _aggregate_per_column(
    table_name: str, df: DataFrame, agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Aggregate the whole table into one row per column. `agg_exprs` maps each column to its SQL aggregates."""
    structs_sql = ", ".join(
        f"struct('{column}' AS column_name, {sql})" for column, sql in agg_exprs.items()
    )
    metrics_df = df.agg(expr(f"array({structs_sql}) AS findings"))
    return metrics_df.selectExpr(f"'{table_name}' AS table_name", "inline(findings)")


def length_violations(table_name: str, df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each text column's maximum length in UTF-8 bytes and the number of values that exceed its limit."""
    agg_exprs = {
        field.name: f"""
            {field.byte_limit} AS byte_limit,
            max(octet_length({field.name})) AS max_bytes,
            count_if(octet_length({field.name}) > {field.byte_limit}) AS violations"""
        for field in spec.fields
        if field.byte_limit
    }
    return _aggregate_per_column(table_name, df, agg_exprs)


def null_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the nulls in each required column present in `df`."""
    weight = row_weight(df)
    agg_exprs = {
        field.name: f"""
            nvl(sum({weight}), 0) AS row_count,
            nvl(sum({weight}) FILTER (WHERE {field.name} IS NULL), 0) AS violations"""
        for field in spec.fields
        if field.required and field.name in df.columns
    }
    return _aggregate_per_column(spec.name, df, agg_exprs)


def surrogate_key_audit(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count a stored table's rows, distinct surrogate keys and invalid (null or negative) surrogate keys."""
    agg_sql = f"""
        count(*) AS row_count,
        count(DISTINCT {spec.identity}) AS distinct_keys,
        count_if({spec.identity} IS NULL OR {spec.identity} < 0) AS invalid_keys"""
    return _aggregate_per_column(spec.name, df, {spec.identity: agg_sql})


def key_audit(
    table_dfs: Mapping[str, DataFrame], key_columns: Mapping[str, str] = AUDITED_KEYS
) -> DataFrame:
    """Count the null, distinct and duplicate keys in each table."""

    def audit_table(table_name: str, key: str) -> DataFrame:
        df = table_dfs[table_name]
        key_counts_df = df.groupBy(key).agg(expr(f"sum({row_weight(df)}) AS holders"))
        return key_counts_df.selectExpr(
            f"'{table_name}' AS table_name",
            f"'{key}' AS key_column",
            f"nvl(sum(holders) FILTER (WHERE {key} IS NULL), 0) AS null_keys",
            f"count({key}) AS distinct_keys",
            f"count({key}) FILTER (WHERE holders > 1) AS repeated_keys",
            f"nvl(max(holders) FILTER (WHERE {key} IS NOT NULL), 0) AS max_rows_per_key",
        )

    return union_all(
        audit_table(table_name, key) for table_name, key in key_columns.items()
    )


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Return each column's null, empty-string and exact distinct counts, and the frequency of its most common value.

    Columns are unpivoted and counted by value, so they all share one shuffle of partial counts.
    """

    def build_struct_sql(position: int, column: str, type_name: str) -> str:
        field_exprs = {
            "text": "string(NULL)",
            "whole": "bigint(NULL)",
            "fraction": "double(NULL)",
        }
        value_field = {"int": "whole", "bigint": "whole", "double": "fraction"}.get(
            type_name, "text"
        )
        field_exprs[value_field] = field_exprs[value_field].replace(
            "NULL", f"`{column}`"
        )
        return f"struct({position} AS position, {', '.join(f'{sql} AS {name}' for name, sql in field_exprs.items())})"

    structs_sql = ", ".join(
        build_struct_sql(position, *column) for position, column in enumerate(df.dtypes)
    )
    counts_df = (
        df.selectExpr(f"inline(array({structs_sql}))")
        .groupBy("position", "text", "whole", "fraction")
        .count()
    )
    is_null = "text IS NULL AND whole IS NULL AND fraction IS NULL"
    profile_df = counts_df.groupBy("position").agg(
        expr("sum(count) AS row_count"),
        expr(f"sum(count) FILTER (WHERE {is_null}) AS null_count"),
        expr("sum(count) FILTER (WHERE text = '') AS empty_count"),
        expr(f"count_if(NOT ({is_null})) AS distinct_count"),
        expr(f"max(count) FILTER (WHERE NOT ({is_null})) AS top_value_count"),
    )
    return _label_profile(table_name, df, profile_df)


def _value_bitmaps(df: DataFrame) -> DataFrame:
    """Bucket values per column `position`, with a row `count` and a `bits` bitmap of each bucket's distinct values.

    A bucket covers up to 64 consecutive integers or the seconds of one minute. Any other value gets its own bucket.
    """

    def build_struct_sql(position: int, column: str, type_name: str) -> str:
        column_sql = f"`{column}`"
        field_exprs = {
            "text": "string(NULL)",
            "whole": "bigint(NULL)",
            "fraction": "double(NULL)",
            "bit": "0",
        }
        if type_name in ("int", "bigint"):
            field_exprs |= {
                "whole": f"shiftright(bigint({column_sql}), 6)",
                "bit": f"int({column_sql} & 63)",
            }
        elif type_name == "timestamp_ntz":
            field_exprs |= {
                "whole": f"unix_date(date({column_sql})) * 1440L + hour({column_sql}) * 60 + minute({column_sql})",
                "fraction": f"double(extract(SECOND FROM {column_sql}) % 1)",
                "bit": f"second({column_sql})",
            }
        else:
            field_exprs |= (
                {"fraction": column_sql}
                if type_name == "double"
                else {"text": f"string({column_sql})"}
            )
        return f"struct({position} AS position, {', '.join(f'{sql} AS {name}' for name, sql in field_exprs.items())})"

    structs_sql = ", ".join(
        build_struct_sql(position, *column) for position, column in enumerate(df.dtypes)
    )
    by_bucket = df.selectExpr(f"inline(array({structs_sql}))").groupBy(
        "position", "text", "whole", "fraction"
    )
    return by_bucket.agg(
        expr("count(*) AS count"), expr("bit_or(shiftleft(1L, bit)) AS bits")
    )


def distinct_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Return the same row, null and exact distinct counts as `column_profile`.

    Uses bitmaps to avoid shuffling one row per distinct key or timestamp.
    """
    is_null = "text IS NULL AND whole IS NULL AND fraction IS NULL"
    by_column = _value_bitmaps(df).groupBy("position")
    profile_df = by_column.agg(
        expr("sum(count) AS row_count"),
        expr(f"sum(count) FILTER (WHERE {is_null}) AS null_count"),
        expr(f"sum(bit_count(bits)) FILTER (WHERE NOT ({is_null})) AS distinct_count"),
    )
    return _label_profile(table_name, df, profile_df)


def _label_profile(table_name: str, df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Replace each `position` with its table and column name, filling missing counts with zero."""
    labels = [
        (position, table_name, column) for position, column in enumerate(df.columns)
    ]
    labels_df = create_small_dataframe(
        df.sparkSession, labels, "position int, table_name string, column_name string"
    )
    return labels_df.join(profile_df, "position", "left").drop("position").fillna(0)


def orphan_audit(table_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Check referential integrity between the stored fact table and each dimension.

    An `orphan` play has a foreign key missing from the dimension, so every report that joins the dimension drops it.
    A valid star schema has none. A `multiplied` play matches several dimension rows and is counted once per match
    (join fan-out).
    """

    def audit_dimension(dimension: str) -> DataFrame:
        key = AUDITED_KEYS[dimension]
        fact_keys_df = table_dfs[SONGPLAYS.name].selectExpr(key, "true AS is_play")
        by_key = fact_keys_df.union(
            table_dfs[dimension].selectExpr(key, "false")
        ).groupBy(key)
        key_counts_df = by_key.agg(
            expr("count_if(is_play) AS plays"), expr("count_if(NOT is_play) AS holders")
        )
        return key_counts_df.selectExpr(
            f"'{dimension}' AS dimension",
            f"'{key}' AS key_column",
            "nvl(sum(plays), 0) AS play_count",
            f"nvl(sum(plays) FILTER (WHERE {key} IS NULL), 0) AS keyless_plays",
            f"nvl(sum(plays) FILTER (WHERE {key} IS NOT NULL AND holders = 0), 0) AS orphan_plays",
            f"nvl(sum(plays) FILTER (WHERE {key} IS NOT NULL AND holders > 1), 0) AS multiplied_plays",
        )

    return union_all(
        audit_dimension(spec.name) for spec in (USERS, SONGS, ARTISTS, TIME)
    )
