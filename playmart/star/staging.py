"""Parse raw JSON records into typed staging rows, recording a rejection reason for invalid ones.

Validation is a single pass of narrow transformations. It returns one row per record, with the typed columns, a `reason`
and a `column_name`. `select_accepted` and `select_rejected` then split the result into valid and invalid records.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    map_keys,
    octet_length,
    transform,
    zeroifnull,
)

from playmart.functions.json_values import raw_value_sql, number_sql, with_members
from playmart.functions.text import ascii_lower, truncate_to_bytes
from playmart.operators.frames import repartition_if_small
from playmart.schema import (
    LOGGED_COLUMNS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TableSpec,
    names,
)
from playmart.sources.line_numbers import with_provisional_line_numbers
from playmart.sources.path_list import (
    DEFAULT_PATHS,
    PathList,
    top_level_key,
    extract_value,
)

IS_ACCEPTED = "reason IS NULL"
IS_REJECTED = "reason != 'blank'"


def _integer_columns(spec: TableSpec) -> list[str]:
    return [
        field.name for field in spec.supplied_fields if field.type in ("int", "bigint")
    ]


def _with_raw_values(
    parsed: DataFrame,
    value_exprs: Mapping[str, Column],
    integer_exprs: Mapping[str, str],
) -> DataFrame:
    raw_df = parsed.withColumns(
        {**value_exprs, "is_object": expr("members IS NOT NULL")}
    ).drop("members")
    return raw_df.withColumns({name: expr(sql) for name, sql in integer_exprs.items()})


def extract_log_fields(lines: DataFrame, paths: PathList = DEFAULT_PATHS) -> DataFrame:
    """Extract the value at each JSON path as a string and add `is_object`. Columns without a path are null."""
    members = col("members")
    null_string = expr("string(NULL)")
    value_exprs = {
        name: extract_value(members, paths[name]) if name in paths else null_string
        for name in LOGGED_COLUMNS
    }
    integer_exprs = {
        name: raw_value_sql(name, "line", top_level_key(paths[name]))
        for name in _integer_columns(STAGING_EVENTS)
        if name in paths
    }
    return _with_raw_values(
        with_members(repartition_if_small(lines), "members", "line"),
        value_exprs,
        integer_exprs,
    )


def extract_song_fields(files: DataFrame) -> DataFrame:
    """Extract each column as a string, matching JSON keys case-insensitively (ASCII only), and add `is_object`."""
    parsed = with_members(repartition_if_small(files), "members", "body")
    parsed = parsed.withColumn(
        "keys", transform(map_keys("members"), lambda key: ascii_lower(key))
    )
    value_exprs = {
        name: expr(f"get(map_values(members), int(array_position(keys, '{name}')) - 1)")
        for name in STAGING_SONGS.columns
    }
    integer_exprs = {
        name: raw_value_sql(name, "body", name, any_case=True)
        for name in _integer_columns(STAGING_SONGS)
    }
    return _with_raw_values(parsed, value_exprs, integer_exprs).drop("keys")


def _validation_rules(spec: TableSpec) -> list[tuple[str, str, str | None]]:
    """Return validation rules as (failure condition, reason, column) tuples, most severe first."""
    fields = spec.supplied_fields
    return [
        ("NOT is_object", "malformed", None),
        *(
            (f"{field.name} IS NULL", "missing_required", field.name)
            for field in fields
            if field.required
        ),
        *(
            (
                f"{field.name}_value IS NULL AND {field.name} != ''",
                "bad_number",
                field.name,
            )
            for field in fields
            if not field.is_text
        ),
        *(
            (f"octet_length({field.name}) > {field.byte_limit}", "too_long", field.name)
            for field in fields
            if field.byte_limit
        ),
    ]


def _truncate_to_limits(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Truncate string columns to their byte limits and record the bytes removed per row in `bytes_cut`."""
    truncated = {
        field.name: truncate_to_bytes(field.name, field.byte_limit)
        for field in spec.fields
        if field.byte_limit
    }
    bytes_removed = sum(
        zeroifnull(octet_length(name) - octet_length(text)).cast("long")
        for name, text in truncated.items()
    )
    return raw_df.withColumns(truncated | {"bytes_cut": bytes_removed})


def _validate_records(
    raw_df: DataFrame,
    spec: TableSpec,
    record_column: str,
    rules: Sequence[tuple[str, str, str | None]],
) -> DataFrame:
    numeric_fields = [field for field in spec.supplied_fields if not field.is_text]
    coerced = raw_df.selectExpr(
        "*",
        *(f"{number_sql(f.name, f.type)} AS {f.name}_value" for f in numeric_fields),
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN array('{reason}', {repr(column) if column else 'NULL'})"
        for condition, reason, column in rules
    )
    output_exprs = [
        *(
            name
            for name in (*names(spec.provenance), "bytes_cut")
            if name in raw_df.columns
        ),
        *(
            field.name if field.is_text else f"{field.name}_value AS {field.name}"
            for field in spec.supplied_fields
        ),
        "fault[0] AS reason",
        "fault[1] AS column_name",
        f"if(fault IS NULL, NULL, {record_column}) AS {record_column}",
    ]
    # The `inline` generator blocks predicate pushdown. Without it, a filter on `reason` would repeat all the parsing.
    validated = coerced.selectExpr("*", f"CASE {when_clauses} END AS fault")
    return validated.selectExpr(f"inline(array(struct({', '.join(output_exprs)})))")


def check_log_lines(
    lines: DataFrame, paths: PathList = DEFAULT_PATHS, truncate: bool = False
) -> DataFrame:
    """Validate log lines given as `file_path`, `line_no` and `line`. Blank lines are neither accepted nor rejected.

    Lines read directly from files get a provisional line number, which `line_numbers` later resolves to the exact one.
    """
    blank_rule = (r"NOT is_object AND line RLIKE r'\A\s*+\z'", "blank", None)
    raw_df = extract_log_fields(with_provisional_line_numbers(lines), paths)
    raw_df = _truncate_to_limits(raw_df, STAGING_EVENTS) if truncate else raw_df
    return _validate_records(
        raw_df, STAGING_EVENTS, "line", [blank_rule, *_validation_rules(STAGING_EVENTS)]
    )


def check_song_files(files: DataFrame, truncate: bool = False) -> DataFrame:
    """Validate song files given as `file_path`, `modified_at` and `body`.

    If `truncate` is set, strings over their byte limit are truncated instead of rejected.
    """
    raw_df = (
        _truncate_to_limits(extract_song_fields(files), STAGING_SONGS)
        if truncate
        else extract_song_fields(files)
    )
    return _validate_records(
        raw_df, STAGING_SONGS, "body", _validation_rules(STAGING_SONGS)
    )


def select_accepted(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation, with their provenance columns."""
    return validated.filter(IS_ACCEPTED).drop("reason", "column_name", "line", "body")


def select_rejected(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their original text."""
    return validated.filter(IS_REJECTED)


def filter_by_folders(files: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Keep files at any depth under one of `folders`. `A/B` does not match `A/BB`."""
    predicate = lit(False)
    for folder in folders:
        predicate |= col("file_path").startswith(folder.rstrip("/") + "/")
    return files.filter(predicate)
