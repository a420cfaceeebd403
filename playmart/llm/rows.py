"""Helpers to isolate input columns from an operator's working columns and to key rows by content hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    unhex,
)

ROW = "_row"


def pack_row(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all input columns in one struct to avoid name collisions, and add `working_cols` alongside it."""
    return rows.select(
        struct("*").alias(ROW),
        *(value.alias(name) for name, value in working_cols.items()),
    )


def unpack_row(rows: DataFrame, **new_cols: Column) -> DataFrame:
    """Reverse `pack_row` and add `new_cols`, replacing input columns of the same name (case-insensitive)."""
    input_cols = {
        name.lower(): col(ROW)[name].alias(name)
        for name in rows.schema[ROW].dataType.names
    }
    return rows.select(
        *(
            input_cols | {name: value.alias(name) for name, value in new_cols.items()}
        ).values()
    )


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Make text safe to decode in Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(text_or_empty(text))


def text_key(text: Column | str) -> Column:
    """Return the first 16 bytes of the text's SHA-256 as a join key. Null is hashed as an empty string."""
    return unhex(substring(sha2(text_or_empty(text), 256), 1, 32))
