"""Locale-independent text expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    expr,
    length,
    lower,
    octet_length,
    regexp_replace,
    translate,
    trim,
    when,
)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the letters A to Z and leave all other characters unchanged."""
    # On pure ASCII, `lower` does the same at a fraction of the cost.
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def normalize_text(text: str) -> Column:
    """Normalize a text column to lowercase Unicode NFC, and collapse and trim whitespace. Accents are preserved."""
    # Spark has no normalization function but ships ICU, so the work stays in the JVM. ASCII is already composed.
    composed = expr(
        f"if(octet_length({text}) > length({text}),"
        f" java_method('com.ibm.icu.text.Normalizer', 'compose', {text}, false), {text})"
    )
    lowercased = collate(lower(collate(composed, "UNICODE")), "UTF8_BINARY")
    return trim(regexp_replace(lowercased, r"[ \t\r\n]+", " "))


def truncate_to_bytes(text: str, limit: int) -> Column:
    """Truncate a text column to at most `limit` UTF-8 bytes without splitting a code point."""
    is_continuation = "substring(binary({}), {}, 1) BETWEEN X'80' AND X'BF'".format
    cases = " ".join(
        f"WHEN NOT {is_continuation(text, end + 1)} THEN {end}"
        for end in range(limit, limit - 3, -1)
    )
    return expr(
        f"string(substring(binary({text}), 1, CASE {cases} ELSE {limit - 3} END))"
    )
