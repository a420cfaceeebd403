"""Strict parsing of JSON objects and numbers with built-in expressions.

`from_json` alone is too lenient for a load that must account for every record. It ignores trailing content after the
first value, and it parses decimals as doubles, which loses precision on long numbers and drops small fractions. The
expressions here handle both cases and still parse each record only once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json

# The number tokens of RFC 8259.
INTEGER = r"-?(?:0|[1-9]\d*)"
NUMBER = INTEGER + r"(?:\.\d+)?(?:[eE][+-]?\d+)?"
# Up to 15 digits, and below 10^15. Each maps to a distinct double, so it is an integer if and only if its double is.
_SHORT_SCIENTIFIC = r"-?[1-9]\.\d{1,14}[eE]\+?(?:1[0-4]|\d)"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = uuid.uuid4().hex[:16]


def with_members(
    df: DataFrame, map_col: str, json_col: str, value_type: str = "string"
) -> DataFrame:
    """Add a map column of top-level keys and values. It is null unless `json_col` holds exactly one JSON object."""
    # Parse the input as the first element of an array. The sentinel is the second element only if the input
    # was exactly one value, and it is random, so no record can forge it.
    wrapped = expr(f"""concat('[', {json_col}, ',{{"{_END_SENTINEL}":""}}]')""")
    parsed = df.withColumn(
        map_col,
        from_json(wrapped, f"array<map<string,{value_type}>>", _STRICT_JSON_OPTIONS),
    )
    return parsed.withColumn(
        map_col,
        expr(f"nvl2(get({map_col}, 1)['{_END_SENTINEL}'], get({map_col}, 0), NULL)"),
    )


def member_types(df: DataFrame, json_col: str) -> DataFrame:
    """Explode each JSON object in `json_col` into one row per top-level key, with `json_key` and `json_type`."""
    members = with_members(df, json_col, json_col, "variant").selectExpr(
        "*", f"explode({json_col}) AS (json_key, json_type)"
    )
    variant_types = members.drop(json_col).withColumn(
        "json_type", expr("left(schema_of_variant(json_type), 3)")
    )
    json_type = """
        CASE nvl(json_type, 'VOI')
            WHEN 'STR' THEN 'string' WHEN 'VOI' THEN 'null' WHEN 'BOO' THEN 'boolean'
            WHEN 'OBJ' THEN 'object' WHEN 'ARR' THEN 'array' ELSE 'number'
        END"""
    return variant_types.withColumn("json_type", expr(json_type))


def _is_number(text: str) -> str:
    return rf"{text} RLIKE r'^{NUMBER}\z'"


def raw_value_sql(value: str, record: str, key: str, any_case: bool = False) -> str:
    """Build SQL that recovers a value's full precision from the raw record if it was parsed as a double.

    Uses the number after `key` that casts to the same double. If the key cannot be matched because it contains escapes,
    or the value is nested, falls back to the first such number anywhere in the record.
    """
    escaped_key = "".join(
        char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in key
    )

    def first_match_sql(prefix: str) -> str:
        numbers = f"regexp_extract_all({record}, r'{prefix}({NUMBER})')"
        return f"get(filter({numbers}, number -> double(number) = try_cast({value} AS double)), 0)"

    key_match = first_match_sql(
        rf'{"(?i)" if any_case else ""}"{escaped_key}"\s*:\s*"?'
    )
    raw_value = f"coalesce({key_match}, {first_match_sql('')}, {value})"
    return f"if(contains({value}, '.') AND {_is_number(value)}, {raw_value}, {value})"


def _significant_digits(number: str) -> str:
    return f"btrim(replace(substring_index(replace({number}, 'e', 'E'), 'E', 1), '.'), '-0')"


def number_sql(text: str, type_name: str) -> str:
    """Build SQL that casts a JSON number to `int`, `bigint` or `double`.

    The result is null if the text is not a JSON number, is out of range, or has a fractional part when the target is
    an integer type. `39`, `39.0` and `3.9E1` all parse as the integer 39.
    """
    is_number = _is_number(text)
    as_double = f"try_cast({text} AS double)"
    magnitude = f"abs({as_double})"
    if type_name == "double":
        return (
            f"if({is_number} AND {magnitude} < double('Infinity'), {as_double}, NULL)"
        )
    # A number is integral if the nearest integer has the same significant digits. The magnitude is checked first
    # because a decimal cast with a very large exponent would run for minutes.
    digits = _significant_digits(text)
    same_digits = f"{digits} = {_significant_digits('string(nearest)')}"
    cast_if_integral = (
        f"nearest -> if({same_digits}, try_cast(nearest AS {type_name}), NULL)"
    )
    # Many clients write integers as doubles. The first two branches are fast paths that avoid the costly decimal cast.
    return rf"""
        CASE
            WHEN {text} RLIKE r'^{INTEGER}(?:\.0+)?\z' THEN try_cast(substring_index({text}, '.', 1) AS {type_name})
            WHEN {text} RLIKE r'^{_SHORT_SCIENTIFIC}\z' AND {as_double} % 1 = 0 THEN try_cast({as_double} AS {type_name})
            WHEN {text} IS NULL OR NOT {is_number} THEN NULL
            WHEN {magnitude} < 1 OR {magnitude} > 1e19 THEN if({digits} = '', 0, NULL)
            ELSE transform(array(try_cast({text} AS decimal(38, 0))), {cast_if_integral})[0]
        END"""
