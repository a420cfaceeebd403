"""Tests for staging validation rules and reject reasons. The invalid records are synthetic."""

import json
import math
import random
import re
from collections import Counter
from contextlib import suppress
from decimal import Decimal

import pytest

from playmart.functions.json_values import member_types
from playmart.operators.frames import create_small_dataframe
from playmart.sources import path_list
from playmart.star import staging
from tests.support import assert_same_rows, make_song_files, make_log_lines, settings

# NUMBER_CASES maps each JSON value to its expected result in an int, a bigint and a double column.
BAD_NUMBER = "bad_number"
NUMBER_CASES = {
    "39": (39, 39, 39.0),
    '"39"': (39, 39, 39.0),
    "39.0": (39, 39, 39.0),
    '"3.9E1"': (39, 39, 39.0),
    "3900e-2": (39, 39, 39.0),
    '"\\u0033\\u0039"': (39, 39, 39.0),
    "-0": (0, 0, 0.0),
    "-0.0": (0, 0, 0.0),
    "0e999999999": (0, 0, 0.0),
    "null": (None, None, None),
    '""': (None, None, None),
    "-2147483648": (-(2**31), -(2**31), -(2.0**31)),
    "2147483648": (BAD_NUMBER, 2**31, 2.0**31),
    "1.716276328404E12": (BAD_NUMBER, 1_716_276_328_404, 1.716276328404e12),
    "2147483648.000": (BAD_NUMBER, 2**31, 2.0**31),
    "2.147483647e+9": (2**31 - 1, 2**31 - 1, 2.0**31 - 1),
    "2.147483648E9": (BAD_NUMBER, 2**31, 2.0**31),
    "-2.147483649E9": (BAD_NUMBER, -(2**31) - 1, -(2.0**31) - 1),
    "9.99999999999999E14": (BAD_NUMBER, 10**15 - 1, 1e15 - 1),
    "9.99999999999999E13": (BAD_NUMBER, BAD_NUMBER, 9.99999999999999e13),
    "1.23456789012345E18": (BAD_NUMBER, 1_234_567_890_123_450_000, 1.23456789012345e18),
    "1.00000000000000001E3": (BAD_NUMBER, BAD_NUMBER, 1000.0),
    "9007199254740993.0": (BAD_NUMBER, 2**53 + 1, 2.0**53),
    "9223372036854775807": (BAD_NUMBER, 2**63 - 1, 2.0**63),
    "-9.223372036854775808e18": (BAD_NUMBER, -(2**63), -(2.0**63)),
    "9223372036854775808": (BAD_NUMBER, BAD_NUMBER, 2.0**63),
    "1.5": (BAD_NUMBER, BAD_NUMBER, 1.5),
    "1.00000000000000000000000000000000000000001": (BAD_NUMBER, BAD_NUMBER, 1.0),
    "1e-400": (BAD_NUMBER, BAD_NUMBER, 0.0),
    "1e999999999": (BAD_NUMBER, BAD_NUMBER, BAD_NUMBER),
    **dict.fromkeys(
        map(
            json.dumps,
            [
                "abc",
                " 39",
                "39 ",
                "39\n",
                "+39",
                "039",
                "39.",
                ".5",
                "39d",
                "0x27",
                "1e",
                "-",
                " ",
            ],
        ),
        (BAD_NUMBER, BAD_NUMBER, BAD_NUMBER),
    ),
    **dict.fromkeys(
        ['"NaN"', '"Infinity"', '"null"', '"٣٩"', "true", "[39]", "{}"],
        (BAD_NUMBER, BAD_NUMBER, BAD_NUMBER),
    ),
}

MALFORMED = [
    *['{"ts": 1', '{"ts": 1}}', '{"ts": 1} x', '{"ts": 1},', '{"ts": 1}]'],
    *['{"ts": 1} {"ts": 2}', '{"ts": 1},{"ts": 2}'],
    *[
        '{"ts": 1,}',
        "{'ts': 1}",
        "{ts: 1}",
        '{"ts": 01}',
        '{"ts": 1.}',
        '{"ts": NaN}',
        '{"ts": 1 2}',
        '{"ts": 1e}',
    ],
    *[
        '{"song": "a\tb"}',
        '{"song": "\\x"}',
        '{"extra": {"a": }}',
        '{"extra": "a\tb"}',
        '{"extra": [1,]}',
    ],
    *[
        '{"song": "\\x}',
        '{"song": "open\n}',
        '{"song": "open\t, "ts": 1}',
        '{"extra": {"a": "open\n}}',
    ],
    *['[{"ts": 1}]', "[]", "null", "1", '"text"', "plain text"],
]


def collect_checked_lines(spark, lines, paths=path_list.DEFAULT_PATHS):
    return sorted(
        staging.check_log_lines(make_log_lines(spark, lines), paths).collect(),
        key=lambda row: row.line_no,
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_are_parsed_exactly_or_rejected(spark, ansi):
    columns = ["status", "ts", "length"]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        rows = iter(
            collect_checked_lines(
                spark,
                [
                    f'{{"{column}": {text}}}'
                    for text in NUMBER_CASES
                    for column in columns
                ],
            )
        )
    for text, expected in NUMBER_CASES.items():
        assert (
            tuple(
                row.reason or row[column]
                for column, row in zip(columns, rows, strict=False)
            )
            == expected
        ), text


def test_large_integers_keep_full_precision(spark):
    odd, even = 2**53 + 1, 2**53
    lines = [
        f'{{"userId": {even}.0, "client": {{"ts": 1.5}}, "ts" : {odd}.0}}',
        f'{{"userId": {even}, "ts": "{odd}.0"}}',
        f'{{"\\u0074s": {odd}.0, "userId": {even}.0}}',
    ]
    assert [(row.ts, row.user_id) for row in collect_checked_lines(spark, lines)] == [
        (odd, even)
    ] * 3


def test_line_must_be_single_valid_json_object(spark):
    rows = collect_checked_lines(spark, MALFORMED)
    assert [(row.line, row.reason, row.column_name) for row in rows] == [
        (line, "malformed", None) for line in MALFORMED
    ]
    assert member_types(make_log_lines(spark, MALFORMED), "line").isEmpty()


def test_blank_lines_are_neither_staged_nor_rejected(spark):
    checked_df = staging.check_log_lines(
        make_log_lines(spark, ["", " \t\r", "{}", ' {"ts": 1}\r'])
    )
    assert_same_rows(
        staging.select_accepted(checked_df).select("line_no", "ts"), [(3, None), (4, 1)]
    )
    assert staging.select_rejected(checked_df).isEmpty()


def test_string_values_are_preserved(spark):
    texts = [
        "",
        " ",
        "null",
        "007",
        'a": 1.0, "b',
        "back\\slash\\",
        "tab\t",
        "é́\U0001f3b5",
        '{"ts": 1e3}',
        "]",
    ]
    lines = [
        json.dumps({"song": text, "ts": 5}, ensure_ascii=escaped)
        for escaped in (True, False)
        for text in texts
    ]
    assert [(row.song, row.ts) for row in collect_checked_lines(spark, lines)] == [
        (text, 5) for text in texts * 2
    ]


def test_reject_reports_most_severe_reason_and_its_first_column(spark):
    lines = [
        {"artist": "é" * 128},
        {"artist": "é" * 129, "song": "x" * 300},
        {"userId": "x", "artist": "x" * 300, "ts": 0.5},
    ]
    errors = [
        (row.reason, row.column_name) for row in collect_checked_lines(spark, lines)
    ]
    assert errors == [(None, None), ("too_long", "artist"), ("bad_number", "ts")]


def test_unmapped_fields_are_ignored_regardless_of_size(spark):
    extra_fields = {
        "trace": 'a:1"' * 200_000,
        "client": {"ts": 1.5, "list": list(range(50_000))},
        "userid": 3,
    }
    (row,) = collect_checked_lines(
        spark, [{**extra_fields, **{f"key{n}": "text" for n in range(20_000)}, "ts": 2}]
    )
    assert (row.reason, row.ts, row.user_id) == (None, 2, None)


def test_json_paths_map_fields_to_columns(spark):
    paths = {
        "artist": "$['the song']",
        "song": "$.artist",
        "auth": "$.artist",
        "user_id": "$.user.ids[1]",
    }
    (row,) = collect_checked_lines(
        spark,
        [{"the song": "a", "artist": "b", "user": {"ids": [4, 5]}, "ts": "unread"}],
        paths,
    )
    assert (row.reason, row.artist, row.song, row.auth, row.user_id, row.ts) == (
        None,
        "a",
        "b",
        "b",
        5,
        None,
    )


def test_json_paths_load_from_table_and_file(spark, tmp_path):
    paths_df = create_small_dataframe(
        spark,
        [(0, "$.x"), (2, "$.b"), (18, "$.u"), (19, "$.y")],
        "ordinal bigint, json_path string",
    )
    assert path_list.from_table(paths_df) == {"auth": "$.b", "user_id": "$.u"}

    paths_file = tmp_path / "paths.json"
    paths_file.write_text(
        json.dumps({"jsonpaths": list(path_list.DEFAULT_PATHS.values())})
    )
    assert path_list.from_file(spark, str(paths_file)) == path_list.DEFAULT_PATHS
    paths_file.write_text(json.dumps({"jsonpaths": ["$.artist"]}))
    with pytest.raises(ValueError, match="1 paths for 18 columns"):
        path_list.from_file(spark, str(paths_file))


def test_song_field_names_are_ascii_case_insensitive(spark):
    file_contents = [
        json.dumps(
            {"SONG_ID": "S1", "Title": "a", "yEAR": "1999", "extra": {"title": "b"}},
            indent=2,
        ),
        {"song_id": "", "tİtle": "dotted capital", "year": ""},
        {"Song_Id": None, "year": "x"},
        {"song_id": "S2", "artist_name": "x" * 1_024, "title": "x" * 257},
        "",
    ]
    rows = sorted(
        staging.check_song_files(make_song_files(spark, file_contents)).collect(),
        key=lambda row: row.file_path,
    )
    assert [(row.song_id, row.title, row.year) for row in rows[:2]] == [
        ("S1", "a", 1999),
        ("", None, None),
    ]
    expected_errors = [
        (None, None),
        (None, None),
        ("missing_required", "song_id"),
        ("too_long", "title"),
        ("malformed", None),
    ]
    assert [(row.reason, row.column_name) for row in rows] == expected_errors


def generate_fuzzed_lines(count):
    """Yield JSON lines with varied number formats, most of them mutated by one or two random edits."""
    rng = random.Random(6)

    def generate_number():
        digits = str(rng.randrange(10 ** rng.randint(1, 20)))
        fraction = rng.choice(
            ["", "", ".0", ".000", f".{rng.randrange(10**6)}", ".00000000000000000001"]
        )
        text = (
            rng.choice(["", "", "-"])
            + digits
            + fraction
            + rng.choice(["", "", f"E{rng.randint(-3, 19)}"])
        )
        return rng.choice([text, text, f'"{text}"', "7", "7.0"])

    for _ in range(count):
        line = f'{{"song":"a\\"\\u00e9", "x":[{{"y":null}}],"ts":{generate_number()},"length": {generate_number()},"userId":{generate_number()}}}'
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(["", *"{}[]\",:\\ \t\n.-+e0/'"])
                + line[pos + rng.randrange(2) :]
            )
        yield line


def get_expected_staging_result(line):
    """Return the reject reason for a line from `generate_fuzzed_lines`, or its length, timestamp and user ID if valid."""
    try:
        record = json.loads(line, parse_int=str, parse_float=str)
    except ValueError:
        return "malformed"
    values = []
    for key in ("length", "ts", "userId"):
        text = record.get(key)
        if text in (None, ""):
            values.append(None)
        elif not re.fullmatch(
            r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", str(text)
        ) or math.isinf(float(text)):
            return BAD_NUMBER
        elif key == "length":
            values.append(float(text))
        elif -(2**63) <= Decimal(text) < 2**63 and Decimal(text) == int(Decimal(text)):
            values.append(int(Decimal(text)))
        else:
            return BAD_NUMBER
    return values


def test_fuzzed_line_validation_matches_reference_implementation(spark):
    lines = list(generate_fuzzed_lines(30_000))
    rows = collect_checked_lines(spark, lines)
    for line, row in zip(lines, rows, strict=True):
        assert (
            row.reason or [row.length, row.ts, row.user_id]
        ) == get_expected_staging_result(line), line
    assert min(Counter(row.reason for row in rows).values()) > 2_000


def test_member_types_match_python_json_parser(spark):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    all_types_line = (
        '{"a": null, "b": true, "c": 1e999, "d": "null", "e": {}, "f": [1, "x"], "": '
        + "9" * 60
        + "}"
    )
    lines = [all_types_line, *generate_fuzzed_lines(10_000)]
    expected = []
    for line_no, line in enumerate(lines, start=1):
        with suppress(ValueError):
            expected += [
                (line_no, key, json_types.get(type(value), "null"))
                for key, value in json.loads(line).items()
            ]
    assert_same_rows(
        member_types(make_log_lines(spark, lines).drop("file_path"), "line"), expected
    )
