"""The path list, which maps each column of the event staging table to a JSON path in a log line."""

from __future__ import annotations

import json
import posixpath
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object

from playmart.schema import LOGGED_COLUMNS
from playmart.storage.files import Folder

PathList = Mapping[str, str]

_JSON_PATH_PATTERN = re.compile(
    r"""\$(?:\.(?P<dotted>[^.\[]*)|\[(?P<quote>['"])(?P<quoted>.*?)(?P=quote)\])(?P<below>.*)"""
)


def _camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(map(str.capitalize, rest))


DEFAULT_PATHS: PathList = {
    column: f"$.{_camel_case(column)}" for column in LOGGED_COLUMNS
}


def from_table(paths: DataFrame) -> PathList:
    """Build a path list from rows of `ordinal` and `json_path`, where ordinal 1 is the first logged column."""
    rows = paths.filter(col("ordinal").between(1, len(LOGGED_COLUMNS))).collect()
    return {LOGGED_COLUMNS[row.ordinal - 1]: row.json_path for row in rows}


def from_file(spark: SparkSession, location: str) -> PathList:
    """Read a file of the form `{"jsonpaths": ["$.artist", "$['auth']", ...]}`, one path per logged column."""
    folder, name = posixpath.split(location)
    paths = json.loads(Folder(spark, folder or ".").read_text(name))["jsonpaths"]
    if len(paths) != len(LOGGED_COLUMNS):
        raise ValueError(
            f"{location} lists {len(paths)} paths for {len(LOGGED_COLUMNS)} columns"
        )
    return dict(zip(LOGGED_COLUMNS, paths, strict=True))


def _split_json_path(path: str) -> tuple[str, str]:
    match = _JSON_PATH_PATTERN.fullmatch(path)
    if not match:
        raise ValueError(f"Not a JSON path: {path!r}")
    return match["dotted"] if match["quoted"] is None else match["quoted"], match[
        "below"
    ]


def top_level_key(path: str) -> str:
    return _split_json_path(path)[0]


def extract_value(json_map: Column, path: str) -> Column:
    """Extract the text at a path such as `$.key`, `$['key']` or `$.key.inner[0]` from a map of top-level JSON fields."""
    key, subpath = _split_json_path(path)
    return get_json_object(json_map[key], "$" + subpath) if subpath else json_map[key]
