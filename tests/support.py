"""Shared test helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import json
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlparse

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playmart.operators.frames import create_small_dataframe
from playmart.plans.load import Load
from playmart.schema import STAGING_EVENTS, STAGING_SONGS, STAR_TABLES
from playmart.sources.dataset import SCHEMAS
from playmart.storage.table import Commit, Table
from playmart.storage.warehouse import Warehouse

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def _from_dicts(
    spark: SparkSession, rows: Iterable[Mapping], columns: list[str], schema: str
) -> DataFrame:
    rows = list(rows)
    assert all(set(row) <= set(columns) for row in rows)
    return create_small_dataframe(
        spark, ([row.get(name) for name in columns] for row in rows), schema
    )


def make_events(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a staging events DataFrame. `event_id` defaults to the 0-based row index, and other columns to null."""
    rows_with_ids = ({"event_id": event_id, **row} for event_id, row in enumerate(rows))
    return _from_dicts(
        spark, rows_with_ids, STAGING_EVENTS.columns, SCHEMAS["listen_events"]
    )


def make_catalog(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return _from_dicts(spark, rows, STAGING_SONGS.columns, SCHEMAS["song_catalog"])


def _as_text(record: str | Mapping) -> str:
    return record if isinstance(record, str) else json.dumps(record)


def make_log_lines(
    spark: SparkSession,
    lines: Iterable[str | Mapping],
    file_path: str = "logs/2025-03-01.json",
) -> DataFrame:
    rows = (
        (file_path, line_number, _as_text(line))
        for line_number, line in enumerate(lines, start=1)
    )
    return create_small_dataframe(spark, rows, SCHEMAS["log_lines"])


def make_song_files(
    spark: SparkSession, contents: Iterable[str | Mapping], day: int = 1
) -> DataFrame:
    modified_at = datetime(2025, 3, day)
    rows = (
        (f"songs/{day}/{i:04d}.json", modified_at, _as_text(content))
        for i, content in enumerate(contents)
    )
    return create_small_dataframe(spark, rows, SCHEMAS["song_files"])


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.11g}")
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def to_multiset(rows: DataFrame | pa.Table | Iterable) -> Counter:
    """Convert rows to a multiset of tuples, treating NaNs as equal and rounding floats to 11 significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(_normalize_value(tuple(row)) for row in rows)


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def assert_star_matches_staging(warehouse: Warehouse) -> None:
    current_tables = warehouse.read(STAR_TABLES)
    Load(warehouse).build_star()
    for name, rebuilt_df in warehouse.read(STAR_TABLES).items():
        assert_same_rows(current_tables[name].drop("id"), rebuilt_df.drop("id"))


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in a dataset directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = f"{input_dir}/{name}.parquet"
            source = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, input_dir: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(sql, input_dir)
    assert [(column.name, column.type) for column in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert_same_rows(actual, expected)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def stop_after_each_commit(
    job: Callable[[], object], error_type: type[Exception] = SimulatedCrash
) -> int:
    """Retry a job until it succeeds, crashing it right after its first commit to each table. Return the crash count."""
    original_commit = Table.commit
    crashed_tables = set()

    def commit_and_crash(table: Table, commit: Commit) -> None:
        original_commit(table, commit)
        if table.spec.name not in crashed_tables:
            crashed_tables.add(table.spec.name)
            raise SimulatedCrash("stopped after a commit")

    with mock.patch.object(Table, "commit", commit_and_crash):
        while True:
            try:
                job()
                return len(crashed_tables)
            except error_type as error:
                if "stopped after a commit" not in str(error):
                    raise


def lose_executor_state(spark: SparkSession) -> None:
    """Simulate the loss of all executors by dropping all shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def roc_auc(scores_and_labels: Iterable[tuple[float, bool]]) -> float:
    """Compute ROC AUC: the probability that a positive example outscores a negative one, counting ties as half."""
    scores, labels = map(np.array, zip(*scores_and_labels, strict=True))
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def levenshtein(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def write_files(root: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def local_files(df: DataFrame) -> list[str]:
    return sorted(unquote(urlparse(uri).path) for uri in df.inputFiles())


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
