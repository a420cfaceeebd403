"""Small test corpora and reference implementations of steps shared by several operators."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import combinations
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playmart.llm import parcels, tasks
from playmart.operators.frames import create_small_dataframe
from playmart.sql_definitions import sql_definition
from tests.support import assert_same_rows, data_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two WORDS",
    "12 3 !",
    "É é\u00a0İ Σς 😀 漢字\x00\x1c e\u0301",
]
# Column names that the operators use internally, plus some that need escaping.
CONFLICTING_COLUMNS = [
    "_row",
    "_key",
    "_salt",
    "rank",
    "node",
    "content",
    "found",
    "name",
    "arrival",
    "group",
    "a.b",
    "c `d`",
]


def make_docs(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def with_edge_cases(texts: Sequence[str | None]) -> list[tuple[int | None, str | None]]:
    """Assign IDs to `texts` and the edge-case texts, then append a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (rows[1][0], "the same id with another text"),
        (None, texts[-1]),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("given").alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    table = df.toArrow()
    assert all(
        set(table[name].to_pylist()) == {"given"} for name in CONFLICTING_COLUMNS
    )


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ten", "sur", "a"),
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def read_table_rows(scale: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table_name}.parquet").to_pylist()


def brute_force_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return the connected component of each node by checking every pair for an edge."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in combinations(range(num_nodes), 2):
        if components[src] is not components[dst] and has_edge(src, dst):
            components[src] |= components[dst]
            for member in components[src]:
                components[member] = components[src]
    return components


def smallest_id(rows: Sequence[tuple], component: Iterable[int]) -> int | None:
    return min(
        (rows[member][0] for member in component if rows[member][0] is not None),
        default=None,
    )


@contextmanager
def counting_unpacked_rows(spark: SparkSession) -> Iterator[Accumulator]:
    """Yield an accumulator counting the non-message rows that tasks produce from received messages."""
    row_count = spark.sparkContext.accumulator(0)

    def patched_map_batches(df, task, schema):
        def counting_task(batches):
            for batch in task(batches):
                row_count.add(len(batch))
                yield batch

        return tasks.map_batches(
            df, task if schema == parcels.MESSAGE_SCHEMA else counting_task, schema
        )

    with mock.patch.object(parcels, "map_batches", patched_map_batches):
        yield row_count


def assert_query_matches_sql(
    spark: SparkSession, query: Callable, dataset_dir: str, table_names: Iterable[str]
) -> None:
    with duckdb.connect() as connection:
        for name in table_names:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{dataset_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(sql_definition(query)))
    actual = query(spark, dataset_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
