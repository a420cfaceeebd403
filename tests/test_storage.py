"""Tests for table storage and scratch space."""

import tempfile
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from playmart.operators.frames import create_small_dataframe
from playmart.schema import Field, TableSpec, make_fields
from playmart.storage import scratch
from playmart.storage.table import ConcurrentWriteError, KeyedTable, TableNotFoundError
from playmart.storage.warehouse import Warehouse
from tests.support import assert_same_rows, local_files, settings

NUMBERS_SPEC = TableSpec(
    "numbers",
    (Field("id", "bigint", required=True), Field("n", "bigint", required=True)),
    identity="id",
)
PARTITIONED_SPEC = TableSpec(
    "by_tens", make_fields(n="bigint"), partition_by={"tens": "int(n div 10)"}
)
UPSERT_SPEC = TableSpec(
    "keyed",
    make_fields(n="bigint", text="string"),
    partition_by={"tens": "int(n div 10)"},
    upsert_key=("n",),
)


def numbers(spark, *values):
    return create_small_dataframe(spark, [(value,) for value in values], "n bigint")


def values(df):
    return sorted((row.n for row in df.collect()), key=lambda n: (n is None, n))


def test_reads_are_snapshot_isolated(spark, warehouse):
    table = warehouse[NUMBERS_SPEC]
    table.replace(numbers(spark, 1, 2))
    first_snapshot_df = table.read()
    table.append(numbers(spark, 3))
    second_snapshot_df = table.read()
    table.replace(table.read().selectExpr("n * 10 AS n"))
    assert [
        values(df) for df in (first_snapshot_df, second_snapshot_df, table.read())
    ] == [[1, 2], [1, 2, 3], [10, 20, 30]]
    assert len(table.unused_folders()) == 2


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse[NUMBERS_SPEC].replace(numbers(spark, 1))
    with pytest.raises(PySparkException, match="numbers.n must not be null"):
        warehouse[NUMBERS_SPEC].replace(numbers(spark, 2, None))
    assert values(Warehouse(spark, warehouse.location)[NUMBERS_SPEC].read()) == [1]


def test_conflicting_commit_raises_concurrent_write_error(spark, warehouse):
    draft = warehouse[NUMBERS_SPEC].prepare(numbers(spark, 1))
    Warehouse(spark, warehouse.location)[NUMBERS_SPEC].append(numbers(spark, 2))
    with pytest.raises(ConcurrentWriteError):
        warehouse[NUMBERS_SPEC].commit(draft)
    assert values(warehouse[NUMBERS_SPEC].read()) == [2]


def test_dropped_table_raises_on_read_and_is_recreated_empty(spark, warehouse):
    table = warehouse[NUMBERS_SPEC]
    table.append(numbers(spark, 1), {"writer": 4})
    table.drop()
    with pytest.raises(TableNotFoundError):
        table.read()
    assert table.create().read().isEmpty() and table.progress("writer") == 0


def test_identity_keys_stay_unique_when_max_bigint_is_in_use(spark, warehouse):
    table = warehouse[NUMBERS_SPEC]
    table.replace(
        create_small_dataframe(
            spark,
            [(key, 0) for key in (-4, 0, 1, 2**62, 2**63 - 1)],
            "id bigint, n bigint",
        )
    )
    for _ in range(3):
        table.append(spark.range(100, numPartitions=4).toDF("n"))
    rows_before = table.read().collect()
    table.compact()
    table.append(numbers(spark, 7))
    keys = [row.id for row in table.read().collect()]
    assert len(set(keys)) == len(keys) == 306 and sum(key < 0 for key in keys) == 1
    assert set(rows_before) < set(table.read().collect())


def test_table_supports_mixed_filtered_and_unfiltered_writes(spark, warehouse):
    table = warehouse[NUMBERS_SPEC]
    table.append(numbers(spark, 1))
    for input_values, expected_rejects in [
        ((2, None), [None]),
        ((3,), []),
        ((None,), [None]),
    ]:
        draft, rejected_df = table.prepare_sifted(
            numbers(spark, *input_values), "n IS NOT NULL"
        )
        table.commit(draft)
        assert values(rejected_df) == expected_rejects
    assert values(table.read()) == [1, 2, 3]
    table.compact()
    assert (
        len(table.head().folders) == 1
        and table.read().select("id").distinct().count() == 3
    )


def test_replace_partitions_preserves_files_of_other_partitions(spark, warehouse):
    table = warehouse[PARTITIONED_SPEC]
    table.replace(numbers(spark, 1, 11, 12, 21, None))
    untouched_files = local_files(table.read(partitions={(0,), (None,)}))
    table.replace_partitions({(1,), (2,)}, numbers(spark, 13))
    assert values(table.read()) == [1, 13, None] and set(untouched_files) < set(
        local_files(table.read())
    )
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_partitions({(1,)}, numbers(spark, 2))


def test_appended_rows_can_be_read_incrementally(spark, warehouse):
    table = warehouse[NUMBERS_SPEC]
    for n in (1, 2):
        table.append(numbers(spark, n))
    table.compact()
    table.append(numbers(spark, 3))
    assert values(table.read_appended(1, table.version())) == [2, 3]
    table.replace(numbers(spark, 4))
    with pytest.raises(ValueError, match="was replaced"):
        table.read_appended(1, table.version())


def test_compaction_preserves_upserts_and_deletes(spark, warehouse):
    table, expected = warehouse[UPSERT_SPEC], {}
    with mock.patch.object(KeyedTable, "MAX_WRITES", 2):
        for step in range(7):
            changes = [(step % 3, f"v{step}", step == 4), (None, f"v{step}", False)]
            changes += [(15, "kept", False)] if step == 0 else []
            table.upsert(
                create_small_dataframe(
                    spark, changes, "n bigint, text string, removed boolean"
                )
            )
            expected.update(
                {key: None if removed else text for key, text, removed in changes}
            )
            assert_same_rows(table.read(), [row for row in expected.items() if row[1]])
    assert len(table.head().folders) <= 5


def test_small_upserts_preserve_deletes_without_rewriting_base_files(spark, warehouse):
    table = warehouse[TableSpec("large", UPSERT_SPEC.fields, upsert_key=("n",))]
    table.upsert(spark.range(20_000).selectExpr("id AS n", "md5(hex(id)) AS text"))
    base_files = set(local_files(table.read()))
    with mock.patch.object(KeyedTable, "MAX_WRITES", 3):
        for key in range(8):
            table.upsert(
                create_small_dataframe(
                    spark, [(key, None, True)], "n bigint, text string, removed boolean"
                )
            )
            assert len(table.head().folders) <= 3
    assert base_files < set(local_files(table.read()))
    assert table.read().selectExpr("min(n)", "count(*)").first() == (8, 19_992)


def test_unused_folders_are_listed_for_every_table(spark, warehouse):
    for spec in (NUMBERS_SPEC, NUMBERS_SPEC, PARTITIONED_SPEC):
        warehouse[spec].replace(numbers(spark, 1))
    warehouse[PARTITIONED_SPEC].drop()
    unused_folders = Warehouse(spark, warehouse.location).unused_folders()
    assert [Path(folder).parents[1].name for folder in unused_folders] == [
        PARTITIONED_SPEC.name,
        NUMBERS_SPEC.name,
    ]


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer(spark)
    first_df = checkpointer.advance(spark.range(3))
    first_files = local_files(first_df)
    second_df = checkpointer.advance(first_df.selectExpr("id + 1 AS n"))
    assert values(second_df) == [1, 2, 3] and not any(
        Path(file).exists() for file in first_files
    )


def test_sorted_table_splits_hot_key_across_files(spark, warehouse):
    spec = TableSpec(
        "sorted", make_fields(n="bigint"), sort_key=("n",), distribution="range"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        stored_df = warehouse.store(
            spec, spark.range(8_000).selectExpr("if(id % 4 = 0, -id, 7) AS n", "id")
        )
    keys_per_file = [
        pq.read_table(file, columns=["n"])["n"].to_pylist()
        for file in local_files(stored_df)
    ]
    assert all(keys == sorted(keys) and len(keys) < 2_000 for keys in keys_per_file)


def test_scratch_data_is_written_to_shared_directory(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir", tempfile.gettempdir())
    assert all(
        Path(file).is_relative_to(shared_dir)
        for file in local_files(scratch.materialize(spark.range(3)))
    )


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    before_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        scoped_files = local_files(scratch.materialize(before_df))
    after_df = scratch.materialize(before_df)
    assert scoped_files and not any(Path(file).exists() for file in scoped_files)
    assert before_df.count() == after_df.count() == 3


def test_location_with_glob_pattern_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Warehouse(spark, f"{tmp_path}/[a]")[NUMBERS_SPEC]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_mock = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    spark_mock.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(spark_mock)


def test_written_and_compacted_files_use_zstd(spark, warehouse):
    table = warehouse[TableSpec("numbers", make_fields(id="bigint"))]
    table.append(spark.range(1_000, numPartitions=4))
    written_files = local_files(table.read())
    table.unite_small_files()
    footers = map(pq.read_metadata, written_files + local_files(table.read()))
    assert [footer.row_group(0).column(0).compression for footer in footers] == [
        "ZSTD"
    ] * 5


def test_compaction_avoids_single_task_sort_of_highly_compressed_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("playmart.storage.table.SMALL_FILE_BYTES", 100_000)
    monkeypatch.setattr("playmart.storage.table.FILE_BYTES", 400_000)
    table = warehouse[TableSpec("sevens", make_fields(n="bigint"), sort_key=("n",))]
    table.append(spark.range(100_000, numPartitions=4).selectExpr("7 AS n"))
    full_size_files = set(local_files(table.read()))
    table.append(spark.range(100_000, numPartitions=20).selectExpr("7 AS n"))
    table.unite_small_files()
    files_after_compaction = set(local_files(table.read()))
    assert (
        full_size_files < files_after_compaction
        and len(files_after_compaction) == 4 + 2
        and table.read().count() == 200_000
    )
    table.unite_small_files()
    assert set(local_files(table.read())) == files_after_compaction
