"""Test that each pipeline stage handles its injected cases and leaves clean documents unchanged.

The spam text and the credential are synthetic test data.
"""

from collections import Counter
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from playmart.llm import kneser_ney, quality
from playmart.llm.queries import benchmark_leaks, read_table
from playmart.operators.frames import create_small_dataframe
from playmart.storage.scratch import materialize
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    counting_unpacked_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir

SECRET = "0123456789abcdef" * 2


def write_tables(dataset_dir, **overrides):
    for name in ("documents", "labels", "benchmark"):
        source_table = pq.read_table(f"{data_dir('sf0.01')}/{name}.parquet")
        output_table = (
            pa.Table.from_pylist(overrides[name], source_table.schema)
            if name in overrides
            else source_table
        )
        pq.write_table(output_table, dataset_dir / f"{name}.parquet")
    return str(dataset_dir)


def test_stages_detect_injected_cases(spark, tmp_path):
    rows, benchmark_text = (
        read_table_rows("sf0.01", "documents"),
        read_table_rows("sf0.01", "benchmark")[0]["text"],
    )
    high_quality_ids = {
        label["doc_id"]
        for label in read_table_rows("sf0.01", "labels")
        if label["quality"]
    }
    clean_ids = high_quality_ids - {
        row.doc_id
        for row in benchmark_leaks(spark, data_dir("sf0.01"))
        .filter("contaminated")
        .collect()
    }
    english_texts = (
        row["text"]
        for row in rows
        if row["doc_id"] in clean_ids and row["lang"] == "en" and "=" not in row["text"]
    )
    words = " ".join(english_texts).split()
    text_a, text_b, text_c = (
        " ".join(words[start : start + 3_000]) for start in (0, 3_000, 6_000)
    )
    injected = {-1: "BUY!! NOW$$$ " * 50, -2: None, -4: text_a, -3: f"{text_a} the"}
    injected |= {-5: f"{text_b}\n{benchmark_text}", -6: f"{text_c} {SECRET}"}
    rows += [
        {"doc_id": doc_id, "text": text, "lang": "en"}
        for doc_id, text in injected.items()
    ] * 2
    dataset_dir = write_tables(tmp_path, documents=rows)

    docs = with_conflicting_columns(read_table(spark, dataset_dir, "documents"))
    texts_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, input_dtypes = materialize(stage(spark, docs, dataset_dir)), docs.dtypes
        assert docs.dtypes == input_dtypes
        texts_by_stage.append(dict(docs.select("doc_id", "text").collect()))
    filtered, deduplicated, decontaminated, redacted = texts_by_stage
    assert filtered.keys() & injected.keys() == {-3, -4, -5, -6} and len(
        high_quality_ids - filtered.keys()
    ) <= 0.01 * len(high_quality_ids)
    assert deduplicated.keys() & injected.keys() == {-4, -5, -6}
    assert len(set(deduplicated.values())) == len(deduplicated) > 0.85 * len(filtered)
    assert (
        decontaminated[-5].rstrip("….\n ") == text_b.rstrip(".")
        and redacted[-6] == f"{text_c} [REDACTED]"
    )
    assert redacted[-4] == text_a and len(
        deduplicated.items() - redacted.items()
    ) < 0.1 * len(deduplicated)
    assert docs.filter(
        "n_chars IS DISTINCT FROM length(text)"
    ).isEmpty() and docs.count() == len(redacted)
    assert_conflicting_columns_preserved(docs)

    packed_df = corpus_pipeline.run(spark, dataset_dir)
    assert sorted(
        row.doc_id for row in packed_df.filter("piece = 0").collect()
    ) == sorted(redacted)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, name, stage):
    text = max(
        (row["text"] for row in read_table_rows("sf0.001", "documents")), key=len
    )
    rows = [
        (1, text, "es"),
        (1, text, "es"),
        (None, text * 60, None),
        (2, None, "en"),
        (3, "", None),
        (3, " ", "de"),
    ]
    # Spanish text labelled as English is low quality, even with no other English text to compare against.
    rows += [(5, text, "en")]
    # The invalid UTF-8 is synthetic test data.
    invalid_utf8_df = spark.sql(
        "SELECT 4L, concat('the ', string(X'FF'), ' of'), 'broken'"
    )
    docs = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, lang string"
    ).union(invalid_utf8_df)
    input_df = with_conflicting_columns(
        docs.selectExpr("*", "string(NULL) AS source", "bigint(NULL) AS n_chars")
    )
    result_df = stage(spark, input_df, data_dir("sf0.001"))

    expected_ids_by_stage = {
        "quality_classifier": [1, 1, None, 4],
        "simhash_near_dedup": [1, 2, 4],
    }
    all_ids = [1, 1, None, 2, 3, 3, 4, 5]
    output_docs = (
        result_df.filter("piece = 0") if name == "best_fit_packing" else result_df
    )
    assert Counter(output_docs.toArrow()["doc_id"].to_pylist()) == Counter(
        expected_ids_by_stage.get(name, all_ids)
    )
    assert result_df.dtypes == input_df.dtypes or name == "best_fit_packing"


def test_quality_stage_unpacked_row_count_is_independent_of_shard_count(
    spark, monkeypatch
):
    def train_sharded_model(trusted_docs):
        model = kneser_ney.train_model(trusted_docs, shard_words=(2_000, 2_000))
        assert model.layout.shards > 2 * kneser_ney.SHARDS_PER_PASS
        return model

    dataset_dir = data_dir("sf0.01")
    docs = read_table(spark, dataset_dir, "documents")
    # Many duplicates of one synthetic spam text.
    spam_docs = docs.withColumns(
        {"doc_id": lit(-1), "text": lit("BUY!! NOW$$$ " * 50), "lang": lit("en")}
    )
    with counting_unpacked_rows(spark) as single_pass_count:
        expected = corpus_pipeline.filter_quality(
            spark, docs.union(spam_docs), dataset_dir
        ).collect()
    monkeypatch.setattr(
        quality,
        "drop_low_quality",
        partial(quality.drop_low_quality, train=train_sharded_model),
    )
    with counting_unpacked_rows(spark) as multi_pass_count:
        assert_same_rows(
            corpus_pipeline.filter_quality(
                spark, docs.union(spam_docs), dataset_dir
            ).collect(),
            expected,
        )
    assert expected and all(row.doc_id != -1 for row in expected)
    assert multi_pass_count.value == single_pass_count.value >= 2 * docs.count()


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=[], labels=[], benchmark=[])
    ).isEmpty()
