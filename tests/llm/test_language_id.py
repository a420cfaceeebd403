"""Test that the CRF computes exact marginals, handles code-switching and is accurate on held-out documents."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from playmart.llm import queries
from playmart.llm.crf import chain_marginals, forward_backward
from playmart.llm.language_id import (
    SamplingConfig,
    identify_languages,
    train_language_model,
)
from playmart.operators.frames import create_small_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_docs,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    with_edge_cases,
)
from tests.support import assert_same_rows, data_dir

SCHEMA = "doc_id bigint, lang string, text string"
# Synthetic languages with shared syllables, so many words are ambiguous without context.
SYLLABLES = {
    "ka": "ka lo mi a en".split(),
    "su": "su té mi a en".split(),
    "zo": "zo ßu lo a en".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    rows = [
        (doc_id, lang, generate_text(rng, 200, syllables))
        for lang, syllables in SYLLABLES.items()
        for doc_id in range(30)
    ]
    edge_case_rows = [
        (1, None, "ka lo"),
        (None, "ka", "ka lo"),
        (2, "ka", None),
        (3, "digits", "12 34"),
        rows[0],
    ]
    return train_language_model(
        with_conflicting_columns(
            create_small_dataframe(spark, rows + edge_case_rows, SCHEMA)
        )
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(13)
    lengths = np.array([2, 5, 1, 4])
    potentials = rng.uniform(0.01, 1, (lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(potentials)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        weights = {
            labels: potentials[positions, labels].prod()
            * np.exp(sum(transitions[label_pair] for label_pair in pairwise(labels)))
            for labels in product(range(3), repeat=len(positions))
        }
        for labels, weight in weights.items():
            marginals[positions, labels] += weight / sum(weights.values())
            for label_pair in pairwise(labels):
                transition_counts[label_pair] += weight / sum(weights.values())
    actual = forward_backward(potentials, transitions, lengths)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


@pytest.mark.parametrize("stretch_words", [1, 7, 256])
@pytest.mark.parametrize("lengths", [[], [0], [3, 0, 257, 1, 14, 120]])
def test_chunked_marginals_match_full_chain_marginals(stretch_words, lengths):
    rng = np.random.default_rng(16)
    lengths = np.array(lengths, np.int64)
    # Few words are informative and labels rarely change, so evidence must propagate across many chunk boundaries.
    is_informative = rng.random((lengths.sum(), 1)) < 0.05
    potentials = np.where(is_informative, rng.uniform(1e-9, 1, (lengths.sum(), 3)), 1.0)
    transitions = rng.normal(size=(3, 3)) * (1 - np.eye(3)) + 8 * np.eye(3)
    expected, _ = forward_backward(potentials, transitions, lengths)
    assert np.allclose(
        chain_marginals(potentials, transitions, lengths, stretch_words),
        expected,
        rtol=1e-7,
        atol=0,
    )


def test_identifies_per_word_language_in_code_switched_text(spark, model):
    rng = random.Random(14)
    segments = [(rng.choice(list(SYLLABLES)), rng.randint(15, 40)) for _ in range(200)]
    text = " ".join(
        generate_text(rng, num_words, SYLLABLES[lang]) for lang, num_words in segments
    )
    spans = identify_languages(make_docs(spark, [(1, text)]), model).first().lang_spans
    assert all(
        span.first_word + span.n_words == next_span.first_word
        for span, next_span in pairwise(spans)
    )
    expected = np.repeat(*zip(*segments, strict=True))
    predicted = [span.lang for span in spans for _ in range(span.n_words)]
    assert np.mean(expected == predicted) > 0.96
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_handles_edge_case_rows_and_dominant_language_appearing_late(spark, model):
    rng = random.Random(15)
    rows = with_edge_cases(
        [
            f"{generate_text(rng, 20_000, SYLLABLES['ka'])} {generate_text(rng, 60_000, SYLLABLES['su'])}",
            "ZO!",
        ]
    )
    predictions_df = identify_languages(
        with_conflicting_columns(make_docs(spark, rows)).withColumn("Score", lit("x")),
        model,
    )
    assert_same_rows(predictions_df.select("doc_id", "text"), rows)
    assert_conflicting_columns_preserved(predictions_df)
    for row in predictions_df.collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0.33 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
        assert row.doc_id != 0 or (row.lang_pred, row.score) == (
            "su",
            pytest.approx(0.75, abs=0.02),
        )


def test_empty_training_or_inference_input(spark, model):
    empty_model = train_language_model(create_small_dataframe(spark, [], SCHEMA))
    assert identify_languages(make_docs(spark, [(1, "ka")]), empty_model).first() == (
        1,
        "ka",
        "und",
        0,
        [],
    )
    assert identify_languages(make_docs(spark, []), model).isEmpty()


def test_training_rejects_too_many_distinct_languages(spark):
    docs = spark.range(5).selectExpr(
        "id AS doc_id", "string(id) AS lang", "'ka' AS text"
    )
    with pytest.raises(ValueError, match="more than 4"):
        train_language_model(docs, SamplingConfig(max_languages=4))


def test_held_out_predictions_are_accurate_without_label_leakage(spark, tmp_path):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows("sf0.01", "documents")
    }
    rows = queries.document_languages(spark, data_dir("sf0.01")).collect()
    held_out = {row.doc_id: row.lang_pred for row in rows if row.held_out}
    assert (
        len(rows) == len(true_labels)
        and np.mean([true_labels[doc_id] == lang for doc_id, lang in held_out.items()])
        > 0.98
    )

    docs = queries.read_table(spark, data_dir("sf0.01"), "documents")
    masked_lang = when(col("doc_id").isin(*held_out), "wrong").otherwise(col("lang"))
    docs.withColumn("lang", masked_lang).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(queries.document_languages(spark, str(tmp_path)), rows)
