"""Test suffix automaton contamination detection against a brute-force n-gram search."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import queries
from playmart.llm.decontamination import (
    PART_BYTES,
    MatchThresholds,
    decontaminate,
    find_contamination,
)
from playmart.llm.suffix_automaton import SuffixAutomaton
from playmart.operators.frames import create_small_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_query_matches_sql,
    make_docs,
    generate_text,
    with_conflicting_columns,
    with_edge_cases,
)
from tests.support import NO_BROADCASTS, assert_same_rows, data_dir
from tests.support import settings as session_settings

BENCHMARK_TEXT = "One two three four five six seven eight nine ten eleven twelve"


def make_items(spark, rows):
    return create_small_dataframe(spark, rows, "item_id bigint, text string")


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_occurrences(words, items, thresholds):
    for item_id, item_words in items:
        window_size = thresholds.window(len(item_words))
        ngrams = {
            tuple(item_words[start : start + window_size])
            for start in range(len(item_words) - window_size + 1)
        }
        for end in range(window_size, len(words) + 1):
            if tuple(words[end - window_size : end]) in ngrams:
                yield end, window_size, item_id


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.text("abc", max_size=9)),
    st.text("abcd"),
    st.integers(1, 5),
    st.sampled_from([0.5, 1.0]),
)
def test_automaton_finds_all_ngrams_and_longest_match(
    texts, words, window_size, coverage
):
    items = list(enumerate(texts))
    thresholds = MatchThresholds(window_size, coverage)
    matches = list(SuffixAutomaton(items, thresholds.window).matches(words))
    assert {
        (*match[:2], item_id) for match in matches for item_id in match.items
    } == set(reference_occurrences(words, items, thresholds))
    for end, _, longest_match, _ in matches:
        assert longest_match == max(
            end - start
            for start in range(end)
            if any(words[start:end] in text for text in texts)
        )


@pytest.mark.parametrize(
    "part_bytes", [PART_BYTES, 900], ids=["one_automaton", "several"]
)
def test_edge_case_documents_and_items_match_reference(spark, part_bytes):
    rng = random.Random(9)
    passages = [
        generate_text(rng, num_words) for num_words in (3, 9, 10, 11, *[40] * 8)
    ]
    items = [
        *enumerate(passages),
        (2, passages[2]),
        (2, "two words"),
        (12, passages[4]),
    ]
    items += [(None, "x"), (13, "?"), (14, None)]
    samples = (rng.sample(passages, 3) for _ in range(60))
    texts = [
        ", ".join(passage[: rng.randint(20, 150)].title() for passage in sample)
        for sample in samples
    ]
    rows = with_edge_cases([*texts, f"{generate_text(rng, 60_000)} {passages[5]}"])

    def build_expected_row(doc_id, text):
        matches = list(
            reference_occurrences(
                reference_tokenize(text),
                [
                    (item_id, reference_tokenize(item_text))
                    for item_id, item_text in items
                ],
                MatchThresholds(),
            )
        )
        matched_positions = {
            pos
            for end, window_size, _ in matches
            for pos in range(end - window_size, end)
        }
        return (
            doc_id,
            len(reference_tokenize(text)),
            len(matched_positions),
            sorted({str(item_id) for *_, item_id in matches if item_id is not None}),
        )

    docs = with_conflicting_columns(make_docs(spark, rows))
    benchmark = with_conflicting_columns(make_items(spark, items))
    result_df = find_contamination(docs, benchmark, part_bytes=part_bytes)
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "items"),
        [build_expected_row(*row) for row in rows],
    )


@pytest.mark.parametrize("joins", [{}, NO_BROADCASTS], ids=["broadcast", "shuffled"])
def test_many_benchmark_partitions_give_same_result_with_bounded_job_count(
    spark, joins
):
    rng = random.Random(10)
    passages = [generate_text(rng, 20) for _ in range(600)]
    # Half the documents quote the first item, so its partition needs many salt buckets; a third are duplicates of one text.
    texts = [
        f"{generate_text(rng, 30)} {passages[i % 2 * i]} {generate_text(rng, 5)}"
        for i in range(200)
    ]
    docs = with_conflicting_columns(
        make_docs(
            spark, with_edge_cases([*texts, *[texts[1]] * 100, generate_text(rng, 500)])
        )
    )
    benchmark = make_items(spark, enumerate(passages))
    job_group = f"many parts {len(joins)}"
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_settings(spark, joins):
            partitioned_result = decontaminate(
                docs, benchmark, part_bytes=200
            ).toArrow()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)) < 100
    )
    assert_same_rows(partitioned_result, decontaminate(docs, benchmark))


def test_removes_contaminated_spans_and_drops_mostly_contaminated_documents(spark):
    prefix = "😀 " * 20
    texts = [
        f"{prefix}({BENCHMARK_TEXT.upper()})!",
        f"Just {BENCHMARK_TEXT}",
        "one two three four five six seven eight nine",
        None,
        "",
    ]
    docs = with_conflicting_columns(make_docs(spark, enumerate(texts)))
    benchmark = make_items(spark, [(7, BENCHMARK_TEXT)])
    contamination = find_contamination(docs, benchmark).filter("doc_id = 0").first()
    assert (contamination.longest_match, contamination.spans) == (
        12,
        [(41, 41 + len(BENCHMARK_TEXT))],
    )
    clean_docs = decontaminate(docs, benchmark)
    assert_same_rows(
        clean_docs.select("doc_id", "text"),
        [(0, f"{prefix}( … )!"), (2, texts[2]), (3, None), (4, "")],
    )
    assert_conflicting_columns_preserved(clean_docs)


def test_span_removal_does_not_create_new_contamination(spark):
    benchmark = make_items(spark, [(1, BENCHMARK_TEXT), (2, "short item")])
    clean_docs = decontaminate(
        make_docs(spark, [(1, BENCHMARK_TEXT.replace("six", "six short item"))]),
        benchmark,
    )
    assert find_contamination(clean_docs, benchmark).first().n_hit == 0


def test_empty_benchmark_or_corpus(spark):
    assert find_contamination(
        make_docs(spark, [(1, BENCHMARK_TEXT)]), make_items(spark, [])
    ).first() == (1, 12, 0, 0, [], [])
    assert find_contamination(
        make_docs(spark, []), make_items(spark, [(1, BENCHMARK_TEXT)])
    ).isEmpty()


def test_partitioned_benchmark_handles_tokenless_items_and_empty_corpus(spark):
    docs = make_docs(spark, [(1, BENCHMARK_TEXT)])
    tokenless_items = make_items(spark, [(1, "?!"), (2, ""), (3, "...")])
    assert find_contamination(docs, tokenless_items, part_bytes=4).first() == (
        1,
        12,
        0,
        0,
        [],
        [],
    )
    assert find_contamination(
        make_docs(spark, []), make_items(spark, [(1, BENCHMARK_TEXT)]), part_bytes=4
    ).isEmpty()


def test_benchmark_leaks_query_matches_sql(spark):
    assert_query_matches_sql(
        spark, queries.benchmark_leaks, data_dir("sf0.01"), ["documents", "benchmark"]
    )
