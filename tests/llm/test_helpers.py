"""Test the array helpers and connected components logic shared by the operators."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm.groups import smallest_in_group
from playmart.llm.parcels import Message, sum_messages_by_key
from playmart.llm.tasks import block_slices
from playmart.llm.words import WordCache, Words
from playmart.operators.frames import create_small_dataframe
from tests.llm.support import brute_force_components
from tests.support import assert_same_rows

texts_strategy = st.lists(st.text("ab \t\n\x0b\x1c\u00a0é"))
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(texts_strategy)
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [
        (i, word.decode())
        for i, text in enumerate(texts)
        for word in text.encode().split()
    ]
    assert (
        list(
            zip(words.owners, words.distinct.take(words.codes).to_pylist(), strict=True)
        )
        == expected
    )


@no_deadline
@given(texts_strategy, st.integers(1, 20))
def test_block_slices_cover_each_text_exactly_once(texts, block_size):
    assert [
        text
        for block in block_slices(pa.array(texts, pa.string()), block_size)
        for text in texts[block]
    ] == texts


@no_deadline
@given(st.lists(st.sets(st.text("abc", max_size=3))), st.integers(0, 200))
def test_word_cache_matches_uncached_results_for_any_size(blocks, cache_size):
    cache = WordCache(pc.utf8_upper, cache_size)
    for words in map(sorted, blocks):
        assert cache(pa.array(words, pa.string())).to_pylist() == [
            word.upper() for word in words
        ]


@no_deadline
@given(
    st.lists(
        st.dictionaries(
            st.integers(0, 2**48) | st.integers(0, 3), st.integers(0, 2**40), min_size=1
        )
    )
)
def test_sum_messages_by_key_is_exact(partial_counts):
    expected = Counter()
    for counts in partial_counts:
        expected.update(counts)
    messages = (
        Message.of(0, 0, *np.array(sorted(counts.items())).T)
        for counts in partial_counts
    )
    assert list(zip(*sum_messages_by_key(messages), strict=True)) == sorted(
        expected.items()
    )


def test_finds_connected_components_with_few_edges_per_task(spark):
    node_order = random.Random(1).sample(range(60), 60)
    edges = {(node_order[i], node_order[i + 1]) for i in range(55) if i % 20}
    components = brute_force_components(
        60, lambda src, dst: (src, dst) in edges or (dst, src) in edges
    )
    nodes_df = spark.range(60).selectExpr("id AS node", "-id AS rank")
    result_df = smallest_in_group(
        nodes_df,
        create_small_dataframe(spark, edges, "one bigint, other bigint"),
        links_per_task=10,
    )
    assert_same_rows(
        result_df,
        [(node, -node, -max(component)) for node, component in enumerate(components)],
    )
