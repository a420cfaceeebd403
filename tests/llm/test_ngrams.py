"""Tests for exact, vectorized symbol splitting, hashing, lookup and n-gram counting.

All words are synthetic test data.
"""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import kneser_ney, ngrams

# Many of these differ only in trailing zero bytes, or only beyond their eighth or sixteenth byte.
words_strategy = st.lists(
    st.builds(
        str.__add__,
        st.sampled_from(["", "abcdef", "abcdefghijklmn"]),
        st.text("a\0é", min_size=1, max_size=4),
    )
)
no_deadline = settings(deadline=None, database=None)


def make_symbols(words):
    return ngrams.as_symbols(pa.array(words, pa.string()))


def decode_ngrams(grams):
    words = [symbol[:-1].decode() for symbol in grams.symbols.to_pylist()]
    return [tuple(words[code] for code in codes) for codes in grams.codes]


def assert_exact_lookup_and_encoding(vocabulary, query_words):
    vocabulary = list(dict.fromkeys(vocabulary))
    codes = ngrams.SymbolIndex(make_symbols(vocabulary)).codes(
        make_symbols(query_words)
    )
    assert codes.tolist() == [[*vocabulary, word].index(word) for word in query_words]
    positions = np.arange(len(query_words))[:, None]
    encoded = ngrams.concat_ngrams(
        [ngrams.Ngrams(make_symbols(query_words), positions, positions)]
    )
    assert decode_ngrams(encoded) == [(word,) for word in query_words] and len(
        encoded.symbols
    ) == len(set(query_words))


@no_deadline
@given(st.lists(st.text("ab \t\n\x0b\x0c\r\0\x08\x0e\x1c é")))
def test_symbols_are_split_on_ascii_whitespace_only(texts):
    symbols, symbol_counts = ngrams.split_into_symbols(
        pa.array(["left out", *texts])[1:]
    )
    assert symbols.to_pylist() == [
        word + b" " for text in texts for word in text.encode().split()
    ]
    assert symbol_counts.tolist() == [len(text.encode().split()) for text in texts]


@no_deadline
@given(words_strategy, words_strategy)
def test_distinguishes_symbols_of_any_length(vocabulary, query_words):
    assert_exact_lookup_and_encoding(vocabulary, query_words + vocabulary)


@pytest.mark.parametrize(
    "known", [["a", "long-word-1"], ["long-word-2", "a", "long-word-1"]]
)
def test_distinguishes_symbols_with_colliding_hashes(monkeypatch, known):
    monkeypatch.setattr(
        ngrams, "_digests", lambda symbols: np.zeros(len(symbols), np.uint64)
    )
    assert_exact_lookup_and_encoding(
        known, ["long-word-3", "long-word-1", "b", "a", "long-word-2", "long-word-1"]
    )


def test_word_hash_depends_on_every_byte_and_ignores_other_words():
    words = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(30)
        for suffix_len in range(30)
    ]
    hashes = ngrams.Ngrams(make_symbols(words), None, None).hashes().tolist()
    assert len(set(hashes)) == len(words)
    assert (
        ngrams.Ngrams(make_symbols(words[::-1])[1:], None, None).hashes().tolist()
        == hashes[-2::-1]
    )


def test_hashing_does_not_allocate_python_objects_per_word():
    grams = ngrams.Ngrams(make_symbols([f"w{i}" for i in range(200_000)]), None, None)
    tracemalloc.start()
    try:
        grams.hashes()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    # An empty `bytes` object, a reference to it and its hash would take 49 bytes.
    assert peak_bytes / len(grams.symbols) < 49


def test_counts_trigrams_when_packed_codes_would_overflow():
    codes = np.array(
        [[1, 2, 2**20], [1, 2, 0], [2**22 - 1] * 3, [1, 2, 2**20]], np.int32
    )
    actual = ngrams.count_ngrams(pa.nulls(2**22), codes, np.array([1, 2, 4, 8]))
    assert np.hstack(actual[1:]).tolist() == [
        [1, 2, 0, 2],
        [1, 2, 2**20, 9],
        [*[2**22 - 1] * 3, 4],
    ]


@no_deadline
@given(st.lists(st.lists(st.sampled_from(["a", "a", "a", "b", "ab"]))), st.booleans())
def test_trigrams_and_repeated_word_runs_do_not_cross_text_boundaries(texts, training):
    expected = []
    for text_index, words in enumerate(texts):
        masked = [
            "\t" if words[max(i - 3, 0) : i] == [word] * 3 else word
            for i, word in enumerate(words)
        ]
        padded = ["", ""] + (
            [word for word in masked if word != "\t"]
            if training
            else masked + [""] * bool(words)
        )
        expected += [
            (text_index, gram)
            for gram in zip(padded, padded[1:], padded[2:], strict=False)
        ]
    actual = kneser_ney._extract_trigrams(
        pa.array(map(" ".join, texts), pa.string()), training
    )
    assert (
        list(zip(actual.numbers[:, 0], decode_ngrams(actual), strict=True)) == expected
    )


def test_skewed_shards_are_balanced_across_passes():
    loads = np.array([6.0, 1, 1, 5, 2, 1, 4, 3, 1])
    assert np.bincount(kneser_ney._assign_shard_passes(loads, 3), loads).tolist() == [
        8,
        8,
        8,
    ]
