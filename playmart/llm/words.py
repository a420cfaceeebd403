"""Dictionary-encode the words in blocks of texts, so that each distinct word is processed only once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CACHE_BYTES = 24 * 2**20


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, split on ASCII whitespace.

    `distinct[codes]` gives the words in their original order, and `per_text` holds the word count of each text.
    """

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        word_counts = (
            word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), word_counts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)


class WordCache:
    """Memoizes a function over arrays of distinct words. Once full, it computes cache misses without storing them."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = MAX_CACHE_BYTES
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._words, value_set=words)
        hit_indices = input_indices.drop_null().to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[hit_indices] = False
        new_words = words.filter(is_new)
        new_results = self._compute(new_words)
        results = pa.concat_arrays(
            [self._results.filter(input_indices.is_valid()), new_results]
        )
        if self._words.nbytes + self._results.nbytes < self._max_bytes:
            self._words = pa.concat_arrays([self._words, new_words])
            self._results = pa.concat_arrays([self._results, new_results])
            # The allocator would otherwise retain the memory of every replaced array.
            pa.default_memory_pool().release_unused()
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hit_indices, np.flatnonzero(is_new)])] = np.arange(
            len(words)
        )
        return results.take(order)
