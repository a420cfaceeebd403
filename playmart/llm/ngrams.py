"""N-grams shuffled as compressed text, so tasks need no shared vocabulary and no word is out of vocabulary."""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from playmart.llm.parcels import Message, decode_byte_planes, encode_byte_planes
from playmart.llm.words import positions_in_runs

# A word shape is a bitmask with one bit for each of these character classes and one for all other letters.
_CHAR_CLASSES = (".,", string.punctuation, string.digits, string.ascii_uppercase)
NUM_WORD_SHAPES = 2 ** (len(_CHAR_CLASSES) + 1)

# Maximum size of a short symbol, whose word (without the trailing space) fits in one 64-bit integer.
_MAX_SHORT_SYMBOL_BYTES = 9
_LOW_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)
_TWO_SPACES = np.uint64(0x2020)
_HASH_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
# Small enough for each batch's arrays to stay in the CPU cache.
_HASH_BATCH_SIZE = 2**15


def _class_bit(character: str) -> int:
    index = next(
        (i for i, members in enumerate(_CHAR_CLASSES) if character in members),
        len(_CHAR_CLASSES),
    )
    return 0 if character in string.whitespace else 1 << index


_CLASS_BITS = np.array([_class_bit(chr(byte)) for byte in range(256)], np.uint8)


def _bytes_and_offsets(symbols: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the symbols and the offsets that delimit them."""
    if not len(symbols):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = symbols.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(symbols) + 1, 8 * symbols.offset
    )
    return np.frombuffer(data, np.uint8, offsets[-1])[offsets[0] :], (
        offsets - offsets[0] if offsets[0] else offsets
    )


def _split_symbols(text: np.ndarray) -> pa.Array:
    """Split a byte buffer into space-terminated symbols."""
    offsets = np.flatnonzero(np.append(True, text == ord(" ")))
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(text)],
    )


def shapes(symbols: pa.Array) -> np.ndarray:
    """Return the word shape bitmask of each symbol."""
    text, offsets = _bytes_and_offsets(symbols)
    return np.bitwise_or.reduceat(_CLASS_BITS[text], offsets[:-1])


def as_symbols(words: pa.Array) -> pa.Array:
    """Append a space to each word. Words contain no spaces, so symbols can be concatenated and split again."""
    return pc.binary_join_element_wise(words, "", " ").cast(pa.large_binary())


def split_into_symbols(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the symbols in order, with the symbol count of each text."""
    text, offsets = _bytes_and_offsets(as_symbols(texts.cast(pa.string())))
    is_space = (text == ord(" ")) | (text >= ord("\t")) & (text <= ord("\r"))
    is_extra_space = is_space & np.roll(is_space, 1)
    symbols = _split_symbols(
        np.maximum(text, is_space * np.uint8(ord(" ")))[~is_extra_space]
    )
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    return symbols, np.diff(np.searchsorted(_bytes_and_offsets(symbols)[1], offsets))


def _pack_prefixes(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack up to eight leading bytes of each segment delimited by `offsets` into one integer."""
    windows = np.ndarray(
        len(text), "<u8", np.append(text, np.zeros(8, np.uint8)), strides=(1,)
    )
    return windows[offsets[:-1]] & _LOW_BYTE_MASKS.take(np.diff(offsets), mode="clip")


def _mix_bits(numbers: np.ndarray) -> np.ndarray:
    """Mix the bits of each number in place. The mapping is bijective, so it adds no collisions."""
    for multiplier in _HASH_MULTIPLIERS:
        numbers *= multiplier
        numbers ^= numbers >> np.uint64(32)
    return numbers


def _long_symbol_indices(symbols: pa.Array) -> np.ndarray:
    return np.flatnonzero(
        pc.binary_length(symbols).to_numpy() > _MAX_SHORT_SYMBOL_BYTES
    )


def _digests(symbols: pa.Array) -> np.ndarray:
    """Hash the full contents of each symbol in eight-byte chunks."""
    text, offsets = _bytes_and_offsets(symbols)
    counts = (np.diff(offsets) + 7) // 8
    positions = positions_in_runs(counts)
    chunks = _pack_prefixes(
        text, np.append(np.repeat(offsets[:-1], counts) + 8 * positions, offsets[-1])
    )
    return np.add.reduceat(
        _mix_bits(chunks + positions.astype(np.uint64) * _HASH_MULTIPLIERS[0]),
        np.cumsum(counts) - counts,
    )


def _hashes(symbols: pa.Array) -> np.ndarray:
    """Hash each symbol. Short symbols never collide, as digests of long ones get a prefix no symbol starts with."""
    hashes = np.empty(len(symbols), np.uint64)
    for start in range(0, len(symbols), _HASH_BATCH_SIZE):
        batch = symbols.slice(start, _HASH_BATCH_SIZE)
        packed = _pack_prefixes(*_bytes_and_offsets(batch))
        long_indices = _long_symbol_indices(batch)
        packed[long_indices] = (
            _digests(batch.take(long_indices)) << np.uint64(16) | _TWO_SPACES
        )
        hashes[start : start + len(batch)] = _mix_bits(packed)
    return hashes.view(np.int64)


def _codes_match_symbols(
    symbols: pa.Array, dictionary: pa.Array, codes: np.ndarray
) -> bool:
    """Check that `symbols` equal `dictionary[codes]`, ruling out hash collisions. Negative codes are ignored."""
    long_indices = _long_symbol_indices(symbols)
    matched_indices = long_indices[codes[long_indices] >= 0]
    return symbols.take(matched_indices).equals(dictionary.take(codes[matched_indices]))


def _dictionary_encode(symbols: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a dictionary of distinct symbols and the index of each input symbol in it."""
    codes, hashes = pd.factorize(_hashes(symbols), size_hint=len(symbols) // 4)
    representative_indices = np.empty(len(hashes), np.int64)
    representative_indices[codes] = np.arange(len(codes))
    dictionary = symbols.take(representative_indices)
    if _codes_match_symbols(symbols, dictionary, codes):
        return dictionary, codes.astype(np.int32)
    encoded = symbols.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


class SymbolIndex:
    """Hash index over a dictionary of distinct symbols. Falls back to comparing bytes on a hash collision."""

    def __init__(self, dictionary: pa.Array) -> None:
        self._distinct = dictionary
        self._hashes = pd.Index(_hashes(dictionary))

    def codes(self, symbols: pa.Array) -> np.ndarray:
        """Return the dictionary index of each symbol, or the dictionary's length for unknown symbols."""
        if self._hashes.is_unique:
            codes = self._hashes.get_indexer(_hashes(symbols))
            if _codes_match_symbols(symbols, self._distinct, codes):
                return np.where(codes < 0, len(self._distinct), codes)
        return (
            pc.index_in(symbols, value_set=self._distinct)
            .fill_null(len(self._distinct))
            .to_numpy()
        )


class Ngrams(NamedTuple):
    """Dictionary-encoded n-grams: each row of `symbols[codes]` is an n-gram with a row of non-negative `numbers`."""

    symbols: pa.Array
    codes: np.ndarray
    numbers: np.ndarray

    @classmethod
    def opened(cls, message: Message, length: int) -> Ngrams:
        symbols = _split_symbols(
            np.frombuffer(zstandard.decompress(message.keys[0]), np.uint8)
        )
        codes = np.arange(len(symbols), dtype=np.int32).reshape(-1, length)
        return cls(
            symbols, codes, decode_byte_planes(message.values).reshape(-1, len(codes)).T
        )

    def rows(self, selector: np.ndarray | slice) -> Ngrams:
        if isinstance(selector, slice) or selector.dtype == bool:
            return Ngrams(self.symbols, self.codes[selector], self.numbers[selector])
        return Ngrams(
            self.symbols,
            self.codes.take(selector, axis=0),
            self.numbers.take(selector, axis=0),
        )

    def hashes(self) -> np.ndarray:
        """Return symbol hashes that are stable across tasks. Use them for partitioning, not as unique ids."""
        return _hashes(self.symbols)

    def parcel(self, address: int, kind: int, sender: int = 0) -> Message:
        symbols = self.symbols.take(self.codes.ravel())
        compressed = zstandard.compress(
            symbols.buffers()[2][: symbols.total_values_length], 3
        )
        return Message(
            address,
            kind,
            sender,
            [compressed],
            encode_byte_planes(self.numbers.T.ravel()),
        )

    def addressed(
        self, addresses: np.ndarray, kind: int, sender: int = 0
    ) -> list[Message]:
        """Group the n-grams by destination address and encode one message per address."""
        order = np.argsort(
            addresses.astype(np.min_scalar_type(addresses.max(initial=0))),
            kind="stable",
        )
        bounds = pairwise(
            [*np.flatnonzero(np.diff(addresses[order], prepend=-1)), len(order)]
        )
        ordered = self.rows(order)
        return [
            ordered.rows(slice(start, end)).parcel(
                int(addresses[order[start]]), kind, sender
            )
            for start, end in bounds
        ]


def count_ngrams(
    symbols: pa.Array, codes: np.ndarray, counts: np.ndarray | None = None
) -> Ngrams:
    """Count each distinct n-gram. `symbols` must be unique. N-grams with a common suffix are adjacent in the result."""
    keys = codes[:, -1].astype(np.int64)
    for column in codes.T[-2::-1]:
        if (int(keys.max(initial=0)) + 1) * len(symbols) >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * len(symbols) + column
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    totals = (
        np.diff(starts, append=len(keys))
        if counts is None
        else np.add.reduceat(counts[order], starts)
    )
    return Ngrams(symbols, codes.take(order[starts], axis=0), totals[:, None])


def unify_dictionaries(parts: Sequence[Ngrams]) -> list[Ngrams]:
    """Re-encode all parts against one shared dictionary of distinct symbols."""
    dictionary, indices = _dictionary_encode(
        pa.concat_arrays([part.symbols for part in parts])
    )
    mappings = np.split(indices, np.cumsum([len(part.symbols) for part in parts])[:-1])
    return [
        Ngrams(dictionary, mapping[part.codes], part.numbers)
        for part, mapping in zip(parts, mappings, strict=True)
    ]


def concat_ngrams(parts: Sequence[Ngrams]) -> Ngrams:
    symbols, codes, numbers = zip(*unify_dictionaries(parts), strict=True)
    return Ngrams(symbols[0], np.concatenate(codes), np.concatenate(numbers))


def merge_ngram_counts(messages: Iterable[Message], length: int) -> Ngrams:
    """Sum n-gram counts across one or more messages. Memory use scales with the number of distinct n-grams."""

    def merge_parts(parts: list[Ngrams]) -> Ngrams:
        symbols, codes, counts = concat_ngrams(parts)
        return count_ngrams(symbols, codes, counts[:, 0])

    parts, num_buffered = [], 0
    for message in messages:
        parts.append(Ngrams.opened(message, length))
        num_buffered += len(parts[-1].codes)
        if num_buffered > max(len(parts[0].codes), 2**18):
            parts, num_buffered = [merge_parts(parts)], 0
    return merge_parts(parts)
