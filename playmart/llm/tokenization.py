"""Tokenize documents and split the token ids into pieces that each fit in a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from playmart.llm.rows import sanitize_utf8
from playmart.llm.tasks import WorkerCache, block_slices, map_batches
from playmart.llm.words import WordCache, Words, positions_in_runs
from playmart.operators.frames import repartition_if_small

_IDS = pa.list_(pa.uint32())
_ENCODE_BATCH_SIZE = 2**12
_SEPARATOR = " ~ "


@dataclass(frozen=True)
class TokenizerFile:
    """The path of a `tokenizers` file readable from the driver, and the end-of-document token id.

    Set `by_words` if the tokenizer discards whitespace and encodes each word independently. Each distinct word is then
    encoded only once, which produces the same ids several times faster.
    """

    path: str
    end_id: int
    by_words: bool = False


class _Encoder:
    """Encodes texts into a flat array of token ids and the end offset of each text."""

    def __init__(self, tokenizer_json: str, by_words: bool) -> None:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider_ids = self._ids(_SEPARATOR)
        self._remembered = WordCache(self._word_ids) if by_words else None

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._remembered:
            ids = self._one_by_one(texts.to_pylist())
            return ids.values.to_numpy(), ids.offsets.to_numpy()[1:]
        words = Words.of(texts)
        ids = self._remembered(words.distinct).take(words.codes)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[np.cumsum(words.per_text)]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )

    def _one_by_one(self, texts: list[str]) -> pa.Array:
        return pa.array(map(self._ids, texts), _IDS)

    def _in_one_call(self, words: list[str]) -> pa.Array:
        """Join words with a separator and encode them in one call, as per-call overhead costs as much as a word.

        Falls back to encoding them individually if any word also produces the separator's token id.
        """
        ids = self._ids(_SEPARATOR.join([*words, ""]))
        separator_positions = np.flatnonzero(np.isin(ids, self._divider_ids))
        if len(separator_positions) != len(words):
            return self._one_by_one(words)
        offsets = np.append(0, separator_positions - np.arange(len(words))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_positions))

    def _word_ids(self, words: pa.Array) -> pa.Array:
        strings = words.to_numpy(zero_copy_only=False).tolist()
        blocks = (strings[block] for block in block_slices(words, _ENCODE_BATCH_SIZE))
        return pa.chunked_array(map(self._in_one_call, blocks), _IDS).combine_chunks()


def tokenize_documents(
    docs: DataFrame, tokenizer: TokenizerFile, max_tokens: int
) -> DataFrame:
    """Tokenize each `text` in full, append the end id, and split into pieces of `max_tokens` if the result is longer.

    A null or empty text produces one piece containing only the end id. Duplicate rows each produce their own pieces,
    null ids are preserved, other columns are ignored, and empty input produces empty output.

    Returns:
        `doc_id`, the zero-based `piece` index, its `start` offset in the document, `length`, and `ids` packed as
        little-endian 32-bit integers.
    """
    encoder = WorkerCache(
        _Encoder, Path(tokenizer.path).read_text(encoding="utf-8"), tokenizer.by_words
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[block] for batch in batches for block in block_slices(batch["text"])
        ):
            ids, ends = encoder.get()(block["text"])
            ids = np.insert(ids, ends, tokenizer.end_id).astype("<u4")
            doc_lengths = np.diff(ends, prepend=0) + 1
            piece_counts = -(-doc_lengths // max_tokens)
            doc_idx = np.repeat(np.arange(len(block)), piece_counts)
            piece_idx = positions_in_runs(piece_counts)
            lengths = np.minimum(
                doc_lengths[doc_idx] - piece_idx * max_tokens, max_tokens
            )
            offsets = np.append(0, np.cumsum(lengths * ids.itemsize)).astype(np.int32)
            packed = pa.Array.from_buffers(
                pa.binary(),
                len(piece_idx),
                [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
            )
            columns = [
                block["doc_id"].take(doc_idx),
                piece_idx.astype(np.int32),
                piece_idx * max_tokens,
                lengths,
                packed,
            ]
            yield pa.record_batch(columns, schema.names)

    texts = docs.select(
        docs["doc_id"].alias("doc_id"), sanitize_utf8("text").alias("text")
    )
    schema = StructType(
        [
            texts.schema[0],
            *StructType.fromDDL("piece int, start bigint, length bigint, ids binary"),
        ]
    )
    return map_batches(repartition_if_small(texts), tokenize_batches, schema)
