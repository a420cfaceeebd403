"""Tests that sequence packing preserves all tokens, respects capacity limits and achieves high utilization."""

import math
import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from playmart.llm import queries
from playmart.llm.packing import SequenceCapacity, pack_pieces, build_training_sequences
from playmart.llm.tokenization import TokenizerFile, tokenize_documents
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


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(rows, path, chunk_size):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), chunk_size):
            yield doc_id, start // chunk_size, start, len(
                ids[start : start + chunk_size]
            ), ids[start : start + chunk_size].tobytes()


def collect_sequence_lengths(rows):
    """Return the chunk lengths in each sequence, asserting that their offsets are contiguous."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    return sorted(sequences.values())


def make_lengths(spark, lengths):
    return create_small_dataframe(
        spark, [(length,) for length in lengths], "length int"
    )


@pytest.mark.parametrize(
    "name, by_words", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_documents_round_trip_through_packing(spark, name, by_words):
    rng = random.Random(10)
    fragments = [
        *" \n\t\x0b\x0c\x1f\x85\u00a0\u2003\u0301'sAΣİß7.~😀",
        "'ll",
        "<|endoftext|>",
        "word",
    ]
    random_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(200)]
    rows = with_edge_cases(
        ["a " * 63, "a " * 64, generate_text(rng, 20_000), *random_texts]
    )
    chunks_df = tokenize_documents(
        with_conflicting_columns(make_docs(spark, rows)),
        TokenizerFile(tokenizer_path(name), 1, by_words),
        64,
    )
    expected = list(reference_chunks(rows, tokenizer_path(name), 64))
    assert_same_rows(chunks_df, expected)

    unpacked = []
    for sequence in build_training_sequences(
        pack_pieces(chunks_df, SequenceCapacity(tokens=64))
    ).collect():
        assert len(sequence.ids) == 4 * sum(sequence.lengths) <= 4 * 64
        for doc_id, length, end in zip(
            sequence.doc_ids,
            sequence.lengths,
            accumulate(sequence.lengths),
            strict=True,
        ):
            unpacked.append((doc_id, bytes(sequence.ids[4 * (end - length) : 4 * end])))
    assert_same_rows(unpacked, [(chunk[0], chunk[4]) for chunk in expected])


@pytest.mark.parametrize(
    "capacity",
    [
        SequenceCapacity(500),
        SequenceCapacity(500, documents=4),
        SequenceCapacity(500, attention=0.3),
    ],
    ids=["tokens", "documents", "attention"],
)
def test_packing_respects_limiting_capacity_with_high_utilization(spark, capacity):
    rng = random.Random(11)
    lengths = [
        min(1 + int(rng.lognormvariate(4.2, 0.9)), 270) for _ in range(4_000)
    ] + [50] * 2_000
    sequences = collect_sequence_lengths(
        pack_pieces(
            make_lengths(spark, lengths), capacity, group_pieces=2_000
        ).collect()
    )
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    utilization = (
        np.array([(sum(seq), len(seq), np.square(seq).sum()) for seq in sequences])
        / capacity.vector
    )
    assert utilization.max() <= 1 and utilization.mean(axis=0).max() > 0.9


def test_chunk_is_assigned_to_best_fit_sequence(spark):
    chunks_df = with_conflicting_columns(
        make_lengths(spark, [1, 7, 7, 12, 3])
    ).withColumn("offset", lit("x"))
    packed_df = pack_pieces(chunks_df, SequenceCapacity(15))
    assert collect_sequence_lengths(packed_df.collect()) == [[7, 7, 1], [12, 3]]
    assert_conflicting_columns_preserved(packed_df)


def test_chunk_exceeding_attention_capacity_gets_own_sequence(spark):
    assert collect_sequence_lengths(
        pack_pieces(
            make_lengths(spark, [8, 1, 1]), SequenceCapacity(10, 9, 0.5)
        ).collect()
    ) == [[1, 1], [8]]


def test_rejects_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(make_lengths(spark, [None, 0, 5, 4097]))


def test_empty_input(spark):
    assert pack_pieces(queries.document_pieces(make_docs(spark, []))).isEmpty()


def test_packed_documents_query_matches_reference(spark):
    packed_rows = queries.packed_documents(spark, data_dir("sf0.01")).collect()
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows("sf0.01", "documents")
    ]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(rows, tokenizer_path(), 4096)
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    token_counts = [sum(sequence) for sequence in collect_sequence_lengths(packed_rows)]
    assert (
        max(token_counts) <= 4096
        and len(token_counts) <= math.ceil(sum(token_counts) / 4096) + 1
    )
