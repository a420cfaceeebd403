"""Tests that SimHash fingerprints and near-duplicate groups match a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from playmart.llm import queries, simhash
from playmart.operators.frames import create_small_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_docs,
    brute_force_components,
    generate_text,
    smallest_id,
    read_table_rows,
    with_conflicting_columns,
    with_edge_cases,
)
from tests.support import NO_BROADCASTS, assert_same_rows, data_dir, settings


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "".join(
            "01"[2 * column.count("1") > len(bits)]
            for column in zip(*bits, strict=True)
        )
        or "0",
        2,
    )


def signed(bits):
    return bits - 2**64 * (bits >> 63)


def manhattan_distance(left, right, segments):
    masks = (
        (2 ** (64 // segments) - 1) << shift for shift in range(0, 64, 64 // segments)
    )
    return sum(
        abs((left & mask).bit_count() - (right & mask).bit_count()) for mask in masks
    )


def brute_force_simhash(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    return fingerprints, brute_force_components(
        len(rows), lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2
    )


def make_near_duplicate_chains():
    """Build chains of near-duplicate documents in which consecutive texts differ by one word."""
    rng, texts = random.Random(2), []
    for _ in range(3):
        words = generate_text(rng, 400).split()
        for _ in range(15):
            words[rng.randrange(len(words))] = "Changed"
            texts.append(" ".join(words))
    return with_edge_cases([*texts, generate_text(rng, 70_000), texts[0].upper()])


@pytest.mark.parametrize(
    "distance, segments", [(0, 16), (1, 8), (2, 16), (2, 32), (3, 16)]
)
def test_grid_finds_exactly_the_pairs_within_distance(spark, distance, segments):
    rng, fingerprints = random.Random(distance), set()
    for centre in [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(4))]:
        bit_positions = [0, 1, 2, 3, 4, 62, 63, *rng.sample(range(5, 62), 3)]
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 4)))
            for _ in range(30)
        }
    expected = [
        sorted([signed(a), signed(b)])
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    fingerprints_df = create_small_dataframe(
        spark, [(signed(bits),) for bits in fingerprints], "fingerprint bigint"
    )
    assert_same_rows(
        simhash.find_hamming_pairs(fingerprints_df, distance, segments), expected
    )

    expected_neighbours = (
        pair
        for pair in combinations(fingerprints, 2)
        if manhattan_distance(*pair, segments) <= distance
    )
    neighbours_df = simhash.grid_neighbours(
        fingerprints_df, distance, segments
    ).distinct()
    assert_same_rows(
        neighbours_df, [sorted(map(signed, pair)) for pair in expected_neighbours]
    )


@pytest.mark.parametrize("joins", [{}, NO_BROADCASTS], ids=["broadcast", "shuffle"])
def test_edge_cases_and_near_duplicate_chains_match_brute_force(spark, joins):
    rows = make_near_duplicate_chains()
    fingerprints, groups = brute_force_simhash(rows)
    assert max(len({fingerprints[member] for member in group}) for group in groups) > 3
    expected = [
        (rows[n][0], signed(fingerprints[n]), smallest_id(rows, groups[n]))
        for n in range(len(rows))
    ]
    with settings(spark, joins):
        assert_same_rows(
            simhash.find_near_duplicates(
                with_conflicting_columns(make_docs(spark, rows))
            ),
            expected,
        )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_near_duplicate_chains() + [(None, "only ever without an id")] * 2
    groups = {frozenset(group) for group in brute_force_simhash(rows)[1]}
    expected = [
        min((rows[n] for n in group), key=lambda row: (row[0] is None, row[0] or 0))
        for group in groups
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        with_conflicting_columns(make_docs(spark, rows))
    )
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input(spark):
    assert simhash.find_near_duplicates(make_docs(spark, [])).isEmpty()


def test_simhash_components_query_matches_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows("sf0.001", "documents")
    ]
    fingerprints, groups = brute_force_simhash(rows)
    expected = [
        (rows[n][0], f"{fingerprints[n]:016x}", smallest_id(rows, groups[n]))
        for n in range(len(rows))
    ]
    assert_same_rows(queries.simhash_components(spark, data_dir("sf0.001")), expected)
