"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) stored as a table, built and probed by Spark expressions.

Each key hashes to one block of eight 64-bit words and one bit in each word. A probe therefore reads a single row of the
filter and is an ordinary join: a broadcast join if the filter is small enough, otherwise a shuffle join on the block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, pmod, xxhash64

from playmart.operators.joins import lookup_join
from playmart.storage.scratch import materialize

# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16

_WORDS = [f"_word{index}" for index in range(8)]


def _with_block_hash(df: DataFrame, key_col: str, num_blocks: int) -> DataFrame:
    hashed = df.withColumn("_hash", xxhash64(key_col))
    return hashed.withColumns(
        {"_block": pmod("_hash", lit(num_blocks)), "_hash": xxhash64("_hash")}
    )


def _bit_mask(word_index: int) -> Column:
    return expr(f"shiftleft(1L, int(shiftrightunsigned(_hash, {6 * word_index}) & 63))")


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of `blocks` blocks, stored sparsely with one row per non-empty block."""

    table: DataFrame
    blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, key_col: str, bits_per_key: float = BITS_PER_KEY
    ) -> BlockedBloomFilter:
        num_blocks = max(1, math.ceil(df.count() * bits_per_key / (64 * len(_WORDS))))
        words = (
            bit_or(_bit_mask(index)).alias(name) for index, name in enumerate(_WORDS)
        )
        return cls(
            materialize(
                _with_block_hash(df.select(key_col), key_col, num_blocks)
                .groupBy("_block")
                .agg(*words)
            ),
            num_blocks,
        )

    def probe(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add `output_col`, which is true for every inserted key and false for others, except rare false positives."""
        joined = lookup_join(
            _with_block_hash(df, key_col, self.blocks), self.table, ["_block"], "left"
        )
        all_bits_set = reduce(
            and_,
            (
                col(name).bitwiseAND(_bit_mask(index)) != 0
                for index, name in enumerate(_WORDS)
            ),
        )
        return joined.withColumn(output_col, coalesce(all_bits_set, lit(False))).drop(
            "_hash", "_block", *_WORDS
        )
