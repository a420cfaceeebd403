"""Match texts to benchmark parts that share a window of words (an n-gram), in a single pass over the texts.

Windows are compared by hash. A Bloom filter of the benchmark's windows discards nearly all text windows before the
join. Hash collisions can cause false positives, but there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from playmart.llm.bloom import BlockedBloomFilter
from playmart.llm.tasks import block_slices, map_batches
from playmart.operators.frames import repartition_if_small
from playmart.operators.joins import lookup_join
from playmart.storage.scratch import materialize

Splitter = Callable[[bytes], list[bytes]]

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(
    words: list[bytes], sizes: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each size with the hashes of all sliding windows of that size, skipping sizes longer than `words`."""
    hashes = word_hashes = np.fromiter(
        map(xxh64_intdigest, words), np.uint64, len(words)
    )
    for size in range(1, min(max(sizes, default=0), len(words)) + 1):
        if size in sizes:
            yield size, hashes.view(np.int64)
        hashes = hashes[:-1] * _MULTIPLIER + word_hashes[size:]


def _windows(
    df: DataFrame, key: str, split: Splitter, sizes_fn: Callable[[int], Collection[int]]
) -> DataFrame:
    """Return the `key`, `size` and `hash` of each window of `text`. `sizes_fn` maps a word count to window sizes."""
    schema = StructType(
        [df.schema[key], *StructType.fromDDL("size bigint, hash array<bigint>")]
    )

    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[block_slice]
            for batch in batches
            for block_slice in block_slices(batch["text"])
        ):
            texts = enumerate(map(split, block["text"].cast(pa.binary()).to_pylist()))
            if records := [
                (i, *windows)
                for i, words in texts
                for windows in window_hashes(words, sizes_fn(len(words)))
            ]:
                row_indices, *columns = map(pa.array, zip(*records, strict=True))
                yield pa.record_batch(
                    [block[key].take(row_indices), *columns], schema.names
                )

    return map_batches(
        repartition_if_small(df.select(key, "text")), hash_blocks, schema
    ).withColumn("hash", explode("hash"))


def find_candidate_parts(
    texts: DataFrame, items: DataFrame, split: Splitter, size_fn: Callable[[int], int]
) -> DataFrame:
    """Return the distinct (`content`, `part`) pairs of texts and items whose `text` shares one of the item's windows.

    `split` tokenizes UTF-8 bytes into words, and `size_fn` maps an item's word count to its window size.
    `text` must be non-null on both sides.
    """
    item_windows = materialize(
        _windows(
            items, "part", split, lambda num_words: [size_fn(num_words)]
        ).distinct()
    )
    sizes = {size for (size,) in item_windows.select("size").distinct().collect()}
    text_windows = _windows(texts, "content", split, lambda _num_words: sizes).drop(
        "size"
    )
    probed = BlockedBloomFilter.of(item_windows, "hash").probe(
        text_windows, "hash", "possible"
    )
    candidates = materialize(probed.filter("possible").drop("possible"))
    return (
        lookup_join(candidates, item_windows.drop("size"), ["hash"])
        .select("content", "part")
        .distinct()
    )
