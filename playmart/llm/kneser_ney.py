"""An interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998) with sharded counts.

Every word in the trusted corpus is a symbol, no counts are pruned, and the vocabulary is never collected to the driver.
The unknown word is an extra symbol, less likely than any trusted word in any context. An out-of-vocabulary (OOV) word
gets only a fraction of that symbol's probability: the relative frequency of its shape among the distinct trusted words.

Trigrams are sharded by middle word. A shard holds everything needed to score its trigrams: their counts, and the
continuation counts of the middle words, of the bigrams that start with them and of those bigrams' last words. Because a
shard may not know a trigram's last word, it scores two terms: the factor by which the context changes that word's
probability, and the unigram probability of the middle word. Over a whole text these add up to its surprisal, so scoring
takes a single join. The trigrams of each block of documents are shuffled to their shards, which return a partial sum
per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, exp, struct, try_divide, xxhash64
from pyspark.sql.types import LongType, StructType

from playmart.llm.ngrams import (
    NUM_WORD_SHAPES,
    Ngrams,
    SymbolIndex,
    merge_ngram_counts,
    as_symbols,
    count_ngrams,
    shapes,
    split_into_symbols,
    concat_ngrams,
    unify_dictionaries,
)
from playmart.llm.parcels import (
    MESSAGE_SCHEMA,
    Message,
    as_batch,
    shuffle_and_apply,
    from_batches,
    sum_by_sorted_key,
    sum_messages_by_key,
)
from playmart.llm.rows import ROW, sanitize_utf8, unpack_row
from playmart.llm.tasks import block_slices, map_batches
from playmart.operators.frames import pin_partitions, shuffle_partitions, union_all
from playmart.operators.joins import lookup_join
from playmart.storage.scratch import freeing_shuffles, materialize, scratch_scope

# Minimum and maximum number of training words per shard. The maximum bounds task memory.
SHARD_WORDS = (250_000, 2_000_000)
# Fewer shards give larger messages, so this is exceeded only if memory requires it. Replicas use the remaining tasks.
TARGET_SHARDS = 256
# A word equal to this many preceding words is an excess repeat. Training skips these, so they score as unlikely.
MAX_WORD_REPEATS = 3
# Discounts for counts of 0, 1, 2 and 3 or more, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
# Surprisal is summed in fixed-point steps, which makes perplexity independent of partitioning.
# A word's surprisal has at most two rounded terms, so its rounding error is at most one step.
STEPS_PER_NAT = 2048
# A model with more shards than this scores the corpus in multiple passes, keeping only one pass's shuffle on disk.
SHARDS_PER_PASS = 12
# Once this limit is reached, each pass covers more shards instead.
MAX_PASSES = 5

_BIGRAMS, _TRIGRAMS, _UNIGRAMS, _QUESTIONS, _ROSTER, _SEAL, _ANSWERS = range(7)
_LENGTHS = {_UNIGRAMS: 1, _BIGRAMS: 2, _TRIGRAMS: 3}
# Sentinels for a text boundary and an excess repeat. No word is empty or contains whitespace, so none has their shape.
_EDGE, _STUTTER = range(2)
_RESERVED_SYMBOLS = pa.array(["", "\t"])
_NGRAMS_PER_ROW = 2**16
_LOOKUP_BATCH_SIZE = 2**17
_PLACEMENT_BATCH_SIZE = 2**14
_LOAD_SAMPLE_FRACTION = 0.01
_BLOCKS_PER_TASK = 1_000_003


def _hash_to_bucket(num_buckets: np.ndarray | int, hashes: np.ndarray) -> np.ndarray:
    """Map hashes to `[0, num_buckets)` with a multiply and shift, which is cheaper than modulo."""
    return (hashes & 0xFFFFFFFF) * num_buckets >> 32


class _ShardLayout:
    """Hash partitioning of trigrams into shards by middle word.

    To limit skew, a word that would fill more than half a shard also spans the following shards. Its trigrams are
    distributed among them by first word.
    """

    def __init__(self, word_counts: DataFrame, shard_words: tuple[int, int]) -> None:
        total_words = word_counts.agg(F.sum("n")).first()[0] or 1
        num_tasks = shuffle_partitions(word_counts.sparkSession)
        shard_size = int(
            np.clip(
                math.ceil(total_words / min(num_tasks, TARGET_SHARDS)), *shard_words
            )
        )
        self.shards = math.ceil(total_words / shard_size)
        self.words_per_shard = total_words / self.shards
        hot_keys = (
            word_counts.select("hash", ceil(col("n") * 2 / shard_size).alias("span"))
            .where("span > 1")
            .toArrow()
        )
        self._wide = pd.Index(hot_keys["hash"].to_numpy())
        self._spans = np.append(np.minimum(hot_keys["span"].to_numpy(), self.shards), 1)

    def spans(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's first shard and the number of shards it spans."""
        return (
            _hash_to_bucket(self.shards, hashes),
            self._spans[self._wide.get_indexer(hashes)],
        )

    def shard_of(self, trigrams: Ngrams) -> np.ndarray:
        hashes, (first, middle, _) = trigrams.hashes(), trigrams.codes.T
        shards = np.empty(len(middle), np.int64)
        for start in range(0, len(middle), _PLACEMENT_BATCH_SIZE):
            batch = slice(start, start + _PLACEMENT_BATCH_SIZE)
            batch_shards, spans = self.spans(hashes.take(middle[batch]))
            batch_shards += _hash_to_bucket(spans, hashes.take(first[batch]))
            batch_shards[batch_shards >= self.shards] -= self.shards
            shards[batch] = batch_shards
        return shards


def _pack_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low


class _NgramOrder:
    """Discounted n-gram probabilities and per-context backoff weights for one n-gram order."""

    def __init__(self, ngrams: Ngrams, discounts: np.ndarray) -> None:
        codes, counts = ngrams.codes, ngrams.numbers[:, 0]
        self._can_stand = [
            np.bincount(column, minlength=len(ngrams.symbols) + 1) > 0
            for column in codes.T
        ]
        context_ids, contexts = pd.factorize(_pack_pairs(codes[:, 0], codes[:, -2]))
        ngram_discounts = discounts[np.minimum(counts, 3)]
        context_totals = np.bincount(context_ids, counts)
        self._ngrams = pd.Index(_pack_pairs(context_ids, codes[:, -1]))
        self._contexts = pd.Index(contexts)
        # The appended entries are the defaults for an unseen n-gram or context (index -1).
        self._kept = np.append(
            (counts - ngram_discounts) / context_totals[context_ids], 0.0
        )
        self._passed = np.append(
            np.bincount(context_ids, ngram_discounts) / context_totals, 1.0
        )

    def interpolate(
        self, codes: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Interpolate this order's probabilities with `lower_order_probs`.

        `codes` has one array per n-gram position. Lookups are skipped for symbols never seen in their position.
        """
        context_ids = np.full(len(lower_order_probs), -1)
        candidates = np.flatnonzero(self._can_stand[0][codes[0]])
        context_ids[candidates] = self._contexts.get_indexer(
            _pack_pairs(codes[0], codes[-2])[candidates]
        )
        probs = self._passed[context_ids] * lower_order_probs
        candidates = np.flatnonzero((context_ids >= 0) & self._can_stand[-1][codes[-1]])
        probs[candidates] += self._kept[
            self._ngrams.get_indexer(_pack_pairs(context_ids, codes[-1])[candidates])
        ]
        return probs


@dataclass(frozen=True)
class SmoothingParams:
    """Parameters shared by all shards, including per-order `discounts` and counts of distinct `words` and `bigrams`."""

    discounts: dict[int, np.ndarray]
    words: int
    bigrams: int
    unseen_probability: float
    shape_shares: np.ndarray

    def unigram_probabilities(self, continuation_counts: np.ndarray) -> np.ndarray:
        """Return smoothed unigram probabilities, given the number of distinct bigrams ending in each word."""
        discounted = (
            continuation_counts
            - self.discounts[_UNIGRAMS][np.minimum(continuation_counts, 3)]
        )
        return discounted / max(self.bigrams, 1) + self.unseen_probability


@dataclass(frozen=True)
class TrigramModel:
    """Sharded n-gram `counts`, plus metadata small enough to send to every task."""

    counts: DataFrame
    layout: _ShardLayout
    smoothing: SmoothingParams


class _Shard:
    """The n-gram counts of one shard, encoded with a shard-local symbol dictionary."""

    def __init__(self, counts: dict[int, Ngrams], smoothing: SmoothingParams) -> None:
        tables = unify_dictionaries(list(counts.values())) if counts else []
        counts = dict(zip(counts, tables, strict=True))
        symbols = tables[0].symbols if tables else as_symbols(_RESERVED_SYMBOLS)
        self._index = SymbolIndex(symbols)
        continuation_counts = np.zeros(len(symbols) + 1, np.int64)
        for kind in counts.keys() - {_TRIGRAMS}:
            continuation_counts[counts[kind].codes[:, -1]] = counts[kind].numbers[:, -1]
        self._unigrams = smoothing.unigram_probabilities(continuation_counts)
        self._is_unseen = continuation_counts == 0
        self._shape_shares = smoothing.shape_shares
        higher_orders = (kind for kind in (_BIGRAMS, _TRIGRAMS) if kind in counts)
        self._orders = {
            _LENGTHS[kind]: _NgramOrder(counts[kind], smoothing.discounts[kind])
            for kind in higher_orders
        }

    def answers(self, requests: Iterator[Message]) -> Iterator[pa.RecordBatch]:
        # Requests can be small, so batch them into a single lookup.
        pending, num_trigrams = [], 0
        for request in requests:
            pending.append((request.sender, trigrams := Ngrams.opened(request, 3)))
            num_trigrams += len(trigrams.codes)
            if num_trigrams > _LOOKUP_BATCH_SIZE:
                yield as_batch(self._answer(pending))
                pending, num_trigrams = [], 0
        if pending:
            yield as_batch(self._answer(pending))

    def _answer(self, requests: list[tuple[int, Ngrams]]) -> Iterator[Message]:
        scores = self._steps(
            pa.concat_arrays([trigrams.symbols for _, trigrams in requests])
        )
        for sender, trigrams in requests:
            request_scores, scores = np.split(scores, [len(trigrams.codes)])
            text_indices, sums = sum_by_sorted_key(
                trigrams.numbers[:, 0], request_scores
            )
            # A partial sum can be negative, so encode its sign in the lowest bit of the key.
            yield Message.of(
                sender, _ANSWERS, 2 * text_indices + (sums < 0), np.abs(sums)
            )

    def _steps(self, symbols: pa.Array) -> np.ndarray:
        """Return the fixed-point surprisal contribution of each trigram in a flattened array of trigrams."""
        codes = self._index.codes(symbols).reshape(-1, 3).T.copy()
        is_word = pc.binary_length(symbols).to_numpy().reshape(-1, 3) > 1
        # A last word unknown to this shard ends none of its n-grams, so its unigram probability cancels out.
        probs = unigram_probs = self._unigrams[codes[2]]
        for length, order in self._orders.items():
            probs = order.interpolate(codes[-length:], probs)
        factors = np.where(is_word[:, 2], probs / unigram_probs, 1) * np.where(
            is_word[:, 1], self._unigrams[codes[1]], 1
        )
        oov_indices = np.flatnonzero(is_word[:, 1] & self._is_unseen[codes[1]])
        factors[oov_indices] *= self._shape_shares[
            shapes(symbols.take(3 * oov_indices + 1))
        ]
        return np.rint(-np.log(factors) * STEPS_PER_NAT).astype(np.int64)


def _estimate_discounts(counts_of_counts: Iterable[int]) -> np.ndarray:
    """Estimate discounts from the numbers of n-grams seen exactly one, two, three and four times."""
    n = np.array([0, *counts_of_counts], float)
    if n[1:].all():
        ratio = n[1] / (n[1] + 2 * n[2])
        discounts = [k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3)]
        if min(discounts) > 0:
            return np.array([0.0, *discounts])
    return np.array(FALLBACK_DISCOUNTS)


def _find_excess_repeats(words: pa.Array, text_lengths: np.ndarray) -> np.ndarray:
    """Return the indices of words equal to the preceding `MAX_WORD_REPEATS` words of the same text.

    A prefilter on the lowest byte of the word lengths rules out most words.
    """
    word_lengths = pc.binary_length(words).to_numpy().astype(np.uint8)
    ends = np.cumsum(text_lengths)
    lags = range(1, MAX_WORD_REPEATS + 1)
    indices = np.flatnonzero(
        np.all([word_lengths == np.roll(word_lengths, lag) for lag in lags], axis=0)
    )
    indices = indices[
        indices - (ends - text_lengths)[np.searchsorted(ends, indices, "right")]
        >= MAX_WORD_REPEATS
    ]
    for lag in lags:
        indices = indices[
            pc.equal(words.take(indices), words.take(indices - lag)).to_numpy(
                zero_copy_only=False
            )
        ]
    return indices


def _extract_trigrams(texts: pa.Array, training: bool = False) -> Ngrams:
    """Return the trigram ending at each word, along with the index of its text.

    Training skips excess repeats. Scoring adds a trigram past the end of each text, so that every word is the middle
    word exactly once. Symbols are deduplicated only for training: scoring rereads each text in every pass and just
    copies its words into messages.
    """
    words, text_lengths = split_into_symbols(texts)
    symbols = pa.concat_arrays([as_symbols(_RESERVED_SYMBOLS), words])
    codes = np.arange(len(_RESERVED_SYMBOLS), len(symbols), dtype=np.int32)
    repeats = _find_excess_repeats(words, text_lengths)
    ends = np.cumsum(text_lengths)
    if training:
        codes = np.delete(codes, repeats)
        text_lengths = text_lengths - np.diff(np.searchsorted(repeats, ends), prepend=0)
    else:
        codes[repeats] = _STUTTER
        codes = np.insert(codes, ends[text_lengths > 0], _EDGE)
        text_lengths = text_lengths + (text_lengths > 0)
    starts = (np.cumsum(text_lengths) - text_lengths)[text_lengths > 0]
    columns = [codes]
    for _ in range(2):
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][starts] = _EDGE
    text_indices = np.repeat(np.arange(len(text_lengths)), text_lengths)
    trigrams = Ngrams(symbols, np.column_stack(columns), text_indices[:, None])
    return concat_ngrams([trigrams]) if training else trigrams


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[block] for batch in batches for block in block_slices(batch["text"]))


def _count_middle_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        trigrams = _extract_trigrams(block["text"], training=True)
        counts = np.bincount(trigrams.codes[:, 1], minlength=len(trigrams.symbols))
        yield pa.record_batch({"hash": trigrams.hashes(), "n": counts})


def _count_trigrams(texts: DataFrame, layout: _ShardLayout) -> DataFrame:
    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            symbols, codes, _ = _extract_trigrams(block["text"], training=True)
            trigrams = count_ngrams(symbols, codes)
            yield as_batch(trigrams.addressed(layout.shard_of(trigrams), _TRIGRAMS))

    def merge_counts(
        shard: int, messages: Iterator[Message]
    ) -> Iterator[pa.RecordBatch]:
        trigrams = merge_ngram_counts(messages, 3)
        for start in range(0, len(trigrams.codes), _NGRAMS_PER_ROW):
            yield as_batch(
                [
                    trigrams.rows(slice(start, start + _NGRAMS_PER_ROW)).parcel(
                        shard, _TRIGRAMS
                    )
                ]
            )

    return materialize(
        shuffle_and_apply(
            map_batches(texts, count_per_block, MESSAGE_SCHEMA), merge_counts
        )
    )


def _count_continuations(trigrams: DataFrame, layout: _ShardLayout) -> DataFrame:
    """Compute continuation counts: the number of distinct words preceding each unigram and bigram.

    Each n-gram is replicated to every shard that its first word spans, and a bigram also carries the count of its last
    word. A message's `sender` holds the zero-based index of the copy.
    """

    def count_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for message in from_batches(batches):
            symbols, codes, _ = concat_ngrams([Ngrams.opened(message, 3)])
            bigrams = count_ngrams(symbols, codes[:, 1:])
            starts, _ = layout.spans(bigrams.hashes())
            yield as_batch(bigrams.addressed(starts[bigrams.codes[:, 1]], _BIGRAMS))

    def merge_and_replicate(
        _shard: int, messages: Iterator[Message]
    ) -> Iterator[pa.RecordBatch]:
        bigrams = merge_ngram_counts(messages, 2)
        words, inverse, continuation_counts = np.unique(
            bigrams.codes[:, 1], return_inverse=True, return_counts=True
        )
        bigrams = bigrams._replace(
            numbers=np.column_stack([bigrams.numbers, continuation_counts[inverse]])
        )
        unigrams = Ngrams(bigrams.symbols, words[:, None], continuation_counts[:, None])
        starts, spans = layout.spans(bigrams.hashes())
        for kind, ngrams in ((_UNIGRAMS, unigrams), (_BIGRAMS, bigrams)):
            for offset in count():
                ngrams = ngrams.rows(spans[ngrams.codes[:, 0]] > offset)
                if not len(ngrams.codes):
                    break
                yield as_batch(
                    ngrams.addressed(
                        (starts[ngrams.codes[:, 0]] + offset) % layout.shards,
                        kind,
                        offset,
                    )
                )

    return materialize(
        shuffle_and_apply(
            map_batches(trigrams, count_suffixes, MESSAGE_SCHEMA), merge_and_replicate
        )
    )


def _summarize_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield counts of counts (1 to 4, and 5 or more) per n-gram kind, and word counts per shape with a null kind."""
    for message in from_batches(batches):
        symbols, _, counts = Ngrams.opened(message, _LENGTHS[message.kind])
        histogram = np.bincount(np.minimum(counts[:, 0], 5), minlength=6)
        yield pa.record_batch(
            {"kind": np.full(6, message.kind), "key": np.arange(6), "n": histogram}
        )
        if message.kind == _UNIGRAMS:
            shape_counts = np.bincount(shapes(symbols), minlength=NUM_WORD_SHAPES)
            yield pa.record_batch(
                {
                    "kind": pa.nulls(NUM_WORD_SHAPES, pa.int64()),
                    "key": np.arange(NUM_WORD_SHAPES),
                    "n": shape_counts,
                }
            )


def _estimate_smoothing(counts: DataFrame) -> SmoothingParams:
    summary = map_batches(
        counts.where("sender = 0"),
        _summarize_counts,
        "kind bigint, key bigint, n bigint",
    )
    totals = {
        (kind, key): total
        for kind, key, total in summary.groupBy("kind", "key").sum("n").collect()
    }
    histograms = {
        kind: np.array([totals.get((kind, k), 0) for k in range(6)])
        for kind in _LENGTHS
    }
    shape_counts = np.array(
        [totals.get((None, shape), 0) + 1 for shape in range(NUM_WORD_SHAPES)]
    )
    discounts = {
        kind: _estimate_discounts(histograms[kind][1:5]) for kind in histograms
    }
    vocab_size = int(histograms[_UNIGRAMS].sum())
    num_bigrams = int(histograms[_BIGRAMS].sum())
    backoff_mass = (
        histograms[_UNIGRAMS]
        @ discounts[_UNIGRAMS][np.minimum(np.arange(6), 3)]
        / num_bigrams
        if num_bigrams
        else 1
    )
    return SmoothingParams(
        discounts,
        vocab_size,
        num_bigrams,
        float(backoff_mass / (vocab_size + 1)),
        shape_counts / shape_counts.sum(),
    )


def train_model(
    trusted: DataFrame, shard_words: tuple[int, int] = SHARD_WORDS
) -> TrigramModel:
    """Train a model on all `text` in `trusted`, which is read twice. With no words, all symbols are equally likely."""
    texts = trusted.select(sanitize_utf8("text").alias("text"))
    with freeing_shuffles(trusted.sparkSession):
        word_counts = map_batches(texts, _count_middle_words, "hash bigint, n bigint")
        with scratch_scope():
            layout = _ShardLayout(
                materialize(word_counts.groupBy("hash").agg(F.sum("n").alias("n"))),
                shard_words,
            )
        trigrams = _count_trigrams(texts, layout)
        counts = trigrams.unionByName(_count_continuations(trigrams, layout))
    return TrigramModel(counts, layout, _estimate_smoothing(counts))


def _estimate_shard_lookups(texts: DataFrame, layout: _ShardLayout) -> np.ndarray:
    """Estimate the number of trigram lookups per shard from a sample of the texts."""

    def count_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            trigrams = _extract_trigrams(block["text"])
            yield pa.record_batch(
                list(np.unique(layout.shard_of(trigrams), return_counts=True)),
                ["shard", "n"],
            )

    sampled = map_batches(
        texts.sample(_LOAD_SAMPLE_FRACTION, seed=0),
        count_lookups,
        "shard bigint, n bigint",
    )
    shards, sample_counts = (
        column.to_numpy()
        for column in sampled.groupBy("shard").sum("n").toArrow().columns
    )
    lookup_counts = np.zeros(layout.shards)
    lookup_counts[shards] = sample_counts / _LOAD_SAMPLE_FRACTION
    return lookup_counts


def _plan_shard_replicas(
    texts: DataFrame, layout: _ShardLayout, lookup_counts: np.ndarray | None = None
) -> np.ndarray:
    """Return how many replicas should serve each shard's lookups. `lookup_counts` is estimated by sampling if omitted.

    Each replica needs a full copy of its shard, so it must serve at least as many lookups as the shard has words.
    """
    lookup_counts = (
        _estimate_shard_lookups(texts, layout)
        if lookup_counts is None
        else lookup_counts
    )
    target_replicas = np.rint(
        lookup_counts
        / max(lookup_counts.sum(), 1)
        * shuffle_partitions(texts.sparkSession)
    )
    return np.maximum(
        1, np.minimum(target_replicas, lookup_counts // layout.words_per_shard)
    ).astype(np.int64)


def _assign_shard_passes(shard_loads: np.ndarray, num_passes: int) -> np.ndarray:
    """Assign each shard to a pass, balancing the load because the largest pass determines peak disk usage."""
    shard_passes = np.zeros(len(shard_loads), np.int64)
    pass_loads = np.zeros(num_passes)
    for shard in np.argsort(-shard_loads, kind="stable"):
        shard_passes[shard] = pass_loads.argmin()
        pass_loads[shard_passes[shard]] += shard_loads[shard]
    return shard_passes


def _block_checksum(texts: pa.Array) -> bytes:
    """Return an order-sensitive checksum of a block's texts."""
    digest = xxhash.xxh3_128(pc.binary_length(texts).to_numpy().tobytes())
    for text in texts.cast(pa.large_binary()).to_pylist():
        digest.update(text)
    return digest.digest()


def _build_lookup_requests(
    rows: DataFrame, layout: _ShardLayout, replicas: np.ndarray, with_rosters: bool
) -> DataFrame:
    """Build each block's trigram lookup requests for the shards with at least one replica.

    Also emits the block's checksum (`_SEAL`) and, if `with_rosters` is set, its row metadata (`_ROSTER`). Shards only
    forward these two messages.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        addresses = (
            np.cumsum(replicas) - replicas + partition_id % np.maximum(replicas, 1)
        )
        for block_id, block in enumerate(
            _iter_blocks(batches), start=partition_id * _BLOCKS_PER_TASK
        ):
            trigrams = _extract_trigrams(block["text"])
            relay_address = block_id % int(replicas.sum())
            shards = layout.shard_of(trigrams)
            active_indices = np.flatnonzero((replicas > 0)[shards])
            messages = trigrams.rows(active_indices).addressed(
                addresses[shards[active_indices]], _QUESTIONS, block_id
            )
            messages.append(
                Message(
                    relay_address, _SEAL, block_id, [], [_block_checksum(block["text"])]
                )
            )
            if with_rosters:
                n_words = np.maximum(
                    np.bincount(trigrams.numbers[:, 0], minlength=len(block)) - 1, 0
                )
                row_metadata = block.select([ROW]).append_column(
                    "n_words", pa.array(n_words)
                )
                payload = [
                    row_metadata.schema.serialize().to_pybytes()
                    + row_metadata.serialize().to_pybytes()
                ]
                messages.append(Message(relay_address, _ROSTER, block_id, [], payload))
            yield as_batch(messages)

    # Sort so that a partition produces the same blocks when a task retry or a later pass rereads it.
    return map_batches(
        rows.sortWithinPartitions(xxhash64("text", ROW)), build_requests, MESSAGE_SCHEMA
    )


def _sum_partial_scores(
    block: int, arrived: Iterator[Message]
) -> Iterator[pa.RecordBatch]:
    """Sum a block's partial scores from all shards into one message, passing its other messages through."""
    for kind, messages in groupby(arrived, attrgetter("kind")):
        yield as_batch(
            [Message.of(block, kind, *sum_messages_by_key(messages))]
            if kind == _ANSWERS
            else messages
        )


def _score_blocks(
    model: TrigramModel,
    rows: DataFrame,
    replicas: np.ndarray,
    with_rosters: bool = True,
) -> DataFrame:
    """Return messages for each block of rows, with partial surprisal scores from the shards that have replicas."""
    smoothing = model.smoothing

    def serve_requests(
        _address: int, arrived: Iterator[Message]
    ) -> Iterator[pa.RecordBatch]:
        counts = {}
        for kind, messages in groupby(arrived, attrgetter("kind")):
            if kind in _LENGTHS:
                counts[kind] = concat_ngrams(
                    [Ngrams.opened(message, _LENGTHS[kind]) for message in messages]
                )
            elif kind in (_ROSTER, _SEAL):
                yield from (
                    as_batch([message._replace(address=message.sender)])
                    for message in messages
                )
            else:
                yield from _Shard(counts, smoothing).answers(messages)
            # The allocator would otherwise retain the memory of all deserialized messages.
            pa.default_memory_pool().release_unused()

    replica_map = pa.table(
        {
            "address": np.repeat(np.arange(len(replicas)), replicas),
            "lane": np.arange(replicas.sum()),
        }
    )
    # Filter explicitly, since the join alone would also scan the files of all other shards.
    counts = model.counts.where(
        f"address IN ({', '.join(map(str, np.flatnonzero(replicas)))})"
    )
    counts = lookup_join(
        counts, rows.sparkSession.createDataFrame(replica_map), ["address"]
    )
    counts = counts.withColumn("address", col("lane")).drop("lane")

    requests = _build_lookup_requests(rows, model.layout, replicas, with_rosters)
    return shuffle_and_apply(
        requests.unionByName(counts), serve_requests, max_tasks=len(replica_map)
    )


def _score_blocks_in_passes(
    model: TrigramModel, rows: DataFrame, replicas: np.ndarray, shard_passes: np.ndarray
) -> DataFrame:
    """Run `_score_blocks` on one subset of the shards at a time.

    Each pass materializes one message of summed scores per block. The last pass also includes the row metadata.
    """
    rows, pass_results = pin_partitions(rows), []
    with freeing_shuffles(rows.sparkSession):
        for pass_id in range(shard_passes.max() + 1):
            active_replicas = replicas * (shard_passes == pass_id)
            responses = _score_blocks(
                model, rows, active_replicas, with_rosters=pass_id == shard_passes.max()
            )
            pass_results.append(
                materialize(
                    shuffle_and_apply(
                        responses,
                        _sum_partial_scores,
                        max_tasks=int(active_replicas.sum()),
                    )
                )
            )
    return union_all(pass_results)


def _sum_row_surprisal(
    rows: DataFrame, responses: DataFrame, num_passes: int, max_tasks: int
) -> DataFrame:
    """Return each row's `n_words` and fixed-point surprisal (`steps`), summed over the responses from all passes."""

    def aggregate_block(
        _block: int, arrived: Iterator[Message]
    ) -> Iterator[pa.RecordBatch]:
        payloads, (keys, sums) = {}, sum_messages_by_key([])
        for kind, messages in groupby(arrived, attrgetter("kind")):
            if kind == _ANSWERS:
                keys, sums = sum_messages_by_key(messages)
            else:
                payloads[kind] = [message.values[0] for message in messages]
        # Responses identify a row by its position in the block, so the block's checksum must match across all passes.
        if payloads[_SEAL] != payloads[_SEAL][:1] * num_passes:
            raise RuntimeError(
                "The documents changed between two passes. Store them before they are scored."
            )
        row_metadata = pa.ipc.open_stream(payloads[_ROSTER][0]).read_next_batch()
        scores = np.zeros(2 * len(row_metadata), np.int64)
        scores[keys] = sums
        yield row_metadata.append_column("steps", pa.array(scores[::2] - scores[1::2]))

    schema = (
        StructType([rows.schema[ROW]])
        .add("n_words", LongType())
        .add("steps", LongType())
    )
    return shuffle_and_apply(responses, aggregate_block, schema, max_tasks)


def compute_perplexity(
    model: TrigramModel, docs: DataFrame, passthrough_cols: Iterable[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `passthrough_cols`, `n_words` and the `perplexity` of its full `text` (null if it has no words).

    A large model reads `docs` multiple times. Scoring fails if the texts change between reads.
    """
    rows = docs.select(
        struct(*passthrough_cols).alias(ROW), sanitize_utf8("text").alias("text")
    )
    lookup_counts = _estimate_shard_lookups(rows.select("text"), model.layout)
    replicas = _plan_shard_replicas(rows, model.layout, lookup_counts)
    num_passes = min(math.ceil(len(replicas) / SHARDS_PER_PASS), MAX_PASSES)
    shard_passes = _assign_shard_passes(
        lookup_counts + replicas * model.layout.words_per_shard, num_passes
    )
    responses = (
        _score_blocks(model, rows, replicas)
        if num_passes == 1
        else _score_blocks_in_passes(model, rows, replicas, shard_passes)
    )
    scored = _sum_row_surprisal(rows, responses, num_passes, int(replicas.sum()))
    surprisal = col("steps") / STEPS_PER_NAT
    return unpack_row(
        scored, n_words=col("n_words"), perplexity=exp(try_divide(surprisal, "n_words"))
    )
