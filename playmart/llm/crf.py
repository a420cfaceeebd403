"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for word-level language tagging."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.tasks import block_slices
from playmart.llm.words import Words, positions_in_runs

HASH_BITS = 17
MAX_NGRAM_LENGTH = 4
LEXICON_WORDS = 500
EPOCHS, MIN_STEPS = 2, 60
RUNS_PER_STEP, RUNS_PER_CHAIN = 192, 3
FEATURE_RATE, TRANSITION_RATE = 0.05, 0.5
CHUNK_WORDS = 256

# Odd hash multipliers for character n-grams: one each for any position in a word, its prefix and its suffix.
_NGRAM, _PREFIX, _SUFFIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
)
_FEATURE_BATCH_SIZE = 2**17
_CONVERGENCE_TOLERANCE = 1e-10


def extract_letters(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.replace_substring_regex(words, r"^\PL+|[^\pL\pM]+", ""))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones((matrix.shape[1], 1), matrix.dtype))


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each word's marginal label probabilities and the expected transition counts.

    `potentials` has one row of positive values per word, for concatenated chains of the given `lengths`.
    `transitions` is in log space. The computation is vectorized across chains, one position at a time.
    """
    exp_transitions = np.exp(transitions).astype(potentials.dtype)
    starts = (np.cumsum(lengths) - lengths)[np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    word_indices = [
        starts[:num_chains] + position
        for position, num_chains in enumerate(active_counts)
    ]
    emissions = [potentials.take(indices, axis=0) for indices in word_indices]

    forward = [_normalize_rows(emission) for emission in emissions[:1]]
    for emission in emissions[1:]:
        forward.append(
            _normalize_rows(forward[-1][: len(emission)] @ exp_transitions * emission)
        )

    marginals = np.empty_like(potentials)
    expected = np.zeros(exp_transitions.shape)
    next_message = potentials[:0]
    for position in reversed(range(len(word_indices))):
        backward = np.ones_like(emissions[position])
        backward[: len(next_message)] = next_message @ exp_transitions.T
        scaled_forward = (
            forward[position]
            / np.einsum("ij,ij->i", forward[position], backward)[:, None]
        )
        marginals[word_indices[position]] = scaled_forward * backward
        expected += scaled_forward[: len(next_message)].T @ next_message
        next_message = _normalize_rows(emissions[position] * backward)
    return marginals, expected * exp_transitions


def chain_marginals(
    potentials: np.ndarray,
    transitions: np.ndarray,
    lengths: np.ndarray,
    chunk_words: int = CHUNK_WORDS,
) -> np.ndarray:
    """Compute the `forward_backward` marginals for chains of any length, without one step per word of the longest.

    Chains are split into chunks that are processed as a batch. Forward and backward messages are then passed across
    chunk boundaries, and a chunk is recomputed whenever an incoming message changes, which usually happens once.
    """
    exp_transitions = np.exp(transitions)
    positions = positions_in_runs(lengths)
    starts = np.flatnonzero(positions % chunk_words == 0)
    chunk_sizes = np.diff(starts, append=len(positions))
    continuation_chunks = np.flatnonzero(positions[starts])
    # Each boundary has two sides: the first word of the next chunk and the last word of the previous chunk.
    target_chunks, boundary_words = (
        np.concatenate([idx, idx - 1])
        for idx in (continuation_chunks, starts[continuation_chunks])
    )
    messages = np.ones((len(boundary_words), len(exp_transitions)))

    marginals = np.empty_like(potentials)
    stale = np.ones(len(starts), bool)
    while stale.any():
        adjusted_potentials = potentials.copy()
        word_mask = np.repeat(stale, chunk_sizes)
        np.multiply.at(adjusted_potentials, boundary_words, messages)
        marginals[word_mask], _ = forward_backward(
            adjusted_potentials[word_mask], transitions, chunk_sizes[stale]
        )
        start_beliefs, end_beliefs = np.split(marginals[boundary_words] / messages, 2)
        new_messages = _normalize_rows(
            np.concatenate(
                [end_beliefs @ exp_transitions, start_beliefs @ exp_transitions.T]
            )
        )
        changed = (np.abs(new_messages / messages - 1) > _CONVERGENCE_TOLERANCE).any(
            axis=1
        )
        messages[changed] = new_messages[changed]
        stale = np.bincount(target_chunks[changed], minlength=len(starts)) > 0
    return marginals


@dataclass(frozen=True)
class LanguageModel:
    """Per-language weights for hashed n-grams, affixes and membership in each language's lexicon of frequent words."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word indices and feature indices. A word without letters has no features."""
        lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        word_indices = np.repeat(np.arange(len(lengths)), lengths)
        positions = positions_in_runs(lengths)
        remaining = lengths[word_indices] - positions
        hashes = np.zeros_like(code_points)
        index_pairs = []
        for n in range(1, MAX_NGRAM_LENGTH + 1):
            hashes = hashes * np.uint64(1_000_003) + np.roll(code_points, 1 - n)
            in_bounds = remaining >= n
            for multiplier, mask in (
                (_NGRAM, in_bounds),
                (_PREFIX, in_bounds & (positions == 0)),
                (_SUFFIX, remaining == n),
            ):
                index_pairs.append(
                    (
                        word_indices[mask],
                        (hashes[mask] * multiplier >> np.uint64(64 - HASH_BITS)).astype(
                            np.int64
                        ),
                    )
                )
        for language_index, lexicon in enumerate(self.lexicons):
            lexicon_hits = np.flatnonzero(
                pc.is_in(words, lexicon).to_numpy(zero_copy_only=False)
            )
            index_pairs.append(
                (
                    lexicon_hits,
                    np.full(len(lexicon_hits), 2**HASH_BITS + language_index),
                )
            )
        return tuple(map(np.concatenate, zip(*index_pairs, strict=True)))

    def weigh(
        self, num_words: int, word_indices: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Return a row of strictly positive potentials per word, scaled so that its top-scoring language is 1."""
        scores = np.array(
            [
                np.bincount(word_indices, weights[features], num_words)
                for weights in self.weights
            ]
        )
        return np.exp(np.maximum(scores - scores.max(axis=0), -30)).T.astype(
            np.float32, order="C"
        )

    def potentials(self, words: pa.Array) -> np.ndarray:
        batches = (words[block] for block in block_slices(words, _FEATURE_BATCH_SIZE))
        empty = np.zeros((0, len(self.languages)), np.float32)
        return np.concatenate(
            [
                empty,
                *(self.weigh(len(batch), *self.features(batch)) for batch in batches),
            ]
        )


def _build_lexicon(runs: Sequence[str]) -> pa.Array:
    words = Words.of(pa.array(runs, pa.string()))
    counts = Counter(
        filter(None, extract_letters(words.distinct).take(words.codes).to_pylist())
    )
    return pa.array(
        [word for word, count in counts.most_common(LEXICON_WORDS) if count > 1],
        pa.string(),
    )


def _compute_gradients(
    model: LanguageModel, runs: pa.Array, run_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute log-likelihood gradients for the weights and transitions, over runs concatenated into chains."""
    words = Words.of(runs)
    num_labels = len(model.languages)
    lengths = np.add.reduceat(words.per_text, np.arange(0, len(runs), RUNS_PER_CHAIN))
    word_indices, features = model.features(extract_letters(words.distinct))
    potentials = model.weigh(len(words.distinct), word_indices, features)[words.codes]
    marginals, expected = forward_backward(potentials, model.transitions, lengths)

    true_labels = run_labels[words.owners]
    non_initial = np.flatnonzero(positions_in_runs(lengths))
    errors = (
        np.bincount(words.codes, (true_labels == label) - marginals[:, label])
        for label in range(num_labels)
    )
    weight_gradient = np.array(
        [
            np.bincount(features, error[word_indices], model.weights.shape[1])
            for error in errors
        ]
    )
    observed = np.bincount(
        true_labels[non_initial - 1] * num_labels + true_labels[non_initial],
        minlength=num_labels**2,
    )
    return weight_gradient, observed.reshape(num_labels, num_labels) - expected


def fit(labelled_runs: Sequence[tuple[str, str]]) -> LanguageModel:
    """Train on (language, run of words) pairs by maximizing the conditional likelihood with AdaGrad.

    Runs are sampled at random across languages and concatenated, which yields code-switched text with a ground-truth
    label for every word.
    """
    languages = sorted({language for language, _ in labelled_runs})
    lexicons = [
        _build_lexicon([run for label, run in labelled_runs if label == language])
        for language in languages
    ]
    weights = np.zeros((len(languages), 2**HASH_BITS + len(languages)), np.float32)
    model = LanguageModel(
        languages, lexicons, weights, np.zeros((len(languages), len(languages)))
    )
    if not languages:
        return model

    labels = np.searchsorted(languages, [language for language, _ in labelled_runs])
    runs = pa.array([run for _, run in labelled_runs])
    rng = np.random.default_rng(0)
    parameters = [(weights, FEATURE_RATE), (model.transitions, TRANSITION_RATE)]
    accumulators = [np.full_like(values, 0.1) for values, _ in parameters]
    for _ in range(max(MIN_STEPS, EPOCHS * len(runs) // RUNS_PER_STEP)):
        batch_indices = rng.integers(len(runs), size=RUNS_PER_STEP)
        gradients = _compute_gradients(
            model, runs.take(batch_indices), labels[batch_indices]
        )
        for (values, learning_rate), accumulator, gradient in zip(
            parameters, accumulators, gradients, strict=True
        ):
            accumulator += gradient**2
            values += learning_rate * gradient / np.sqrt(accumulator)
    return model
