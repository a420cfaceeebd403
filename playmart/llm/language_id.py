"""Word-level language identification, aggregated into a prediction for each text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    struct,
    xxhash64,
)

from playmart.llm.crf import LanguageModel, chain_marginals, fit, extract_letters
from playmart.llm.rows import pack_row, unpack_row
from playmart.llm.tasks import BLOCK_BYTES, WorkerCache, per_text
from playmart.llm.words import WordCache, Words, positions_in_runs
from playmart.operators.frames import create_small_dataframe, repartition_if_small

UNDETERMINED = "und"
SCORE_DIGITS = 6

_SPANS = "array<struct<lang: string, first_word: bigint, n_words: bigint>>"
_PREDICTION_TYPE = f"struct<lang_pred: string, score: double, lang_spans: {_SPANS}>"


@dataclass(frozen=True)
class SamplingConfig:
    """Limits on the training sample: per language, up to `runs` word sequences from about `documents` documents."""

    documents: int = 1000
    runs: int = 3000
    run_words: int = 24
    max_run_bytes: int = 4096
    max_languages: int = 256


def train_language_model(
    docs: DataFrame, config: SamplingConfig = SamplingConfig()
) -> LanguageModel:
    """Fit a model on a sample of the rows that have a non-null `lang` and at least one letter in `text`.

    Documents are sampled deterministically by a hash of `doc_id` and `text`.
    """
    labelled = docs.select("doc_id", "lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    lang_counts = (
        labelled.groupBy("lang").count().limit(config.max_languages + 1).collect()
    )
    if len(lang_counts) > config.max_languages:
        raise ValueError(f"lang has more than {config.max_languages} values")
    with_counts = labelled.join(
        broadcast(
            create_small_dataframe(
                docs.sparkSession, lang_counts, "lang string, size bigint"
            )
        ),
        "lang",
    )
    sampled_docs = with_counts.filter(
        pmod(xxhash64("doc_id", "text"), "size") < config.documents
    )

    # Writing systems without spaces produce very long words, so cap the word length to fit in a run.
    word_pattern = rf"\S{{1,{max(1, config.max_run_bytes // config.run_words // 4)}}}"
    runs = regexp_extract_all(
        "text",
        lit(rf"{word_pattern}(?:\s{{1,4}}{word_pattern}){{0,{config.run_words - 1}}}"),
        0,
    )
    distinct_runs = sampled_docs.select("lang", explode(runs).alias("run")).distinct()
    sample_rank = row_number().over(
        Window.partitionBy("lang").orderBy(xxhash64("run"), "run")
    )
    sampled_runs = (
        distinct_runs.withColumn("lot", sample_rank)
        .filter(col("lot") <= config.runs)
        .select("lang", "run")
    )
    return fit(sorted(map(tuple, sampled_runs.collect())))


class _Labeller:
    def __init__(self, model: LanguageModel) -> None:
        self._model = model
        self._names = pa.array([*model.languages, UNDETERMINED])
        self._remembered = WordCache(self._describe)

    def _describe(self, words: pa.Array) -> pa.Array:
        """Return each word's CRF potentials, followed by a flag for whether it contains a letter."""
        letters = extract_letters(words).dictionary_encode()
        has_letter = pc.binary_length(letters.dictionary).to_numpy() > 0
        features = np.column_stack(
            [self._model.potentials(letters.dictionary), has_letter]
        )
        return pa.FixedSizeListArray.from_arrays(
            features.ravel(), features.shape[1]
        ).take(letters.indices)

    def _spans(
        self, words: Words, positions: np.ndarray, labels: np.ndarray
    ) -> pa.Array:
        starts = np.flatnonzero((positions == 0) | (labels != np.roll(labels, 1)))
        columns = [
            self._names.take(labels[starts]),
            positions[starts],
            np.diff(starts, append=len(labels)),
        ]
        offsets = np.searchsorted(
            starts, np.append(0, np.cumsum(words.per_text))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets,
            pa.StructArray.from_arrays(columns, ["lang", "first_word", "n_words"]),
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        features = (
            self._remembered(words.distinct)
            .flatten()
            .to_numpy()
            .reshape(-1, len(self._names))
        )
        text_indices = words.owners
        positions = positions_in_runs(words.per_text)
        potentials = features[:, :-1].astype(np.float64).take(words.codes, axis=0)
        marginals = chain_marginals(potentials, self._model.transitions, words.per_text)

        has_letter = features[:, -1].take(words.codes)
        expected_counts = np.array(
            [
                np.bincount(text_indices, probs * has_letter, len(texts))
                for probs in marginals.T
            ],
            float,
        )
        totals = expected_counts.sum(axis=0)
        lang_pred = self._names.take(
            np.where(totals > 0, expected_counts.argmax(axis=0), len(expected_counts))
        )
        scores = np.divide(
            expected_counts.max(axis=0),
            totals,
            out=np.zeros(len(texts)),
            where=totals > 0,
        )
        # Round for reproducibility: the low-order bits of a matrix product depend on the other texts in the block.
        scores = scores.round(SCORE_DIGITS)
        spans = self._spans(words, positions, marginals.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [lang_pred, pa.array(scores), spans], ["lang_pred", "score", "lang_spans"]
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its `score` and `lang_spans` to every row, based only on the `text` column.

    Words are split on ASCII whitespace, and a span is a run of words with the same most probable language. The score is
    the expected fraction of letter-containing words that are in `lang_pred`, with ties broken by language name. A text
    that is null or has no letters gets `und` with score 0, as does every text if the model has no languages. Each text
    is a single CRF chain regardless of length, and duplicate rows get the same result. Existing columns with the output
    names are overwritten, all others are passed through, and empty input produces empty output.
    """
    labeller = WorkerCache(_Labeller, model)

    def predict_blocks(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(labeller.get(), blocks)

    if model.languages:
        # Each word needs a few values per language, so use smaller blocks when there are more languages.
        block_bytes = 4 * BLOCK_BYTES // max(4, len(model.languages))
        prediction = per_text(
            docs.sparkSession, "text", predict_blocks, _PREDICTION_TYPE, block_bytes
        )
    else:
        prediction = struct(lit(UNDETERMINED), lit(0.0), array()).cast(_PREDICTION_TYPE)
    output_cols = {
        name: col("labelled")[name] for name in ("lang_pred", "score", "lang_spans")
    }
    return unpack_row(
        pack_row(repartition_if_small(docs), labelled=prediction), **output_cols
    )
