"""Quality classifier that rejects documents whose perplexity under a trusted-text model is high for their language."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    try_divide,
    xxhash64,
)

from playmart.llm.kneser_ney import TrigramModel, compute_perplexity, train_model
from playmart.llm.rows import pack_row, unpack_row, text_key
from playmart.operators.frames import union_all
from playmart.operators.joins import (
    broadcast_join,
    fits_broadcast,
    lookup_join,
    salted_join,
)
from playmart.storage.scratch import materialize

# Quantiles are computed from a full histogram of log perplexity, with this many bins per nat.
BINS_PER_NAT = 256

Training = Callable[[DataFrame], TrigramModel]


@dataclass(frozen=True)
class ThresholdConfig:
    """Per-language threshold settings. Thresholds come from trusted text, so junk in the corpus cannot raise them.

    Attributes:
        corpus_quantile: Fallback for a language with no trusted text, which the model has not seen. At least this
            fraction of its distinct texts is kept.
        trusted_quantile: Quantile over a language's held-out trusted documents, or over all languages if it has none.
        tolerance: Factor by which a document's perplexity may exceed the trusted quantile.
        forgiven_nats: Surprisal subtracted from each document, so one rare word cannot get a short text rejected.
        held_out_one_in: One in this many trusted texts is held out of training to measure how unseen good text scores.
    """

    corpus_quantile: float = 0.5
    trusted_quantile: float = 0.99
    tolerance: float = 2.0
    forgiven_nats: float = 15.0
    held_out_one_in: int = 10


def _language_join_key() -> Column:
    """Wrap the language in a struct to make a null-safe join key."""
    return struct("lang")


def _binned_quantile(quantile: float) -> Column:
    """Return the upper edge of the quantile's bin. Tasks count rows per bin, so none collects a whole language."""
    bin_expr = f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY ceil(ln(judged_perplexity) * {BINS_PER_NAT}))"
    return expr(f"exp({bin_expr} / {BINS_PER_NAT})")


def _compute_thresholds(
    scored: DataFrame, trusted: DataFrame, cutoffs: ThresholdConfig
) -> DataFrame:
    scored = scored.withColumn("language", _language_join_key())
    corpus = scored.filter("NOT held_out")
    held_out = scored.filter("held_out")
    trusted_threshold = _binned_quantile(cutoffs.trusted_quantile) * cutoffs.tolerance
    global_threshold = lit(held_out.agg(trusted_threshold).first()[0] or math.inf)
    known_langs = (
        trusted.filter(col("text").rlike(r"\S"))
        .select(_language_join_key().alias("language"))
        .distinct()
    )
    unknown_lang_docs = lookup_join(
        corpus, materialize(known_langs), ["language"], "anti"
    )
    deduplicated = unknown_lang_docs.select(
        "language", "content", "judged_perplexity"
    ).distinct()
    fallbacks = deduplicated.groupBy("language").agg(
        _binned_quantile(cutoffs.corpus_quantile).alias("usual")
    )
    thresholds = held_out.groupBy("language").agg(trusted_threshold.alias("own"))
    languages = (
        corpus.select("language")
        .distinct()
        .join(thresholds, "language", "left")
        .join(fallbacks, "language", "left")
    )
    return materialize(
        languages.select(
            "language",
            coalesce("own", greatest("usual", global_threshold)).alias("threshold"),
        )
    )


def _with_quality_flag(
    docs: DataFrame,
    trusted: DataFrame,
    name: Column,
    cutoffs: ThresholdConfig,
    train: Training,
) -> DataFrame:
    # Split by text hash so duplicates of a held-out document cannot leak into the training set.
    is_held_out = pmod(xxhash64("text"), lit(cutoffs.held_out_one_in)) == 0
    model = train(trusted.filter(~is_held_out))
    corpus = docs.select(
        name.alias("name"), "lang", "text", lit(False).alias("held_out")
    )
    held_out = trusted.filter(is_held_out).select(
        "lang", "text", lit(True).alias("held_out")
    )
    texts = union_all([corpus, held_out]).withColumn("content", xxhash64("text"))
    scored = compute_perplexity(model, texts, ["name", "lang", "held_out", "content"])
    discount_factor = exp(try_divide(lit(-cutoffs.forgiven_nats), "n_words"))
    scored = materialize(
        scored.withColumn("judged_perplexity", col("perplexity") * discount_factor)
    )
    scored_corpus = scored.filter("NOT held_out").withColumn(
        "language", _language_join_key()
    )
    with_threshold = lookup_join(
        scored_corpus,
        _compute_thresholds(scored, trusted, cutoffs),
        ["language"],
        "left",
    )
    return with_threshold.withColumn(
        "keep", expr("coalesce(judged_perplexity <= threshold, false)")
    )


def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    cutoffs: ThresholdConfig = ThresholdConfig(),
    train: Training = train_model,
) -> DataFrame:
    """Return the `perplexity`, language `threshold` and `keep` flag for each row of `doc_id`, `lang` and `text`.

    The threshold applies to `judged_perplexity`, which discounts `forgiven_nats` and so differs for short texts.
    Documents in the training set score lower than they would if unseen.

    `trusted` must have `lang` and `text`. Null or blank texts have no perplexity and are rejected, and long texts are
    not truncated. A null language is treated as a separate language, and null ids are preserved. Duplicate rows get the
    same result, and the threshold is inclusive. If no trusted text is held out, the threshold is infinite and every
    non-blank document is kept. Other columns are ignored. Empty input gives empty output.
    """
    classified = _with_quality_flag(
        docs, trusted, col("doc_id"), cutoffs, train
    ).withColumnRenamed("name", "doc_id")
    return classified.select(
        "doc_id",
        "lang",
        "n_words",
        "perplexity",
        "judged_perplexity",
        "threshold",
        "keep",
    )


def drop_low_quality(
    docs: DataFrame,
    trusted: DataFrame,
    cutoffs: ThresholdConfig = ThresholdConfig(),
    train: Training = train_model,
) -> DataFrame:
    """Return the rows that `classify_quality` keeps, with all their columns. Ids are unused and need not be unique."""
    classified = _with_quality_flag(docs, trusted, text_key("text"), cutoffs, train)
    rejected = materialize(
        classified.filter("NOT keep").select("name", "language").distinct()
    )
    keyed_docs = pack_row(docs, name=text_key("text"), language=_language_join_key())
    return unpack_row(
        lookup_join(
            keyed_docs, rejected, ["name", "language"], "anti", sampled=classified
        )
    )


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents whose labels are all good quality and non-toxic."""
    doc_labels = labels.groupBy("doc_id").agg(
        expr("every(quality = 1 AND NOT toxic <=> 1) AS good")
    )
    trusted_ids = materialize(doc_labels.filter("good").select("doc_id"))
    docs = docs.select("doc_id", "lang", "text")
    if fits_broadcast(trusted_ids):
        return broadcast_join(docs, trusted_ids, ["doc_id"], "semi")
    # Materialize because the result is read several times, and each read would reshuffle all documents.
    return materialize(salted_join(docs, trusted_ids, ["doc_id"], "semi"))
