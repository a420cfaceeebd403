"""Queries that run the operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    transform,
)

from playmart.llm import (
    credentials,
    decontamination,
    embedding_dedup,
    language_id,
    packing,
    page_archive,
    quality,
    sharding,
    simhash,
    warc,
)
from playmart.llm.rows import text_or_empty
from playmart.llm.tokenization import TokenizerFile, tokenize_documents
from playmart.storage.scratch import scratch_folder

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
HOLDOUT_MODULUS = 5
TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component of near duplicates."""
    components = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size and checksum, its shard and slot by id, and its shard after adding one more."""
    utf8 = text_or_empty("text").cast("binary")
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(utf8).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(utf8).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(metadata, "doc_id", SHARDS)
    return sharded.withColumn(
        "grown_shard", sharding.shard_of(spark, "doc_id", SHARDS + 1)
    )


def trusted_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.filter_trusted_documents(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `keep` flag, using a model trained on the documents labelled good."""
    return quality.classify_quality(
        read_table(spark, data_dir, "documents"), trusted_text(spark, data_dir)
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its component, and whether it is kept as the representative."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in a scratch directory, then read back and summarize the records."""
    archive_dir = scratch_folder(spark)
    warc.write_archives(
        page_archive.page_records(read_table(spark, data_dir, "pages")), archive_dir
    )
    return page_archive.archived_pages(
        warc.read_chunks(spark, archive_dir, with_data=False)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of standalone secrets, plus all spans including linked parts."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = (
        expr(
            f"bigint(size(filter(secrets, span -> span.kind = '{pattern.kind}'))) AS n_{pattern.kind}"
        )
        for pattern in credentials.CREDENTIAL_PATTERNS
        if not pattern.weak
    )
    digest = sha2(format_spans(F.filter("secrets", lambda span: ~span.linked)), 256)
    findings = credentials.find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    )
    return findings.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contaminated word count, with the count and digest of the benchmark items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit in a sequence, each with a checksum of its token ids.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    pieces = tokenize_documents(
        docs,
        TokenizerFile(path, END_OF_DOCUMENT, by_words=True),
        packing.SequenceCapacity().tokens,
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in 4096-token training sequences, omitting the token ids."""
    return packing.pack_pieces(
        document_pieces(read_table(spark, data_dir, "documents")).drop("ids")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text. The 20% flagged `held_out` are excluded from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    is_held_out = crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0
    predictions = language_id.identify_languages(
        docs, language_id.train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
