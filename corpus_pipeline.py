"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes the output of the previous stage and reads any other inputs from the same directory of Parquet
tables. All stages except the last preserve their input columns, regardless of name. Texts are never truncated, ids
may be null or duplicated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from playmart import build_session
from playmart.llm import credentials, decontamination, packing, quality, simhash
from playmart.llm.queries import document_pieces, read_table, trusted_text
from playmart.storage.scratch import IterationCheckpointer, scratch_scope


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars`, if present, after the text has been modified."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, blank or score poorly against the documents labelled as good.

    Documents with a null language use a separate threshold. Duplicate rows are all kept or all dropped.
    """
    return quality.drop_low_quality(docs, trusted_text(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id from each group of exact and near duplicates.

    Null ids sort last, identical rows are reduced to one, and null and empty texts count as duplicates of each other.
    """
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents that consist mostly of such passages.

    Null and empty texts are unchanged. Duplicate rows are treated identically.
    """
    return _recompute_n_chars(
        decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and their associated parts. No rows are dropped, and null and empty texts are unchanged."""
    return _recompute_n_chars(credentials.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token `ids`, `sequence_id` and `offset` of each document chunk.

    A null or empty text yields one chunk containing only the end token. Duplicate rows are packed separately.
    """
    return packing.pack_pieces(document_pieces(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result to Parquet and then releasing earlier intermediates."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        with scratch_scope():
            docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write it as training sequences."
    )
    parser.add_argument(
        "tables",
        help="folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    packing.build_training_sequences(run(build_session(), args.tables)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
