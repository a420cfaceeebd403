"""Detect and remove benchmark contamination in training documents.

Each worker builds a suffix automaton of the normalised items and streams its documents' words through it, so the corpus
is read once without a shuffle. A benchmark too large for one automaton is partitioned, and each text is routed only to
the partitions it shares a word n-gram with, so the number of corpus scans does not grow with the partition count.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from playmart.llm.rows import ROW, pack_row, sanitize_utf8, unpack_row, text_key
from playmart.llm.shared_windows import find_candidate_parts
from playmart.llm.suffix_automaton import SuffixAutomaton
from playmart.llm.tasks import WorkerCache, block_slices, prepare_executors
from playmart.operators.frames import shuffle_partitions
from playmart.operators.joins import lookup_join
from playmart.storage.scratch import materialize

# Maximum bytes of item text per automaton. The automaton uses about 120 times that much memory.
PART_BYTES = 4 * 2**20
# Text scanned per task, as an approximate multiple of the partition size. Larger volumes are split by salting.
TEXT_PER_PART = 8
# Replaces a removed passage. It counts as a word, so the words on either side cannot form a new match.
GAP_MARKER = " … "

# A word is a run of ASCII letters, digits and any non-ASCII characters. Only A-Z are lowercased.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_EVIDENCE = {
    "longest_match": pa.int64(),
    "items": pa.list_(pa.string()),
    "word_spans": _SPANS,
}
_HITS_SCHEMA = pa.schema({"content": pa.binary(), **_EVIDENCE})
_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        **_EVIDENCE,
        "spans": _SPANS,
        "clean_text": pa.string(),
    }
)


@dataclass(frozen=True)
class MatchThresholds:
    """A passage is contaminated if it matches `words` consecutive words of an item, or `item_coverage` of its words."""

    words: int = 10
    item_coverage: float = 1.0

    def window(self, item_word_count: int) -> int:
        return max(1, min(self.words, math.ceil(self.item_coverage * item_word_count)))


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _build_automaton(
    items: Iterable[tuple[str | None, bytes]], limits: MatchThresholds
) -> SuffixAutomaton:
    return SuffixAutomaton(
        [(item_id, _words(text)) for item_id, text in items], limits.window
    )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _scan_text(
    automaton: SuffixAutomaton, utf8: bytes, prior_evidence: dict | None
) -> dict:
    words = _words(utf8)
    prior_evidence = prior_evidence or {
        "longest_match": 0,
        "items": [],
        "word_spans": [],
    }
    matches = list(automaton.matches(words))
    windows = [(match.end - match.size, match.end) for match in matches]
    word_spans = _merge_spans(
        windows
        + [(span["start"], span["end"]) for span in prior_evidence["word_spans"]]
    )
    # Matches of the same window share one potentially long item list, so deduplicate by identity to read each once.
    item_lists = {id(match.items): match.items for match in matches}
    result = {
        "n_words": len(words),
        "n_hit": sum(end - start for start, end in word_spans),
        "longest_match": max(
            [prior_evidence["longest_match"], *(match.longest for match in matches)]
        ),
        "items": sorted(
            set(prior_evidence["items"]).union(*item_lists.values()) - {None}
        ),
        "word_spans": word_spans,
        "spans": [],
    }
    if word_spans:
        text = utf8.decode()
        word_offsets = [word.span() for word in _WORD.finditer(text)]
        result["spans"] = [
            (word_offsets[start][0], word_offsets[end - 1][1])
            for start, end in word_spans
        ]
        bounds = [
            0,
            *(offset for span in result["spans"] for offset in span),
            len(text),
        ]
        result["clean_text"] = GAP_MARKER.join(
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )
    return result


def _match_items(
    items: DataFrame, limits: MatchThresholds, text: Column, prior_evidence: Column
) -> Column:
    """Match `text` against `items` that fit in one automaton, merging in `prior_evidence` from other items."""
    prepare_executors(items.sparkSession)
    automaton = WorkerCache(
        _build_automaton,
        [(item_id, bytes(utf8)) for item_id, utf8 in items.collect()],
        limits,
    )

    def scan_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, evidence in batches:
            for block in block_slices(texts):
                pairs = zip(
                    texts[block].cast(pa.binary()).to_pylist(),
                    evidence[block].to_pylist(),
                    strict=True,
                )
                yield pa.array(
                    [_scan_text(automaton.get(), *pair) for pair in pairs], _RESULT_TYPE
                )

    return arrow_udf(scan_batches, from_arrow_type(_RESULT_TYPE)).asNondeterministic()(
        sanitize_utf8(text), prior_evidence
    )


def _match_partitioned_items(
    docs: DataFrame, items: DataFrame, limits: MatchThresholds, bytes_per_task: int
) -> DataFrame:
    """Return matches across all `items` partitions for each distinct contaminated text, without collecting items."""
    texts = docs.select(
        text_key("text").alias("content"),
        sanitize_utf8("text").cast("binary").alias("text"),
    )
    candidate_parts = find_candidate_parts(texts, items, _words, limits.window).groupBy(
        "content"
    )
    candidate_parts = materialize(
        candidate_parts.agg(collect_list("part").alias("part"))
    )
    candidate_texts = lookup_join(
        texts, candidate_parts.select("content"), ["content"], "semi"
    ).distinct()
    routed = materialize(candidate_texts.join(candidate_parts, "content")).withColumn(
        "part", explode("part")
    )
    salt_counts = materialize(
        routed.groupBy("part").agg(
            ceil(F.sum(length("text")) / bytes_per_task).alias("lanes")
        )
    )

    def group_with_salt(df: DataFrame, id_col: str, salt_expr: str) -> GroupedData:
        salted = lookup_join(df, salt_counts, ["part"]).selectExpr(
            "part", f"{salt_expr} AS lane", id_col, "text"
        )
        # This stage is CPU-heavy for its input size, so set the partition count explicitly rather than by data size.
        return salted.repartition(
            shuffle_partitions(docs.sparkSession), "part", "lane"
        ).groupBy("part", "lane")

    def scan_group(item_table: pa.Table, text_table: pa.Table) -> pa.Table:
        automaton = _build_automaton(
            zip(
                item_table["name"].to_pylist(),
                item_table["text"].to_pylist(),
                strict=True,
            ),
            limits,
        )
        results = (
            _scan_text(automaton, text.as_py(), None) | {"content": content_key.as_py()}
            for content_key, text in zip(
                text_table["content"], text_table["text"], strict=True
            )
        )
        return pa.Table.from_pylist(
            [result for result in results if result["n_hit"]], _HITS_SCHEMA
        )

    item_groups = group_with_salt(items, "name", "explode(sequence(0L, lanes - 1))")
    cogrouped = item_groups.cogroup(
        group_with_salt(routed, "content", "pmod(xxhash64(content), lanes)")
    )
    evidence = struct(
        F.max("longest_match").alias("longest_match"),
        *(flatten(collect_list(name)).alias(name) for name in ("items", "word_spans")),
    )
    return (
        cogrouped.applyInArrow(scan_group, from_arrow_schema(_HITS_SCHEMA))
        .groupBy("content")
        .agg(evidence.alias("earlier"))
    )


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, limits: MatchThresholds, part_bytes: int
) -> DataFrame:
    items = (
        benchmark.where("text IS NOT NULL")
        .selectExpr("string(item_id) AS name", "binary(text) AS text")
        .distinct()
    )
    total_bytes = (
        items.selectExpr("sum(length(text) + nvl(length(name), 0) + 1)").first()[0] or 0
    )
    packed = pack_row(docs, content=text_key("text"))
    prior_evidence = lit(None).cast(from_arrow_type(pa.struct(_EVIDENCE)))
    if total_bytes > part_bytes:
        part_id = pmod(
            xxhash64("name", "text"), lit(math.ceil(total_bytes / part_bytes))
        )
        evidence = _match_partitioned_items(
            docs,
            materialize(items.withColumn("part", part_id)),
            limits,
            TEXT_PER_PART * part_bytes,
        )
        packed = lookup_join(packed, materialize(evidence), ["content"], "left")
        prior_evidence = col("earlier")
        items = items.limit(0)
    return packed.select(
        ROW,
        _match_items(items, limits, col(ROW)["text"], prior_evidence).alias("found"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: MatchThresholds = MatchThresholds(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Report the overlap of each document (`doc_id`, `text`) with the benchmark items (`item_id`, `text`).

    Null texts have no words, long texts are scanned in full, and items without words match nothing. Items with a null
    id count towards matches but are not listed, and duplicate ids are listed once. Duplicate documents and null
    `doc_id` values are preserved. Other columns are ignored, an empty benchmark matches nothing, and empty `docs`
    produce empty output.

    Returns:
        `doc_id`, `n_words`, `n_hit` (contaminated word count), `longest_match` (length in words of the longest match
        ending in a contaminated span), `items` (matched ids, sorted as strings) and `spans` (contaminated code point
        ranges).
    """
    scanned = _scan_documents(
        docs.select("doc_id", "text"), benchmark, limits, part_bytes
    )
    result_cols = (
        f"found.{name}"
        for name in ("n_words", "n_hit", "longest_match", "items", "spans")
    )
    return scanned.select(f"{ROW}.doc_id", *result_cols)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: MatchThresholds = MatchThresholds(),
    max_contamination_ratio: float = 0.5,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Remove the spans found by `find_contamination` from `text`, keeping all columns. Clean texts are unchanged.

    A document is dropped if more than `max_contamination_ratio` of its words are contaminated. Edge cases are handled
    as in `find_contamination`.
    """
    scanned = _scan_documents(docs, benchmark, limits, part_bytes)
    retained_docs = scanned.where(
        col("found.n_hit") <= max_contamination_ratio * col("found.n_words")
    )
    return unpack_row(
        retained_docs, text=coalesce("found.clean_text", col(ROW)["text"])
    )
