"""Tests that WARC archives round-trip losslessly in chunks. The corrupt archives are synthetic test data."""

import base64
import gzip
import hashlib
import re
import tracemalloc
from datetime import datetime, timezone

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from playmart.llm import queries, warc
from playmart.llm.page_archive import archived_pages, page_records
from playmart.operators.frames import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    with_conflicting_columns,
)
from tests.support import NO_BROADCASTS, assert_same_rows, data_dir, settings

SCHEMA = "page_id bigint, url string, html string"


def sha1(content):
    return hashlib.sha1(content).hexdigest()


def record(block, *headers):
    return b"\r\n".join(
        [
            b"WARC/1.0",
            *headers,
            b"content-length: %d" % len(block),
            b"",
            block,
            b"",
            b"",
        ]
    )


@pytest.mark.parametrize("joins", [{}, NO_BROADCASTS], ids=["broadcast", "shuffle"])
def test_edge_case_pages_and_duplicate_payloads_round_trip(spark, tmp_path, joins):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40_000
    responses = [
        *enumerate(EDGE_CASE_TEXTS, 20),
        (9, large_html),
        (9, large_html),
        (4, small_html),
        (5, small_html),
        (None, warc_like_html),
    ]
    revisits = [(-3, large_html), (8, large_html), (8, large_html), (None, large_html)]
    pages = [
        (page_id, "a\r\n\r\nb" if page_id else None, html)
        for page_id, html in responses + revisits
    ]
    output_dir = str(tmp_path / "a b%20")
    with settings(spark, joins):
        warc.write_archives(
            page_records(
                with_conflicting_columns(create_small_dataframe(spark, pages, SCHEMA)),
                chunk_bytes=333,
            ),
            output_dir,
            1,
        )

    expected = [
        (
            page_id,
            len((html or "").encode()),
            sha1((html or "").encode()),
            record_type,
            refers_to,
            True,
        )
        for rows, record_type, refers_to in [
            (responses, "response", None),
            (revisits, "revisit", 9),
        ]
        for page_id, html in rows
    ]
    chunks_df = warc.read_chunks(spark, output_dir)
    assert_same_rows(archived_pages(chunks_df), expected)
    assert chunks_df.agg(F.sum(length("data"))).first()[0] == sum(
        row[1] for row in expected[: len(responses)]
    )
    assert warc.list_archives(spark, output_dir).count() == len(pages)


def test_written_record_follows_warc_format(spark, tmp_path):
    pages_df = create_small_dataframe(
        spark, [(1, "http://example.org/", "<p>")], SCHEMA
    )
    warc.write_archives(
        page_records(pages_df, datetime(2025, 3, 1, tzinfo=timezone.utc)), str(tmp_path)
    )
    (archive,) = tmp_path.glob("*.warc.gz")
    header, block = gzip.decompress(archive.read_bytes()).split(b"\r\n\r\n", 1)
    assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert b"\r\nWARC-Date: 2025-03-01T00:00:00Z\r\n" in header
    assert re.fullmatch(rb"(?s)HTTP/1.1 200 OK\r\n.*\r\n\r\n<p>\r\n\r\n", block)
    assert header.endswith(b"\r\nContent-Length: %d" % (len(block) - 4))


def test_third_party_archives_are_read_in_chunks_and_round_trip(spark, tmp_path):
    payload = bytes(range(256)) * 4
    digest = b"WARC-Payload-Digest: sha1:" + base64.b32encode(
        hashlib.sha1(payload).digest()
    )
    content = record(
        payload,
        b"warc-type: resource",
        digest,
        b"Note: folded\r\n  line",
        b"Note: again",
    ) + record(b"")
    (tmp_path / "in/deep").mkdir(parents=True)
    (tmp_path / "in/plain.warc").write_bytes(content)
    (tmp_path / "in/deep/packed.warc.gz").write_bytes(gzip.compress(content))

    chunks_df = warc.read_chunks(spark, str(tmp_path / "in"), chunk_bytes=512)
    expected = [
        (0, False, sha1(payload[:512]), payload[:512]),
        (1, True, sha1(payload), payload[512:]),
    ]
    columns = ["chunk_no", "is_last", "sha1_so_far", "data"]
    assert_same_rows(
        chunks_df.select(*columns), [*expected, (0, True, sha1(b""), b"")] * 2
    )
    resource_chunk = chunks_df.filter("record_type = 'resource'").first()
    assert (resource_chunk.declared_sha1, resource_chunk.headers["Note"]) == (
        sha1(payload),
        "folded line, again",
    )

    warc.write_archives(
        warc.regroup_chunks(chunks_df.repartition(5, "chunk_no")), str(tmp_path / "out")
    )
    assert_same_rows(
        warc.read_chunks(spark, str(tmp_path / "out"), 512).select(*columns),
        chunks_df.select(*columns),
    )


def test_streams_large_record_with_bounded_memory(tmp_path):
    archive = tmp_path / "huge.warc.gz"
    archive.write_bytes(gzip.compress(record(bytes(100 * 2**20)), 1))
    tracemalloc.start()
    try:
        assert (
            sum(len(chunk["data"]) for chunk in warc.stream_archive(archive.as_uri()))
            == 100 * 2**20
        )
        assert tracemalloc.get_traced_memory()[1] < 8 * warc.CHUNK_BYTES
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    "damage, message",
    [
        (record(b"0123456789")[:-9], "cut off"),
        (b"<html>", "version"),
        (b"WARC/1.1\r\n\r\n", "length"),
    ],
)
def test_error_identifies_corrupt_record(tmp_path, damage, message):
    (tmp_path / "broken.warc").write_bytes(record(b"fine") + damage)
    with pytest.raises(OSError, match=f"Record 1 of .*broken.warc.*{message}"):
        list(warc.stream_archive((tmp_path / "broken.warc").as_uri()))


def test_missing_chunk_fails_write_without_committing_output(spark, tmp_path):
    chunks_df = page_records(
        create_small_dataframe(spark, [(1, None, "abcdef")], SCHEMA), chunk_bytes=2
    ).filter("chunk_no != 1")
    with pytest.raises(PySparkException, match="Chunk 1 of record"):
        warc.write_archives(chunks_df, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="never finished"):
        warc.read_chunks(spark, str(tmp_path))


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    # Simulate a failure partway through the first task attempt.
    def fail_once(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 15 and TaskContext.get().attemptNumber() == 0:
                raise OSError("The executor was lost.")
            yield batch

    pages_df = spark.range(200, numPartitions=1).selectExpr(
        "id AS page_id", "'u' AS url", "hex(id) AS html"
    )
    chunks_df = page_records(pages_df)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        warc.write_archives(
            chunks_df.mapInArrow(fail_once, chunks_df.schema), str(tmp_path)
        )
    assert_same_rows(
        archived_pages(warc.read_chunks(spark, str(tmp_path))).select("page_id"),
        spark.range(200),
    )


def test_empty_input(spark, tmp_path):
    warc.write_archives(
        page_records(create_small_dataframe(spark, [], SCHEMA)), str(tmp_path)
    )
    assert archived_pages(warc.read_chunks(spark, str(tmp_path))).isEmpty()


def test_archived_pages_query_matches_sql(spark):
    assert_query_matches_sql(
        spark, queries.archived_pages, data_dir("sf0.01"), ["pages"]
    )
