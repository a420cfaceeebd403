"""Convert web pages to WARC records, deduplicating payloads shared by several pages."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    format_string,
    lit,
    map_from_arrays,
    octet_length,
    regexp_extract,
    sha1,
    when,
    xxhash64,
)

from playmart.llm.rows import text_key, text_or_empty
from playmart.llm.warc import CHUNK_BYTES
from playmart.operators.joins import lookup_join
from playmart.storage.scratch import materialize

# Below this payload size, the extra headers of a revisit record cancel out the savings.
MIN_REVISIT_BYTES = 1000

# The profile that the WARC standard defines for a revisit with an unchanged payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _page_id(record_id: Column | str) -> Column:
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def page_records(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a chunk table from `page_id`, `url` and `html`, with one record per page and UTF-8 HTML as the payload.

    Among pages sharing a payload of at least `min_revisit_bytes`, the one with the largest id becomes the response
    record and the others become revisit records that refer to it. Only digests are grouped to find duplicates. Null ids
    sort first, and ties are broken by URL hash. Null HTML is treated as empty and a null URL as `about:blank`.
    Duplicate rows produce duplicate records, and long HTML is split into multiple chunks. Other columns are ignored.
    Empty input gives empty output.
    """
    payloads = pages.select(
        "page_id",
        coalesce("url", lit("about:blank")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
        octet_length(text_or_empty("html")).cast("long").alias("size"),
        text_key("html").alias("content"),
    ).withColumn(
        "record_id",
        format_string("<urn:page:%s:%016x>", "page_id", xxhash64("url", "content")),
    )
    large_payloads = payloads.filter(col("size") >= min_revisit_bytes).groupBy(
        "content"
    )
    counts = large_payloads.agg(
        count("*").alias("pages"),
        expr("max(struct(page_id, record_id)).record_id AS response"),
    )
    with_response = lookup_join(
        payloads,
        materialize(counts.filter("pages > 1").drop("pages")),
        ["content"],
        "left",
    )

    is_revisit = expr("nvl(response != record_id, false)")
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("response")),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    records = with_response.select(
        "record_id",
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        format_string(_HTTP_HEAD, "size").cast("binary").alias("http_head"),
        when(is_revisit, 0).otherwise(col("size")).alias("payload_bytes"),
        "payload",
    )
    offsets_expr = f"sequence(0, greatest(payload_bytes - 1, 0), {chunk_bytes})"
    chunks_expr = f"transform({offsets_expr}, at -> substring(payload, int(at) + 1, int(least({chunk_bytes}, payload_bytes))))"
    return records.selectExpr(
        "* EXCEPT (payload)", f"posexplode({chunks_expr}) AS (chunk_no, data)"
    )


def archived_pages(chunks: DataFrame) -> DataFrame:
    """Summarize chunks read from an archive as one row per page, with the size and SHA-1 of its full payload.

    For response records, both are computed from the stored bytes and `intact` says whether the digest matches the
    declared one. Revisit records report the declared values, with the referenced page's id in `refers_to`.
    """
    is_revisit = col("record_type") == "revisit"
    declared_bytes = regexp_extract(
        col("http_head").cast("string"), r"(?i)\ncontent-length: *(\d+)", 1
    )
    return chunks.filter("is_last").select(
        _page_id("record_id").alias("page_id"),
        when(is_revisit, declared_bytes.try_cast("long"))
        .otherwise(col("payload_bytes"))
        .alias("payload_bytes"),
        when(is_revisit, col("declared_sha1"))
        .otherwise(col("sha1_so_far"))
        .alias("payload_digest"),
        "record_type",
        _page_id(col("headers")["WARC-Refers-To"]).alias("refers_to"),
        (is_revisit | (col("sha1_so_far") == col("declared_sha1"))).alias("intact"),
    )
