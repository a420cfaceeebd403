"""Allow or block pages by URL, using a few site-level rules and an arbitrarily large blocklist of individual URLs.

A blocked Bloom filter built from the blocklist lets nearly all pages skip the lookup. Only possible matches go through
an exact hash join, which removes the false positives. Everything is implemented with native Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from playmart.llm.bloom import BITS_PER_KEY, BlockedBloomFilter
from playmart.llm.rows import text_or_empty
from playmart.operators.joins import lookup_join
from playmart.storage.scratch import materialize

_URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that track the traffic source and do not affect page content.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|\z)"


class Rule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, applied to all paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def _canonicalize_url(host: Column, path: Column, query: Column) -> Column:
    canonical_host = regexp_replace(
        regexp_replace(host, r"^.*@|\.?(:(80|443)?)?\z", ""), r"^www\.", ""
    )
    canonical_path = regexp_replace(
        regexp_replace(path, "/+", "/"), r"/(index\.html?)?\z", ""
    )
    params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    canonical_query = nullif(array_join(sort_array(params), "&"), lit(""))
    return when(
        host != "",
        concat_ws("?", concat(canonical_host, canonical_path), canonical_query),
    )


def parse_urls(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Parse `url` into `host` (A-Z lowercased), `path` and `canonical_url`, passing `keep_cols` through.

    The canonical form drops the scheme, user info, default port, `www.`, repeated and trailing slashes, a trailing
    index page, tracking parameters and the fragment, and sorts the remaining parameters. A URL that is null or lacks
    `://` has an empty host and path, and a null canonical form.
    """
    host, path, query = (
        regexp_extract(text_or_empty("url"), _URL_PARTS, group) for group in (1, 2, 3)
    )
    lower_host = translate(host, ascii_uppercase, ascii_lowercase)
    parts = df.select(
        *keep_cols, lower_host.alias("host"), path.alias("path"), query.alias("query")
    )
    return parts.withColumn(
        "canonical_url", _canonicalize_url(col("host"), col("path"), col("query"))
    ).drop("query")


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest rule that matches `host` and `path`. Block rules take precedence on ties."""
    cases = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    ):
        is_match = ((col("host") == host) | col("host").endswith(f".{host}")) & col(
            "path"
        ).startswith(path)
        cases.append(
            when(
                is_match,
                struct(lit(host + path).alias("name"), lit(verdict).alias("verdict")),
            )
        )
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """Classify each row of `page_id` and `url` as allowed or blocked.

    A matching rule takes precedence. Otherwise a page is blocked if and only if a `url` in `blocklist` has the same
    canonical form. URLs without a canonical form never match the blocklist, and null ids are preserved. Duplicate
    pages each produce a row, while duplicate blocklist entries have no effect. Other columns are ignored, an empty
    blocklist blocks nothing, and empty input produces empty output.

    Returns:
        `page_id`, `host`, `path`, the matching `rule`, `verdict`, `canonical_url` and `listed`.
    """
    blocked_urls = materialize(
        parse_urls(blocklist).select("canonical_url").dropna().distinct()
    )
    bloom = BlockedBloomFilter.of(blocked_urls, "canonical_url", bits_per_key)
    probed = materialize(
        bloom.probe(parse_urls(pages, "page_id"), "canonical_url", "possible")
    )
    lookup = blocked_urls.withColumn("listed", lit(True))
    verified = lookup_join(
        probed.filter("possible"),
        lookup,
        ["canonical_url"],
        "left",
        strategy="shuffle_hash",
    )
    all_pages = verified.unionByName(
        probed.filter("NOT possible"), allowMissingColumns=True
    )
    return all_pages.withColumn("fitting", _longest_matching_rule(rules)).selectExpr(
        "page_id",
        "host",
        "path",
        "fitting.name AS rule",
        "coalesce(fitting.verdict, if(listed, 'block', 'allow')) AS verdict",
        "canonical_url",
        "nvl(listed, false) AS listed",
    )
