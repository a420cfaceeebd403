"""Tests that URL classification is exact despite Bloom filter false positives. All URLs are synthetic test data."""

import re

import pytest

from playmart.llm.bloom import BlockedBloomFilter
from playmart.llm.url_filter import Rule, classify_urls, parse_urls
from playmart.operators.frames import create_small_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support import NO_BROADCASTS, assert_same_rows, physical_plan, settings


def make_pages(spark, urls):
    return create_small_dataframe(spark, enumerate(urls), "page_id bigint, url string")


def numbered_pages(df, url_expr="concat('https://example.org/', id)"):
    return df.selectExpr("id AS page_id", f"{url_expr} AS url")


def test_parses_host_path_and_canonical_url(spark):
    long_path = "/a" * 100_000
    expected = [
        *((url, "", "", None) for url in (None, "", "example.org/a", "://")),
        ("file:///etc", "", "/etc", None),
        ("HTTP://WWW.ÉXAMPLE.Org", "www.Éxample.org", "", "Éxample.org"),
        (
            "https://me@example.org.:443//A//b/#c?d",
            "me@example.org.:443",
            "//A//b/",
            "example.org/A/b",
        ),
        (
            "a://b:8080/index.html?z=1&utm_source=f&&a=2",
            "b:8080",
            "/index.html",
            "b:8080?a=2&z=1",
        ),
        ("a://b?next=http://c/d", "b", "", "b?next=http://c/d"),
        ("a://b/c\nd/\n", "b", "/c\nd/\n", "b/c\nd/\n"),
        ("a://b" + long_path, "b", long_path, "b" + long_path),
    ]
    assert_same_rows(
        parse_urls(make_pages(spark, [row[0] for row in expected]), "url"), expected
    )


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    rules = [Rule("allow", "org"), Rule("block", "example.org", "/es/")]
    rules += [Rule("allow", "a.net"), Rule("block", "net", "/xy")]
    blocklist_df = make_pages(
        spark,
        [
            "http://example.com/bad",
            "http://example.com/bad",
            "http://example.org/bad",
            None,
            "",
        ],
    )
    expected = {
        "http://example.org/bad": ("org/", "allow", True),
        "http://m.EXAMPLE.org/es/1": ("example.org/es/", "block", False),
        "http://anexample.org/es/1": ("org/", "allow", False),
        "http://example.org/ES/": ("org/", "allow", False),
        "http://example.org": (None, "allow", False),
        "http://a.net/xyz": ("net/xy", "block", False),
        "https://www.example.com/bad/?utm_medium=x#top": (None, "block", True),
        "http://example.com/bad?page=2": (None, "allow", False),
        "": (None, "allow", False),
        None: (None, "allow", False),
    }
    pages_df = create_small_dataframe(
        spark, [(None, url) for url in expected] * 2, "page_id bigint, url string"
    )
    classified_df = classify_urls(
        with_conflicting_columns(pages_df),
        with_conflicting_columns(blocklist_df),
        rules,
    )
    assert_same_rows(
        classified_df.select("rule", "verdict", "listed"), list(expected.values()) * 2
    )


@pytest.mark.parametrize("joins", [{}, NO_BROADCASTS], ids=["broadcast", "shuffle"])
def test_hash_join_removes_false_positives_from_saturated_bloom_filter(spark, joins):
    pages_df = numbered_pages(
        spark.range(9_000), "concat('https://example.org/', if(id < 3000, 0, id))"
    )
    with settings(spark, joins):
        classified_df = classify_urls(
            pages_df, numbered_pages(spark.range(0, 9_000, 3)), bits_per_key=1
        )
        blocked_df = classified_df.filter("verdict = 'block'").select("page_id")
        assert_same_rows(
            blocked_df, [(n,) for n in range(9_000) if n < 3_000 or n % 3 == 0]
        )
        assert classified_df.count() == 9_000
        assert "HashJoin" in physical_plan(classified_df) and not re.search(
            "SortMerge|Python|Arrow", physical_plan(classified_df)
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hits_df = (
        BlockedBloomFilter.of(spark.range(20_000), "id")
        .probe(spark.range(220_000), "id", "hit")
        .filter("hit")
    )
    true_positives, false_positives = hits_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000 and 0 < false_positives < 400


def test_empty_blocklist_and_empty_input(spark):
    pages_df = make_pages(spark, ["http://example.org/"])
    empty_df = make_pages(spark, [])
    assert (
        classify_urls(pages_df, empty_df).first().verdict == "allow"
        and classify_urls(empty_df, pages_df).isEmpty()
    )
