"""Tests for URL rules, canonicalisation and the Bloom filter. All URLs and blocklists are synthetic."""

import pytest
from pyspark.sql import functions as F

from pitchside.llm.bloom import BlockedBloomFilter
from pitchside.llm.urls import UrlRule, canonical_url, drop_blocked, classify_urls
from tests.llm.corpus import to_sorted_tuples, table, add_conflicting_columns

pytestmark = pytest.mark.side_by_side

_RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("allow", "example.org", "/es/ok"),
    UrlRule("allow", "tie.net"),
    UrlRule("block", "tie.net"),
]


def _make_pages(spark, urls):
    return table(spark, list(enumerate(urls)), "page_id bigint, url string")


def test_applies_longest_matching_rule_with_blocklist_fallback(spark):
    cases = {
        "https://A.Example.ORG/es/1?x=/es/ok": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/es/okay#top": (
            "example.org",
            "/es/okay",
            "example.org/es/ok",
            "allow",
        ),
        "http://example.org/ES/1": ("example.org", "/ES/1", "org/", "allow"),
        "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/", "allow"),
        "http://example.org:80/es/1": ("example.org:80", "/es/1", None, "allow"),
        "http://listed.org/": ("listed.org", "/", "org/", "allow"),
        "http://listed.org?": ("listed.org", "", None, "block"),
        "http://tie.net#/x": ("tie.net", "", "tie.net", "block"),
        "x://É.net/a\nb://example.org/es/": (
            "É.net",
            "/a\nb://example.org/es/",
            None,
            "allow",
        ),
        "example.org/es/1": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        _make_pages(spark, cases),
        _make_pages(spark, ["https://www.listed.org", None, "", "://"]),
        _RULES,
    )
    assert {
        row[0]: row[1:]
        for row in classified_df.select(
            "row.url", "host", "path", "rule", "verdict"
        ).collect()
    } == cases


def test_equivalent_urls_share_canonical_form(spark):
    cases = {
        " HTTPS://user:pw@WWW.Example.com.:443/a/B/?utm_source=x&b=2&a=1&ref=y#top": "example.com/a/B?a=1&b=2",
        "http://example.com/a/B?a=1&&b=2": "example.com/a/B?a=1&b=2",
        "http://example.com:8080/?reference=1": "example.com:8080?reference=1",
        "http://wwwexample.com//": "wwwexample.com",
        "file:///etc": None,
    }
    assert (
        dict(
            _make_pages(spark, cases)
            .select("url", canonical_url(F.col("url")))
            .collect()
        )
        == cases
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(spark.range(20_000), "id")
    assert bloom.misses(spark.range(20_000)).isEmpty()
    non_members_df = spark.range(20_000, 220_000)
    false_positives = bloom.possible_hits(non_members_df).count()
    assert (
        0 < false_positives < 400
        and bloom.misses(non_members_df).count() == 200_000 - false_positives
    )


def test_exact_join_removes_false_positives(strained_spark):
    urls = [f"http://example.net/{i}" for i in range(2000)]
    pages_df = _make_pages(strained_spark, urls + [urls[0]] * 500 + [urls[1]] * 500)
    classified_df = classify_urls(
        pages_df, _make_pages(strained_spark, urls[::2] * 2), bits_per_key=2
    )
    assert (
        "ShuffledHashJoin"
        in classified_df._jdf.queryExecution().executedPlan().toString()
    )
    rows = classified_df.collect()
    blocklist = set(urls[::2])
    assert sorted(row.row.page_id for row in rows) == list(range(3000))
    assert all((row.verdict == "block") == (row.row.url in blocklist) for row in rows)
    assert {(row.possible_hit, row.is_listed) for row in rows} == {
        (True, True),
        (True, False),
        (False, False),
    }


def test_drop_blocked_handles_edge_cases_and_preserves_columns(spark):
    long_url = "http://example.net/" + "a" * 200_000
    allowed_rows = [(1, None), (1, None), (None, long_url + "b")]
    blocked_rows = [(None, long_url), (2, long_url), (2, long_url)]
    pages_df = add_conflicting_columns(
        table(spark, allowed_rows + blocked_rows, "page_id bigint, url string")
    )
    actual_df = drop_blocked(
        pages_df, add_conflicting_columns(_make_pages(spark, [long_url])), _RULES
    )
    assert (
        actual_df.dtypes,
        to_sorted_tuples(row[:2] for row in actual_df.collect()),
    ) == (pages_df.dtypes, to_sorted_tuples(allowed_rows))


def test_empty_input_or_blocklist(spark):
    pages_df = _make_pages(spark, ["http://example.net/"])
    empty_df = _make_pages(spark, [])
    assert drop_blocked(empty_df, pages_df).collect() == []
    assert drop_blocked(pages_df, empty_df).collect() == pages_df.collect()
