"""Tests for URL filtering. All URLs and credentials are synthetic."""

from __future__ import annotations

import pytest

from barwatch import settings
from barwatch.llm.queries import SITE_RULES
from barwatch.llm.url_filter import MAX_BLOCKS, Rule, UrlBlocklist, classify_urls
from tests.llm.corpus import assert_clashing_columns_preserved, with_clashing_columns
from tests.support import make_df, physical_plan, values


def pages(spark, urls):
    rows = [{"page_id": page_id, "url": url} for page_id, url in enumerate(urls)]
    return make_df(spark, rows, "page_id bigint, url string")


def make_urls_df(spark, count: int):
    return spark.range(count).selectExpr("id", "concat('http://a.example/', id) AS url")


def test_longest_matching_rule_overrides_blocklist(spark):
    expected = {
        "https://A.Example.ORG/es/x?q#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.com?u=http://x/de/": ("example.com", "", None, "allow"),
        "x://É.com/de/\n#": ("É.com", "/de/\n", "com/de/", "block"),
        "http://example.com/DE/": ("example.com", "/DE/", None, "block"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist_df = pages(
        spark, ["http://notexample.org/es/", "http://example.com/DE", "", None]
    )
    classified_df = classify_urls(
        pages(spark, expected), UrlBlocklist.of(blocklist_df), SITE_RULES
    )
    assert values(classified_df, "host", "path", "rule", "verdict", by="page_id") == [
        *expected.values()
    ]


def test_blocklist_matches_on_canonical_url(spark):
    long_url = "http://a.example/" + "x/" * 200_000
    matching_urls = [
        "HTTPS://me:pw@WWW.A.example.:443//p/?b=2&utm_source=x&a=1#top",
        *[long_url] * 2,
    ]
    other_urls = [
        "http://a.example/P?a=1&b=2",
        "http://a.example:81/p?a=1&b=2",
        "http://a.example/p",
    ]
    blocklist = UrlBlocklist.of(
        pages(spark, ["http://a.example/p?a=1&b=2", long_url] * 2)
    )
    classified_df = classify_urls(
        with_clashing_columns(pages(spark, matching_urls + other_urls)), blocklist
    )
    assert_clashing_columns_preserved(classified_df, "listed")
    assert (
        values(classified_df, "verdict", by="page_id") == ["block"] * 3 + ["allow"] * 3
    )


@pytest.mark.parametrize("max_blocks", [MAX_BLOCKS, 1], ids=["sized", "saturated"])
def test_exact_join_removes_bloom_filter_false_positives(spark, max_blocks):
    blocklist = UrlBlocklist.of(make_urls_df(spark, 2000), max_blocks=max_blocks)
    classified_df = classify_urls(make_urls_df(spark, 22_000), blocklist)
    assert values(classified_df.where("verdict = 'block'"), "id", by="id") == [
        *range(2000)
    ]
    assert classified_df.count() == 22_000 and "Python" not in physical_plan(
        classified_df
    )
    n_candidates = (
        blocklist.probe(classified_df.select("canonical_url"))
        .where("possible_hit")
        .count()
    )
    assert n_candidates == 22_000 if max_blocks == 1 else 2000 <= n_candidates < 2100


def test_skewed_blocklisted_url_is_spread_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(settings.SLICE_ROWS, 30)
    crawl_df = make_urls_df(spark, 900).selectExpr(
        "id", "IF(id % 3 = 0, 'http://a.example/0', url) url"
    )
    classified_df = classify_urls(crawl_df, UrlBlocklist.of(make_urls_df(spark, 100)))
    rows = classified_df.selectExpr(
        "id", "listed", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, n < 100 or n % 3 == 0) for n in range(900)
    ]
    assert len({row.task for row in rows if row.id % 3 == 0}) == 4


def test_handles_tied_rules_and_empty_tables(spark):
    empty_blocklist = UrlBlocklist.of(pages(spark, []))
    tied_rules = [Rule("allow", "example"), Rule("block", "example")]
    assert (
        classify_urls(pages(spark, ["http://a.example/"]), empty_blocklist, tied_rules)
        .first()
        .verdict
        == "block"
    )
    assert classify_urls(pages(spark, []), empty_blocklist).collect() == []
