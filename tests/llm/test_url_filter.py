"""Tests for URL rules and their propagation to aliases. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from millrace.llm.queries import url_verdicts
from millrace.llm.url_filter import (
    extract_declared_aliases,
    apply_url_rules,
    create_rules_table,
)
from millrace.llm.web import resolve_url
from tests.support import get_physical_plan, collect_sorted_rows


def make_pages_df(spark, html_by_url: dict[str | None, str | None]):
    rows = [
        (page_id, url, html) for page_id, (url, html) in enumerate(html_by_url.items())
    ]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.COM/en/x?y=/z#w": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=ftp://a.net/es/": ("example.com", "", None, "allow"),
        "://net/fr/\n": ("net", "/fr/\n", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        "a.net/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = url_verdicts(make_pages_df(spark, dict.fromkeys(cases)))
    assert [row[1:5] for row in collect_sorted_rows(verdicts_df)] == list(
        cases.values()
    )
    assert not any(
        operator in get_physical_plan(verdicts_df)
        for operator in ("Python", "Arrow", "Pandas", "NestedLoop")
    )


def test_resolves_links_against_base_url(spark):
    cases = {
        "https://b.org/x": "https://b.org/x",
        "//b.org/x": "http://b.org/x",
        "/top?a=../b": "http://a.org/top?a=../b",
        "next": "http://a.org/one/two/next",
        "./../up/": "http://a.org/one/up/",
        "../../../..": "http://a.org/",
        "?page=2": "http://a.org/one/two/three?page=2",
        "#part": None,
        "mailto:nobody@a.org": None,
    }
    links_df = spark.createDataFrame([(link,) for link in cases], "link string")
    resolved_df = links_df.withColumn(
        "url", resolve_url(F.col("link"), F.lit("http://a.org/one/two/three?q"))
    )
    assert dict(collect_sorted_rows(resolved_df)) == cases


def test_alias_extraction_ignores_comments_and_scripts(spark):
    html_by_url = {
        "http://a.org/1": "<LINK href='/home?a=1&amp;b=2' REL=canonical><link rel=icon href=/icon>",
        "http://a.org/2": '<meta content="0; URL=http://b.org/" http-equiv="Refresh">',
        "http://a.org/3": '<!-- <link rel="canonical" href="/old"> --><script>"<link rel=canonical href=/x>"',
        "http://a.org/4": None,
    }
    assert collect_sorted_rows(
        extract_declared_aliases(make_pages_df(spark, html_by_url))
    ) == [
        ("http://a.org/1", "http://a.org/home?a=1&b=2"),
        ("http://a.org/2", "http://b.org/"),
    ]


@pytest.mark.parametrize("allow_covers_aliases", [False, True])
def test_blocks_propagate_to_aliases_except_allowlisted_urls(
    spark, allow_covers_aliases
):
    rules = [
        ("block", "Bad.org", None),
        ("block", "good.org", "/"),
        ("allow", "good.org", "/"),
        ("deny", "org", "/"),
    ]
    chain = [
        (f"http://hop.org/{step}", f"https://HOP.org/{step + 1}#top")
        for step in range(12)
    ]
    links = [
        *chain,
        ("http://hop.org/12", "http://never.crawled.bad.org"),
        ("http://bad.org/2", "http://good.org/"),
        ("http://mixed.org/", "http://good.org/"),
        ("http://loop.org/a", "http://loop.org/b"),
        ("http://loop.org/b", "http://loop.org/a"),
        (None, "http://bad.org/3"),
    ]
    expected = {
        "http://hop.org/0": ("block", "never.crawled.bad.org/"),
        "http://hop.org/0?other": ("allow", None),
        "http://bad.org/2": ("block", None),
        "http://good.org/": ("allow", None),
        "http://mixed.org": (
            ("allow", None) if allow_covers_aliases else ("block", "bad.org/2")
        ),
        "http://loop.org/a": ("allow", None),
        None: ("allow", None),
    }
    pages_df = make_pages_df(spark, dict.fromkeys(expected))
    aliases_df = spark.createDataFrame(links, "source string, target string")
    verdicts_df = apply_url_rules(
        pages_df,
        create_rules_table(spark, rules),
        aliases_df,
        allow_covers_aliases=allow_covers_aliases,
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            verdicts_df, "page_id", "verdict", "blocked_through"
        )
    ] == list(expected.values())


def test_skewed_canonical_target_without_broadcast_joins(spark, no_broadcasts):
    link = '<link rel="canonical" href="http://spam.net/es/">'
    pages_df = make_pages_df(
        spark,
        {f"http://site.org/{page_id}": link * (page_id % 2) for page_id in range(600)},
    )
    assert collect_sorted_rows(url_verdicts(pages_df), "page_id", "verdict") == [
        (n, ("allow", "block")[n % 2]) for n in range(600)
    ]
