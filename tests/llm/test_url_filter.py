"""Tests for URL filtering. All URLs and pages in this file are synthetic."""

import re

from pyspark.sql import functions as F

from fondsmith.llm.queries import URL_RULES, url_verdicts
from fondsmith.llm.url_filter import evaluate_url_rules
from fondsmith.llm.urls import resolve_url
from tests.llm.support import (
    get_query_plan,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows

PAGES_SCHEMA = "page_id long, url string, html string"
RULES_SCHEMA = "verdict string, host string, path string"
BLOCKED_URL = "https://example.org/es/x"


def expected_verdict(url: str | None) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "") or ("", "", "")
    host = parts[1].encode().lower().decode()
    path = parts[2]
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
        None,
    )


def canonical_link(target: str) -> str:
    return f'<link href="{target}" rel="canonical">'


def test_sample_pages_use_longest_matching_rule(spark, corpus, capsys):
    result = url_verdicts(spark, corpus)
    assert_rows(
        result,
        [
            (p["page_id"], *expected_verdict(p["url"]))
            for p in read_sample_rows(corpus, "pages")
        ],
    )
    assert "Python" not in get_query_plan(result, capsys)


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    pages = [
        (1, "http://a.example.net/1", " " * 3_000_000 + canonical_link(BLOCKED_URL)),
        (
            2,
            "http://a.example.net/x/2",
            "<META HTTP-EQUIV=Refresh CONTENT=\"0; URL='../1/'\">",
        ),
        (3, "https://www.a.example.net/x/2?utm_source=feed#top", None),
        (4, "http://b.example.net/hop/40", ""),
        (5, "http://c.example.org/kept", canonical_link(BLOCKED_URL)),
        (
            6,
            "http://d.example.net/",
            f"<!-- {canonical_link(BLOCKED_URL)} --><script>{canonical_link(BLOCKED_URL)}",
        ),
        (
            7,
            "http://a.example.net/1?page=2",
            f'<link rel="stylesheet" href="{BLOCKED_URL}">',
        ),
        (8, "http://tie.example.net/", None),
        (9, None, canonical_link(BLOCKED_URL)),
    ]
    redirects = [(f"http://b.example.net/hop/{n}", str(n + 1)) for n in range(40)]
    redirects += [
        ("http://a.example.net/1", "//b.example.net/hop/0"),
        (None, BLOCKED_URL),
        (BLOCKED_URL, None),
    ]
    rules = [
        *URL_RULES,
        ("block", "tie.example.net", None),
        ("allow", "TIE.example.net", ""),
    ]
    rules += [("block", None, "/"), (None, "net", "/")]
    result = evaluate_url_rules(
        table(spark, pages, PAGES_SCHEMA),
        table(spark, rules, RULES_SCHEMA),
        table(spark, redirects, "url string, target string"),
    )
    assert_rows(
        result.select("page_id", "verdict", "blocked_alias"),
        [
            (n, "block", BLOCKED_URL) if n < 5 else (n, "allow", None)
            for n in range(1, 10)
        ],
    )


def test_edge_case_rows(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "x://ORG",
        "x://É.Example.ORG/en/19?a#b",
        "x://.org/",
    ]
    urls += [
        "x://notexample.org/es/",
        "x://a.com:8080/de/",
        "x://a.com/DE/",
        "?u=x://a.com/de/\n",
    ]
    urls += ["x://" + "a." * 100_000 + "com/de/", BLOCKED_URL, BLOCKED_URL]
    pages_df = with_conflicting_columns(
        table(spark, [(None, url, None) for url in urls], PAGES_SCHEMA)
    )
    result = evaluate_url_rules(pages_df, table(spark, URL_RULES * 2, RULES_SCHEMA))
    assert_rows(result, [(None, *expected_verdict(url)) for url in urls])


def test_resolves_relative_urls_against_page_url(spark):
    cases = {
        "c": "/a/c",
        "../../c?q=1": "/c?q=1",
        "./": "/a/",
        "?z": "/a/b?z",
        "#f": "/a/b?y",
    }
    references_df = table(spark, zip(cases), "reference string")
    resolved_df = references_df.select(
        resolve_url(F.col("reference"), F.lit("http://example.net/a/b?y"))
    )
    assert [row[0] for row in resolved_df.collect()] == [
        f"http://example.net{p}" for p in cases.values()
    ]


def test_empty_tables(spark):
    assert (
        evaluate_url_rules(
            table(spark, [], PAGES_SCHEMA), table(spark, [], RULES_SCHEMA)
        ).collect()
        == []
    )
