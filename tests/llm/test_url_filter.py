"""Tests for URL rules, canonical and redirect links, and block propagation across aliases. All pages are synthetic."""

import random
import re

from pyspark.sql import functions as F

from tapstar.llm import queries, urls
from tapstar.llm.components import connected_components
from tapstar.llm.url_filter import RULE_SCHEMA, classify_urls
from tests.llm.corpora import (
    PYTHON_PLAN_NODE_PATTERN,
    reference_connected_components,
    given,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan, table


def run_url_filter(spark, pages, rules=queries.URL_RULES, redirects=None):
    pages_df = with_conflicting_columns(
        table(spark, "page_id long, url string, html string", pages)
    )
    redirects_df = redirects and table(spark, "url string, location string", redirects)
    return classify_urls(pages_df, table(spark, RULE_SCHEMA, rules), redirects_df)


def make_canonical_html(target_url):
    return f'<html><head><link href="{target_url}" rel="canonical"></head></html>'


def test_applies_longest_matching_rule_and_allows_edge_case_rows(spark):
    expected = {
        "https://WWW.Example.ORG/es/x?a=1": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=/es/": ("example.org", "", None, "allow"),
        "http://É.com/de/?u=http://org/": ("É.com", "/de/", "com/de/", "block"),
        "http://tie.net/a": ("tie.net", "/a", "tie.net", "allow"),
        "file:///de/": ("", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    edge_case_rules = [
        ("TIE.net", None, "block"),
        ("tie.net", "", "allow"),
        (None, "/", "block"),
        ("", "", "block"),
    ]
    pages = [(page_id, url, None) for page_id, url in enumerate(expected)] + [
        (None, None, "<p>" * 500_000)
    ] * 2
    verdicts_df = run_url_filter(
        spark, pages, [*queries.URL_RULES, *edge_case_rules, ("net", "/", None)]
    )
    expected_rows = [
        (page_id, *row) for page_id, row in enumerate(expected.values())
    ] + [(None, *expected[None])] * 2
    assert_same_rows(verdicts_df.drop("alias_group", "inherited_rule"), expected_rows)
    assert not re.search(PYTHON_PLAN_NODE_PATTERN, physical_plan(verdicts_df))


def test_block_propagates_to_aliases_but_stops_at_allow_rule(spark):
    pages = [
        (1, "http://a.com/de/spam", make_canonical_html("https://home.org/")),
        (
            2,
            "https://mirror.net/copy#top",
            make_canonical_html("https://A.com/de/spam"),
        ),
        (3, "http://short.net/0", None),
        (4, "http://www.mirror.net/copy/?utm_source=feed", ""),
        (5, "https://home.org/", ""),
        (6, "http://innocent.net/", make_canonical_html("https://home.org/")),
        (
            7,
            "http://quoted.net/",
            f"<!-- {make_canonical_html('http://a.com/de/spam')} -->",
        ),
        (
            8,
            "http://gate.net/",
            '<META HTTP-EQUIV="Refresh" CONTENT="0; URL=http://never.fetched.com/de/">',
        ),
    ]
    redirect_chain = [
        (f"http://short.net/{hop}", f"http://short.net/{hop + 1}") for hop in range(12)
    ]
    redirects = [
        *redirect_chain,
        ("http://short.net/12", "http://mirror.net/copy"),
        (None, "http://a.com/de/spam"),
    ]
    verdicts_df = run_url_filter(spark, pages, redirects=redirects).select(
        "page_id", "rule", "verdict", "inherited_rule"
    )
    assert_same_rows(
        verdicts_df,
        [
            (1, "com/de/", "block", None),
            *((page_id, None, "block", "com/de/") for page_id in (2, 3, 4, 8)),
            (5, "org/", "allow", None),
            *((page_id, None, "allow", None) for page_id in (6, 7)),
        ],
    )


def test_resolves_relative_links_against_page_url(spark):
    expected = {
        "/top": "://site.net/top",
        "//other.net/x": "://other.net/x",
        "next?a=1&amp;b=2": "://site.net/dir/sub/next?a=1&b=2",
        "./../up/": "://site.net/dir/up/",
        "?page=1": "://site.net/dir/sub/page?page=1",
        "#part": "://site.net/dir/sub/page?old",
        "mailto:nobody": None,
    }
    pages_df = table(
        spark,
        "link string, html string",
        [(link, make_canonical_html(link)) for link in expected],
    )
    target_urls = urls.extract_target_urls(
        F.lit("https://site.net/dir/sub/page?old"), F.col("html")
    )
    assert_same_rows(
        pages_df.select("link", urls.address(target_urls[0])), expected.items()
    )


def test_empty_input(spark):
    assert run_url_filter(spark, []).collect() == []


def test_connected_components_match_union_find(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)]
    edges += [(1000, leaf) for leaf in range(1001, 1400)] + [
        (node, node + 1) for node in range(2000, 2060)
    ]
    groups = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        table(spark, "a long, b long", [*edges, *edges[:5], (5000, 5000), (5001, None)])
    ).rows
    component_members = (
        components_df.groupBy("component").agg(F.collect_list("node")).collect()
    )
    expected = {tuple(sorted(group)) for group in groups.values() if len(group) > 1}
    assert {tuple(sorted(nodes)) for _, nodes in component_members} == expected
    assert all(component_id in nodes for component_id, nodes in component_members)


def test_url_verdicts_query_matches_reference(spark, given_tables):
    def reference_verdict(page_id, url):
        host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
        host_rules = [
            rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule[0]}")
        ]
        matching_rules = [rule for rule in host_rules if path.startswith(rule[1])]
        domain, prefix, verdict = max(
            matching_rules,
            key=lambda rule: len(rule[0] + rule[1]),
            default=("", "", "allow"),
        )
        return page_id, host, path, domain + prefix or None, verdict

    expected = [
        reference_verdict(*page)
        for page in given(given_tables, "pages", "page_id", "url")
    ]
    assert_same_rows(
        queries.url_verdicts(spark, given_tables).drop("alias_group", "inherited_rule"),
        expected,
    )
