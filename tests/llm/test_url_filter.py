"""Tests for URL rule matching and propagation to aliases. All hosts and pages are synthetic."""

import random

from tests.llm.corpus import PAGE_SCHEMA, table, collect_sorted_tuples
from tickwatch.llm.queries import URL_RULES
from tickwatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULE_SCHEMA,
    extract_aliases,
    classify_urls,
)

RULES = [(BLOCK, "bad.invalid", "/"), (ALLOW, "good.invalid", "/")]


def run_url_filter(spark, pages, rules=RULES, redirects=()):
    redirects_df = spark.createDataFrame(redirects, "url string, target string")
    return classify_urls(
        table(spark, PAGE_SCHEMA, pages),
        spark.createDataFrame(rules, RULE_SCHEMA),
        redirects_df,
    )


def make_canonical_html(target):
    return f'<html><head><link rel="canonical" href="{target}"></head>'


def test_longest_matching_rule_takes_precedence(spark):
    expected_by_url = {
        "https://A.Example.COM/en/1?x=/y#z": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "http://example.com/en": ("example.com", "/en", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "http://example.com?/en/": ("example.com", "", None, ALLOW),
        "ftp://net/fr/\n://x": ("net", "/fr/\n://x", "net/fr/", BLOCK),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, ALLOW),
        "http://"
        + "a." * 50_000
        + "net/es/": ("a." * 50_000 + "net", "/es/", "net/es/", BLOCK),
        "example.net/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = [
        (page_id, url, None) for url in expected_by_url for page_id in (1, 1, None)
    ]
    result_df = run_url_filter(spark, pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        (page_id, *expected_by_url[url]) for page_id, url, _ in pages
    )


def test_allow_wins_ties_and_invalid_rules_are_ignored(spark):
    rules = [
        (BLOCK, "a.invalid", "/"),
        (ALLOW, "A.invalid", "/"),
        (BLOCK, "b.invalid", None),
    ] * 2
    rules += [(BLOCK, None, "/"), (None, "c.invalid", "/"), ("mute", "c.invalid", "/")]
    pages = [
        (1, "http://a.invalid/", ""),
        (2, "http://b.invalid", ""),
        (3, "http://c.invalid/", ""),
    ]
    result_df = run_url_filter(spark, pages, rules).select("page_id", "verdict")
    assert collect_sorted_tuples(result_df) == [(1, ALLOW), (2, BLOCK), (3, ALLOW)]
    assert (
        collect_sorted_tuples(run_url_filter(spark, pages, []).select("verdict"))
        == [(ALLOW,)] * 3
    )


def test_extracts_aliases_from_canonical_links_and_meta_refresh(spark):
    target_by_html = {
        "<LINK href='../x?a=1&amp;b=2' REL='Canonical'>": "http://a.invalid/x?a=1&b=2",
        "<meta http-equiv=Refresh content=\"0; URL='//b.invalid/'\">": "http://b.invalid/",
        "<p>text</p>" * 300_000
        + make_canonical_html("late"): "http://a.invalid/d/late",
        '<meta http-equiv="refresh" content="30">': None,
        f"<!-- {make_canonical_html('/hidden')} --><script>'{make_canonical_html('/quoted')}'</script>": None,
        '<link rel="stylesheet" href="canonical.css"><link rel=canonical href>': None,
        make_canonical_html("http://[broken"): None,
    }
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [(1, "http://a.invalid/d/e", html) for html in target_by_html],
    )
    assert collect_sorted_tuples(
        extract_aliases(pages_df).select("target")
    ) == collect_sorted_tuples((t,) for t in target_by_html.values() if t)


def test_block_propagates_to_aliases_unless_one_is_explicitly_allowed(spark):
    pages = [
        (1, "http://mirror.invalid/a", make_canonical_html("https://short.invalid/1")),
        (2, "https://MIRROR.invalid:443/a?utm_source=x#top", None),
        (3, "http://mirror.invalid/a?page=2", None),
        (4, "http://good.invalid/b", make_canonical_html("http://bad.invalid/b")),
        (5, "http://bad.invalid/b", None),
        (6, "http://mirror.invalid/b", make_canonical_html("http://bad.invalid/b")),
        (7, None, make_canonical_html("http://bad.invalid/a")),
    ]
    redirects = [
        ("http://short.invalid/1", "http://bad.invalid/a"),
        (None, None),
        ("x", "y"),
    ]
    result_df = run_url_filter(spark, pages, redirects=redirects).select(
        "page_id", "verdict", "alias_url"
    )
    assert collect_sorted_tuples(result_df) == [
        (1, BLOCK, "http://bad.invalid/a"),
        (2, BLOCK, "http://bad.invalid/a"),
        (3, ALLOW, None),
        (4, ALLOW, None),
        (5, BLOCK, None),
        (6, ALLOW, "http://good.invalid/b"),
        (7, ALLOW, None),
    ]


def test_verdicts_on_random_graph_match_reference_implementation(spark):
    rng = random.Random(0)
    hosts = rng.choices(["bad", "good", "other"], [8, 2, 90], k=600)
    urls = [f"http://{host}.invalid/{i}" for i, host in enumerate(hosts)]
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(200)]
    edges += [
        (i, hosts.index("bad", 400)) for i in range(400, 600) if hosts[i] != "good"
    ]
    components = {i: {i} for i in range(600)}
    for src, dst in edges:
        components.update(
            dict.fromkeys(merged := components[src] | components[dst], merged)
        )

    def get_expected_verdict(i):
        relevant_hosts = (
            {hosts[i]} if hosts[i] != "other" else {hosts[j] for j in components[i]}
        )
        return (
            BLOCK if "bad" in relevant_hosts and "good" not in relevant_hosts else ALLOW
        )

    pages = [(i, url, "") for i, url in enumerate(urls)]
    result_df = run_url_filter(
        spark, pages, redirects=[(urls[src], urls[dst]) for src, dst in edges]
    )
    assert collect_sorted_tuples(
        result_df.select("page_id", "verdict")
    ) == collect_sorted_tuples((i, get_expected_verdict(i)) for i in range(600))
