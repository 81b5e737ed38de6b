"""Url verdicts: hand-worked rules and aliases."""

from __future__ import annotations

from stablelens.llm.components import connected_components
from stablelens.llm.urls import judge_urls

RULES = [("net", "/", "block"), ("good.net", "/en/", "allow"), ("com", "/de/x", "block")]


def judged(spark, pages, links=None):
    df = spark.createDataFrame([(i, u, h, "extra") for i, (u, h) in enumerate(pages)], "page_id bigint, url string, html string, verdict string")
    links = None if links is None else spark.createDataFrame(links, "url string, target string")
    return {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(df, RULES, links).collect()}


def test_rules(spark):
    found = judged(spark, [
        ("http://A.Net/x?q#f", ""), ("https://www.GOOD.net/en/1", None), ("https://good.net/EN/1", ""), ("https://notgood.net", ""),
        ("http://b.com/de/xyz", ""), ("http://b.com/de/", ""), (None, None), ("no scheme/net/", ""), ("", ""), ("x://É.net/a://b/", ""), ("http://net/#x", "")])
    assert found == {
        0: ("a.net", "/x", "net/", "block"), 1: ("www.good.net", "/en/1", "good.net/en/", "allow"), 2: ("good.net", "/EN/1", "net/", "block"),
        3: ("notgood.net", "", None, "allow"), 4: ("b.com", "/de/xyz", "com/de/x", "block"), 5: ("b.com", "/de/", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("É.net", "/a://b/", "net/", "block"),
        10: ("net", "/", "net/", "block")}


def test_aliases_share_a_block_and_allow_comes_first(spark):
    canonical = '<html><LINK href="http://bad.net/1" rel="canonical"></html>'
    found = judged(spark, [
        ("http://alias.org/1#top", canonical), ("https://far.org/2", ""), ("http://other.org/", ""),
        ("http://mixed.org/a", '<meta http-equiv="refresh" content="0; url=http://bad.net/9">'), ("http://good.net/en/", "")],
        [("http://far.org/2", "http://alias.org/1"), ("http://mixed.org/a", "https://good.net/en/")])
    assert [found[i][3] for i in range(5)] == ["block", "block", "allow", "allow", "allow"]


def test_empty_pages(spark):
    assert judged(spark, [("http://a.net/", "")][:0]) == {}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 400)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "u bigint, v bigint")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, *range(200, 400)]}
