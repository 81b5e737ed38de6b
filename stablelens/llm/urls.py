"""Judge urls by rules, and by what their aliases are judged.

Rules name a host and the start of a path. A redirect or canonical link makes two urls
names of one page, so a blocked page can't return under an alias: connected
components over these links carry a block to every member. An explicit allow comes first:
it holds for the urls that it fits, and frees the other members that no rule fits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stablelens.llm.components import connected_components
from stablelens.llm.storage import saved

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK_TAG = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_LINK_TARGET = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH_TAG = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
_REFRESH_TARGET = r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)"


def host(url: str | Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: str | Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _page(url: str | Column) -> Column:
    """One key for the spellings of a url that name one page: host, path and query, without scheme and fragment."""
    return F.xxhash64(host(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1))


def page_links(pages: DataFrame) -> DataFrame:
    """``(url, target)``: the absolute canonical link and the refresh target that a page's html states."""
    tag = lambda tag, target: F.regexp_extract(F.regexp_extract("html", tag, 0), target, 1)
    targets = F.array(tag(_LINK_TAG, _LINK_TARGET), tag(_REFRESH_TAG, _REFRESH_TARGET))
    return pages.select("url", F.explode(targets).alias("target")).where(F.col("target").contains("://") & F.col("url").contains("://"))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, rule, verdict)`` for each distinct ``(host, path)`` that a rule fits; the longest rule wins.

    A rule ``(host, path, verdict)`` fits its host and all subdomains, where the path starts with the rule's.
    Hosts meet rules by equality on the host's endings, so the rules may be many.
    """
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    tried = urls.select("host", "path").distinct().withColumn("_ending", F.explode(endings))
    named = rules.select(F.col("host").alias("_ending"), F.col("path").alias("_start"), F.concat("host", "path").alias("rule"), "verdict")
    fits = tried.join(named, "_ending").where(F.col("path").startswith(F.col("_start")))
    best = F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict"))
    return fits.groupBy("host", "path").agg(best.alias("_best")).select("host", "path", "_best.rule", "_best.verdict")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] | DataFrame, links: DataFrame | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules`` are ``(host, path, verdict)``. ``links`` holds redirects as
    ``(url, target)``; links that the pages' own html states are added. A url that a rule fits
    has that rule's verdict. Any other is allowed, unless its page is linked, directly or
    through others, to a blocked url and to no allowed one. NULL urls and those without ``://`` have an
    empty host and path, no rule and no links. Repeated rows are judged alike; other columns are ignored.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), "host string, path string, verdict string")
    links = page_links(pages) if links is None else page_links(pages).union(links.select("url", "target"))
    links = saved(links.where(_page("url") != _page("target")))
    sides = links.select(F.explode(F.array("url", "target")).alias("url")).distinct()
    members = connected_components(links.select(_page("url").alias("u"), _page("target").alias("v")))
    linked = sides.select(host("url").alias("host"), path("url").alias("path"), _page("url").alias("node"))
    known = linked.join(fitting_rules(linked, rules), ["host", "path"]).join(members, "node")
    groups = known.groupBy("component").agg(F.min("verdict").alias("spread"))  # "allow" comes before "block"
    spread = members.join(groups, "component").select(F.col("node").alias("_page"), "spread")

    judged = pages.select("page_id", host("url").alias("host"), path("url").alias("path"), _page(F.coalesce("url", F.lit(""))).alias("_page"))
    fitting = fitting_rules(judged, rules)
    return judged.join(fitting, ["host", "path"], "left").join(spread, "_page", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "spread", F.lit("allow")).alias("verdict"))
