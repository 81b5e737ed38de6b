"""Remove boilerplate: lines that many different sites carry.

A HyperLogLog sketch of the sites is kept for each line's hash; sketches merge in the
aggregation, so a line on a third of all pages costs each task one sketch.
Lines whose estimate lies near the threshold get an exact count of distinct sites.

A page that was copied to many sites spreads its own lines too. Copies are recognised by their text, and a
copied page loses only lines that spread without its copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stablelens.llm.components import contracted
from stablelens.llm.near_copies import SIMILARITY, WORDS_PER_RUN
from stablelens.llm.storage import saved

SKETCH_BITS = 10
# Three standard errors of a sketch with 2**10 registers.
SKETCH_ERROR = 0.1
# Texts meet if they agree in all smallest hashes of a band; at the threshold, 1 pair in 20,000 agrees in no band.
BANDS, HASHES_PER_BAND = 14, 3


def _site(source: str) -> Column:
    """A name that is never empty, since sketches skip empty text."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("-"))


def _name() -> Column:
    """``doc_id``, or -1 for rows without one, which joins would miss."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("doc_id")


def line_hashes(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, site, line, at)``: a hash of each line that isn't blank, and its place from 0."""
    bare = lambda x: F.btrim(x, F.lit(" \t\r"))
    hashes = F.transform(F.split("text", "\n"), lambda x: F.when(bare(x) != "", F.xxhash64(bare(x))))
    return (docs.select(_name(), F.xxhash64("text").alias("text_hash"), _site("source").alias("site"), F.posexplode(hashes).alias("at", "line")).where("line is not null"))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``(line, sites)`` for every line that at least ``min_sites`` distinct sites carry.

    The exact count holds for lines near the threshold; beyond that, the estimate.
    """
    sketched = saved(
        lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - SKETCH_ERROR)))
    near = F.col("sites") <= min_sites * (1 + SKETCH_ERROR)
    exact = (lines.join(sketched.where(near).select("line"), "line").select("line", "site").distinct()
             .groupBy("line").agg(F.count("*").alias("sites")).where(F.col("sites") >= min_sites))
    return sketched.where(~near).union(exact)


def copied_pages(texts: DataFrame) -> DataFrame:
    """``(text_hash, page)`` for every text near-equal to another one; ``page`` is the same for all copies of a page.

    ``texts`` needs ``text_hash`` and ``text``. Texts are near-equal if they share at least ``SIMILARITY`` of their distinct runs
    of words. Each text is compared with two others of every band it shares, and copies of copies are one page. The smallest
    ``text_hash`` of a page, which names it, has no row.
    """
    first = F.sequence(F.lit(0), F.greatest(F.size("words") - WORDS_PER_RUN, F.lit(0)))
    runs = F.array_distinct(F.transform(first, lambda i: F.hash(*[F.get("words", i + k) for k in range(WORDS_PER_RUN)])))
    texts = saved(texts.select("text_hash", F.split(F.btrim("text", F.lit(" \t\r\n")), r"\s+").alias("words")).select("text_hash", runs.alias("runs")))

    lowest = texts.select("text_hash", F.explode("runs").alias("run")).groupBy("text_hash").agg(
        *[F.min(F.xxhash64("run", F.lit(i))).alias(f"h{i}") for i in range(BANDS * HASHES_PER_BAND)])
    bands = [F.xxhash64(F.lit(b), *[f"h{b * HASHES_PER_BAND + i}" for i in range(HASHES_PER_BAND)]) for b in range(BANDS)]
    members = saved(lowest.select("text_hash", F.explode(F.array(*bands)).alias("band")))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(members.join(shared, "band"))
    # The text that agrees most with others is often the one that they were copied from; another one is drawn for each band.
    central = members.groupBy("text_hash").agg((-F.sum("n")).alias("rank"))
    drawn = F.xxhash64("text_hash", "band")
    pivots = members.join(central, "text_hash").groupBy("band").agg(
        F.min_by("text_hash", F.struct("rank", "text_hash")).alias("central"), F.min_by("text_hash", drawn).alias("drawn"))
    met = saved(members.select("text_hash", "band").join(pivots, "band").drop("band").distinct())

    def alike(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts.toDF("u", "a"), "u").join(texts.toDF("v", "b"), "v")
        common = F.size(F.array_intersect("a", "b"))
        return saved(both.where(common >= (F.size("a") + F.size("b") - common) * SIMILARITY).select("u", "v"))

    def pairs(pivot: str) -> DataFrame:
        return met.where(F.col("text_hash") != F.col(pivot)).select(F.least("text_hash", pivot).alias("u"), F.greatest("text_hash", pivot).alias("v")).distinct()

    links = alike(pairs("central"))
    # Two texts that these links already make one page needn't be compared again.
    known = contracted(links)
    page = lambda node: known.select(F.col("u").alias(node), F.col("v").alias(f"{node}_page"))
    open_pairs = pairs("drawn").join(page("u"), "u", "left").join(page("v"), "v", "left").where(
        F.coalesce("u_page", "u") != F.coalesce("v_page", "v")).select("u", "v")
    return contracted(saved(links.union(alike(open_pairs)))).toDF("text_hash", "page")


def boilerplate(docs: DataFrame, min_sites: int) -> DataFrame:
    """``(doc_id, text_hash, at)``: the places of all lines to remove."""
    lines = line_hashes(docs)
    spread = saved(lines.join(widespread_lines(lines, min_sites).select("line"), "line"))
    # One document for each text; a text's copies may be many.
    firsts = spread.groupBy("text_hash").agg(F.min("doc_id").alias("doc_id"))
    keys = ["doc_id", "text_hash"]
    # Repeated rows are dropped by the join's own keys, so that texts are shuffled once.
    texts = docs.select(_name(), "text", F.xxhash64("text").alias("text_hash")).join(firsts, keys).dropDuplicates(keys)
    pages = spread.select("text_hash", "site").distinct().join(copied_pages(texts), "text_hash", "left").withColumn("page", F.coalesce("page", "text_hash"))
    sites = pages.groupBy("page").agg(F.min("site").alias("site"), F.max("site").alias("last"))
    pages = saved(pages.select("text_hash", "page").distinct().join(sites, "page").select("text_hash", "site", (F.col("site") < F.col("last")).alias("copied")))
    spread = spread.drop("site").join(pages, "text_hash")
    # With all copies of a page counted as one site's.
    apart = widespread_lines(spread, min_sites).select("line", F.lit(True).alias("apart"))
    return spread.join(apart, "line", "left").where("apart or not copied").select("doc_id", "text_hash", "at")


def drop_boilerplate(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """One row for each input row: ``doc`` (its row), ``text`` (what is left), ``n_lines`` and ``n_removed``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``, which names the site; NULL is a site of its own.
    A line is removed where at least ``min_sites`` sites carry it, white space around it aside, however much of the document such
    lines make up. A page with equal or near-equal copies on other sites keeps the lines that reach ``min_sites`` only through
    copies of a page; finding copies is another operator's task. Blank lines stay. A NULL text stays NULL, with no
    lines. Repeated rows and rows without a ``doc_id`` are treated like all others. Other columns, whatever their names, stay inside ``doc``.
    """
    found = boilerplate(docs, min_sites).groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("_found"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), _name(), F.xxhash64("text").alias("text_hash"))
    # Texts are split after the join, which would carry them twice.
    rows = rows.join(found, ["doc_id", "text_hash"], "left").select("doc", "_found", F.split("doc.text", "\n").alias("_lines"))
    kept = F.filter("_lines", lambda x, i: ~F.array_contains("_found", i))
    whole = F.col("_found").isNull()
    return (rows.select(
        "doc", F.when(whole, F.col("doc.text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size("_lines"), F.lit(0)).alias("n_lines"),
        F.when(whole, 0).otherwise(F.size("_found")).alias("n_removed")))
