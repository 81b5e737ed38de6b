"""Mix sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies: the source's
target over its size. Within a source, documents are ordered by size, expected
copies are summed from the first to each document, one random offset is added,
and a document is emitted once for each whole number that its stretch crosses.
Ordering by size makes the words taken follow the target closely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stablelens.llm.ranks import with_rank

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """``(source_key, source_size, target)`` from rows of ``(source_key, source, size)``.

    Sources take ``weights`` in turn, by code point, NULL last. Together they
    share ``share`` times all words by weight; none gets over ``max_copies``
    times its own words, and what it can't use goes to the others by weight.
    The table has one row for each source.
    """
    named = Window.orderBy(F.col("source").isNull(), "source")
    tight = Window.orderBy("_ratio", "_place")
    before = tight.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("_place") - 1) % len(weights) + 1).cast("int"))
    return (
        sizes.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
        .withColumn("_place", F.row_number().over(named))
        .withColumn("_weight", weight)
        .withColumn("_most", F.col("source_size") * F.lit(float(max_copies)))
        .withColumn("_ratio", F.col("_most") / F.col("_weight"))
        # The level at which this source and all with a larger ratio would share what the others leave.
        .withColumn("_level",
                    (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_most").over(before), F.lit(0.0)))
                    / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))))
        .withColumn("_level", F.max(F.when(F.col("_ratio") > F.col("_level"), F.col("_level"))).over(everything))
        .select("source_key", "source_size",
                F.coalesce(F.least("_most", F.col("_level") * F.col("_weight")), F.col("_most")).alias("target"))
    )


def mix_sources(docs: DataFrame, size: Column | None = None, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                max_copies: int = 2, seed: int = 0) -> DataFrame:
    """One row for each input row: ``doc`` (the whole row), ``size``, ``source_size``, ``target`` and ``copies``.

    ``docs`` needs ``doc_id`` and ``source``, and ``text`` unless ``size`` gives
    each document's words. Equal input gives equal output, whatever its
    partitions. Documents without words may be taken too; they add none. NULL is a source of its
    own. An empty table gives an empty table. Other columns, whatever their names, stay inside ``doc``.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col("doc_id").alias("_id"), "source",
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source_key"),
        (word_count("text") if size is None else size).cast("bigint").alias("size"),
    )
    targets = source_targets(rows.select("source_key", "source", "size"), weights, share, max_copies)
    smaller = Window.partitionBy("source_key").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    classes = rows.groupBy("source_key", "size").agg(F.count("*").alias("_n")).select(
        "source_key", "size", F.coalesce(F.sum("_n").over(smaller), F.lit(0)).alias("_smaller"))
    ranked = with_rank(rows, ["source_key", "size"], ["_id"], "_rank", blocks=64)
    at = F.col("_smaller") + F.col("_rank")
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # A multiple of 1/1024 is exact in a double, so whole expected copies are met exactly.
    offset = (F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(1024)) + 0.5) / 1024
    return (
        ranked.join(classes, ["source_key", "size"]).join(F.broadcast(targets), "source_key")
        .select("doc", "size", "source_size", "target",
                (F.floor((at + 1) * each + offset) - F.floor(at * each + offset)).alias("copies"))
    )


def mixed_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document's row as many times as it has copies."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
