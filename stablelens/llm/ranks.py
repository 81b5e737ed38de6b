"""Row numbers within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stablelens.llm.storage import saved


def with_rank(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], name: str, blocks: int = 4096) -> DataFrame:
    """Add ``name``: each row's number within its group, from 0 without gaps.

    ``group`` columns must not be NULL. Each group is dealt into up to ``blocks``
    blocks by a hash of ``order``; rows are numbered inside their block, and
    blocks are laid end to end by their counts. A group that holds a third of
    all rows is thus sorted by many tasks. Rows equal in ``order`` are
    numbered among each other in any order.
    """
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*group, "_block").agg(F.count("*").alias("_n")).select(
        *group, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*group, "_block").orderBy(*order)
    return (dealt.join(starts, [*group, "_block"])
            .withColumn(name, F.col("_start") + F.row_number().over(inside) - 1)
            .drop("_block", "_start"))


def with_place(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], name: str) -> DataFrame:
    """Add ``name``: each row's place within its group when rows ascend by ``order``, from 0 without gaps.

    ``df`` is read twice, so it should be a saved table; ``group`` columns must not be NULL. Spark parts all rows into ranges of
    ``group`` and ``order``; rows are numbered inside their range, and a group's ranges are laid end to end by their counts.
    So many tasks sort a group that holds most rows. Rows equal in ``order`` are numbered among each other in any order.
    """
    ranges = saved(df.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(*group, "_range").agg(F.count("*").alias("_n")).select(
        *group, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*group, "_range").orderBy(*order)
    return (ranges.join(starts, [*group, "_range"])
            .withColumn(name, F.col("_start") + F.row_number().over(inside) - 1)
            .drop("_range", "_start"))
