"""Running totals within groups of any size.

A window sorts each group in one task, which fails for an exchange wallet with a tenth of all transfers. Here all rows are
first parted into ranges of group and order. A running total is taken inside each range, and what the group's earlier ranges add
up to is put before it. Only groups that go on from an earlier range need that, at most one for each range, so these totals
are few enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Total:
    """How a total runs: over rows, over a whole range given its order, and joined with the earlier ranges' total."""

    over_rows: Callable[[Column], Column]
    of_range: Callable[[Column, Column], Column]
    joined: Callable[[Column, Column], Column]


SUM = Total(F.sum, lambda c, _: F.sum(c), lambda before, here: F.when(before.isNull(), here).otherwise(before + here))
LEAST = Total(F.min, lambda c, _: F.min(c), F.least)
# The last value that isn't NULL.
LAST = Total(lambda c: F.last(c, ignorenulls=True), lambda c, order: F.max_by(c, F.when(c.isNotNull(), order)),
             lambda before, here: F.coalesce(here, before))


def in_ranges(df: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df``, checkpointed, parted into ranges of ``group`` and ``order`` that ``_range`` numbers in ascending order."""
    return df.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()).checkpoint()


def running(ranged: DataFrame, group: Sequence[str], order: Sequence[str], totals: dict[str, tuple[Total, Column]]) -> DataFrame:
    """Add to the rows of :func:`in_ranges` each total of a column over the group's rows up to and including the own one.

    NULL is a group like any other. ``order`` must tell the rows of a group apart.
    """
    inside = Window.partitionBy(*group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    place = F.struct(*order)
    by_range = ranged.groupBy(*group, "_range").agg(*[kind.of_range(c, place).alias(name) for name, (kind, c) in totals.items()])
    before = by_range.select(
        *[F.col(c).alias(f"_{c}") for c in (*group, "_range")], F.count("*").over(earlier).alias("_n"),
        *[kind.over_rows(F.col(name)).over(earlier).cast(by_range.schema[name].dataType).alias(f"_{name}") for name, (kind, _) in totals.items()],
    ).where("_n > 0")
    here = ranged.select("*", *[kind.over_rows(c).over(inside).cast(by_range.schema[name].dataType).alias(name) for name, (kind, c) in totals.items()])
    same = F.lit(True)
    for c in (*group, "_range"):
        same = same & here[c].eqNullSafe(before[f"_{c}"])
    return here.join(F.broadcast(before), same, "left").select(
        *ranged.columns, *[kind.joined(F.col(f"_{name}"), F.col(name)).alias(name) for name, (kind, _) in totals.items()])
