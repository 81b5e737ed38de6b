"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when a count proves it holds at most this many rows.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` is small.

    The count reads at most ``max_rows + 1`` rows. A larger side is returned
    unchanged, and Spark (with adaptive execution) picks a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def nulls_as_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NULL with 0 in the named numeric columns that ``df`` has."""
    present = set(df.columns)
    replacements = {c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)).alias(c)
                    for c in columns if c in present}
    return df.select(*[replacements.get(c, F.col(c)) for c in df.columns])


# A key is hot when it holds at least this share of a side's rows (and at least HOT_MIN_ROWS rows), so
# at most HOT_SHARE_DIVISOR keys can be hot and their lookup rows always fit a broadcast.
HOT_SHARE_DIVISOR = 1000
HOT_MIN_ROWS = 100_000


def hot_keys(df: DataFrame, key: str, min_hot_rows: int = HOT_MIN_ROWS) -> DataFrame | None:
    """``(_hot_key)``: keys holding at least 1/1000 of the rows (and ``min_hot_rows``), or None without any.

    They are found with a map-side-combined count. A table that is joined again and again needs this once.
    """
    threshold = max(min_hot_rows, df.count() // HOT_SHARE_DIVISOR, 1)
    hot = (df.groupBy(F.col(key).alias("_hot_key")).count().where(F.col("count") >= threshold)
           .select("_hot_key").checkpoint())
    return None if hot.isEmpty() else hot


def lookup_join(
    big: DataFrame, big_key: str, lookup: DataFrame, lookup_key: str, hot: DataFrame | None, how: str = "inner",
) -> DataFrame:
    """Join ``big`` to ``lookup`` (at most one row per key) without a hot task.

    ``hot`` holds the keys that :func:`hot_keys` finds in ``big``. Their rows stay where they are
    and meet the matching lookup rows, at most 1000, through a broadcast; all
    other keys take an ordinary shuffle join. ``how`` is ``inner`` or ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if hot is None:
        return big.join(lookup, big[big_key] == lookup[lookup_key], how)
    hot_b = F.broadcast(hot)
    big_hot = big.join(hot_b, big[big_key] == hot_b["_hot_key"], "left_semi")
    big_cold = big.join(hot_b, big[big_key] == hot_b["_hot_key"], "left_anti")
    lookup_hot = F.broadcast(lookup.join(hot_b, lookup[lookup_key] == hot_b["_hot_key"], "left_semi"))
    cold = big_cold.join(lookup, big_cold[big_key] == lookup[lookup_key], how)
    warm = big_hot.join(lookup_hot, big_hot[big_key] == lookup_hot[lookup_key], how)
    return cold.unionByName(warm)
