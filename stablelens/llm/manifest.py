"""A Merkle tree over a table's rows: one digest for a data set, and for each row a proof that it belongs to it.

Rows are leaves of a tree for each group, and the groups' roots are leaves of a last tree. Trees are built in aligned blocks of
``BLOCK`` leaves, one task's work each; the roots of a tree's blocks are the leaves of its next blocks. A block is stored in one
array in van Emde Boas order: cut at half its height, the upper half first, then each subtree below it, all stored likewise. A way
from a leaf to the root thus stays within few neighbouring stretches, whatever the size of a page or cache line.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stablelens.llm.ranks import with_place
from stablelens.llm.storage import saved

WIDTH = 8
BLOCK_HEIGHT = 4
BLOCK = WIDTH**BLOCK_HEIGHT
HEX = 64
PATH = "array<struct<before string, after string>>"


def row_digest(*values: Column) -> Column:
    """The SHA-256 of a row's values, each written as ``-`` if NULL, else as its length in bytes, ``:`` and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(path: Column, leaf: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def siblings_digest(path: Column) -> Column:
    """The SHA-256 of all digests on a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)


@lru_cache
def addresses(levels: int) -> list[np.ndarray]:
    """For a full tree of so many levels, where the nodes of each level lie, from the root down and left to right."""
    if levels == 1:
        return [np.zeros(1, dtype=np.int64)]
    top, below = addresses(levels // 2), addresses(levels - levels // 2)
    size = lambda parts: sum(map(len, parts))
    first = size(top) + np.arange(WIDTH ** len(top))[:, None] * size(below)
    return [*top, *[(first + level).ravel() for level in below]]


def height(leaves: int) -> int:
    """How many levels of digests a tree has above its leaves."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // WIDTH), levels + 1
    return levels


def _widths(leaves: int, levels: int) -> list[int]:
    """How many nodes of a block exist on each level, from the leaves up."""
    found = [leaves]
    for _ in range(levels):
        found.append(-(-found[-1] // WIDTH))
    return found


def _built(leaves: pa.Table) -> pa.Table:
    """One block of a tree as one row: its nodes in their order of storage, and the digest of its root."""
    leaves = leaves.sort_by("place")
    size = leaves["size"][0].as_py()
    levels = min(BLOCK_HEIGHT, height(size))
    *upper, lowest = addresses(levels + 1)
    nodes = np.zeros(sum(map(len, upper)) + len(lowest), dtype=f"S{HEX}")
    nodes[lowest[: len(leaves)]] = leaves["digest"].to_numpy().astype(f"S{HEX}")
    below, n = lowest, len(leaves)
    for level in reversed(upper):
        for i in range(-(-n // WIDTH)):
            run = nodes[below[i * WIDTH : min(n, (i + 1) * WIDTH)]]
            nodes[level[i]] = hashlib.sha256(run.tobytes()).hexdigest()
        below, n = level, -(-n // WIDTH)
    return pa.table({"tree": leaves["tree"][:1], "block": pa.array([leaves["place"][0].as_py() // BLOCK]), "size": pa.array([-(-size // BLOCK)]),
                     "root": pa.array([nodes[0].decode()]), "n": pa.array([len(leaves)]), "levels": pa.array([levels]), "nodes": pa.array([nodes.tobytes()])})


def _paths(leaves: pa.Table, blocks: pa.Table) -> pa.Table:
    """A block's leaves, each with its path to the root of all, and its tree's root."""
    block = blocks.to_pylist()[0]
    nodes, runs = np.frombuffer(block["nodes"], dtype=f"S{HEX}"), []
    for level, n in zip(reversed(addresses(block["levels"] + 1)), _widths(block["n"], block["levels"])[:-1], strict=False):
        runs.append([nodes[level[i : min(n, i + WIDTH)]].tobytes().decode() for i in range(0, n, WIDTH)])
    found = []
    for place in leaves["place"].to_pylist():
        at, path = place % BLOCK, []
        for level in runs:
            run, own = level[at // WIDTH], at % WIDTH * HEX
            path.append({"before": run[:own], "after": run[own + HEX :]})
            at //= WIDTH
        found.append(path + block["path"])
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return leaves.append_column("path", pa.array(found, kind)).append_column("subroot", pa.array([block["subroot"]] * len(leaves), pa.string()))


def _block(place: str = "place") -> Column:
    return F.expr(f"{place} div {BLOCK}").alias("block")


def _grown(leaves: DataFrame) -> list[DataFrame]:
    """The blocks of all trees, lowest first; those of the last table hold the trees' roots. ``leaves``: ``(tree, place, digest, size)``."""
    found = []
    while True:
        found.append(saved(leaves.groupBy("tree", _block()).applyInArrow(
            _built, "tree string, block bigint, size bigint, root string, n bigint, levels bigint, nodes binary")))
        if (found[-1].agg(F.max("size").alias("n")).first()["n"] or 1) == 1:
            return found
        leaves = found[-1].select("tree", F.col("block").alias("place"), F.col("root").alias("digest"), "size")


def _proved(leaves: DataFrame, blocks: list[DataFrame], above: DataFrame) -> DataFrame:
    """``leaves`` with ``path`` and ``subroot``. ``above`` holds each tree's: ``(tree, path, subroot)``."""
    above = above.withColumn("place", F.lit(0).cast("bigint"))
    for level in range(len(blocks) - 1, -1, -1):
        rows = leaves if level == 0 else blocks[level - 1].select("tree", F.col("block").alias("place"))
        held = blocks[level].join(above.select("tree", F.col("place").alias("block"), "path", "subroot"), ["tree", "block"])
        schema = StructType([*rows.schema.fields, *held.select("path", "subroot").schema.fields])
        above = rows.groupBy("tree", _block()).cogroup(held.groupBy("tree", "block")).applyInArrow(_paths, schema)
    return above


def with_proofs(rows: DataFrame, digest: Column, group: Column, *order: Column) -> DataFrame:
    """``(doc, digest, path, subroot, root)`` for every row, which ``doc`` holds whole.

    ``digest`` is the row's leaf. The leaves of each ``group`` ascend by ``order``, then by digest. While a group has several nodes,
    each run of ``WIDTH`` consecutive ones becomes the SHA-256 of their digests as text; the last run may be shorter. What remains
    is ``subroot``; for a single row, its own digest. The subroots, that of the group NULL first, then by the bytes of their groups'
    names, give ``root`` in the same way. ``path`` leads from the digest to the root: for each run, the digests before and after the
    own one; see :func:`folded`. Repeated rows are leaves each. An empty table gives an empty table.
    """
    named = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    leaves = saved(rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("doc"), digest.alias("digest"),
                               named.alias("tree"), F.struct(*order, digest).alias("order")))
    placed = saved(with_place(leaves, ["tree"], ["order"], "place").drop("order"))
    sizes = placed.groupBy("tree").agg(F.count("*").alias("size"))
    # A hot group is joined by its blocks, so that its leaves stay spread over many tasks.
    firsts = placed.where(F.col("place") % BLOCK == 0).select("tree", _block()).join(sizes, "tree")
    blocks = _grown(placed.select("tree", "place", "digest", _block()).join(firsts, ["tree", "block"]).drop("block"))

    trees = saved(with_place(blocks[-1].select(F.lit("").alias("all"), "tree", "root"), ["all"], ["tree"], "place"))
    n_trees = F.lit(trees.count()).cast("bigint")
    top = _grown(trees.select(F.col("all").alias("tree"), "place", F.col("root").alias("digest"), n_trees.alias("size")))
    root = top[-1].select("root").first()
    start = rows.sparkSession.createDataFrame([("", [], "")], f"tree string, path {PATH}, subroot string")
    subroots = _proved(trees.select(F.col("all").alias("tree"), "place", F.col("tree").alias("name"), "root"), top, start)
    subroots = saved(subroots.select(F.col("name").alias("tree"), "path", F.col("root").alias("subroot")))
    return _proved(placed, blocks, subroots).select(
        "doc", "digest", "path", "subroot", F.lit(root["root"] if root else None).cast("string").alias("root"))
