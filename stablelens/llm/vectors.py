"""Near-duplicate embeddings: all pairs above a cosine, exactly, with cover trees.

On unit vectors a cosine threshold is a distance. Vectors are dealt into blocks of neighbours: those
nearest to one reference point and at a like distance from it. Pairs of blocks whose
covering bounds keep them apart are dropped before any vector moves. Each remaining pair is one
group of bounded size: a cover tree is built over either block, with radii that halve from level to level, and
both are descended together. Node pairs that are too far apart are skipped, those
that lie wholly within the distance are counted at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stablelens.llm.components import contracted
from stablelens.llm.storage import saved

LEAF = 48
SLACK = 1e-7


class Node:
    """Points ``rows`` of a tree, all within ``radius`` of ``center``."""

    def __init__(self, x: np.ndarray, rows: np.ndarray):
        self.rows = rows
        self.center = x[rows[0]]
        away = np.linalg.norm(x[rows] - self.center, axis=1)
        self.radius = float(away.max())
        self.children: list[Node] = []
        if len(rows) <= LEAF or self.radius <= SLACK:
            return
        # Centres of the next level: no point is farther than half the radius from its own.
        owner, nearest = np.zeros(len(rows), dtype=np.int64), away
        centers = 1
        while nearest.max() > self.radius / 2:
            far = int(nearest.argmax())
            distance = np.linalg.norm(x[rows] - x[rows[far]], axis=1)
            owner = np.where(distance < nearest, centers, owner)
            nearest = np.minimum(distance, nearest)
            centers += 1
            if centers > len(rows) // 4:  # the points are spread too evenly for this level to part them
                return
        self.children = [Node(x, rows[owner == c]) for c in range(centers) if (owner == c).any()]


class Pairs:
    """Links between the points of two trees: weights linked to each point of the first, and edges that join what is linked."""

    def __init__(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, least: float):
        self.x, self.y, self.weight, self.least = x, y, weight, least
        self.reach = np.sqrt(2 - 2 * least)
        self.linked = np.zeros(len(x), dtype=np.int64)
        self.parent = list(range(len(x) + len(y)))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, others: np.ndarray) -> None:
        root = self.root(i)
        for j in others.tolist():
            self.parent[self.root(j)] = root

    def visit(self, a: Node, b: Node) -> None:
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            apart = float(np.linalg.norm(a.center - b.center))
            if apart > a.radius + b.radius + self.reach + SLACK:
                continue
            if apart + a.radius + b.radius < self.reach - SLACK:
                self.linked[a.rows] += self.weight[b.rows].sum()
                self.join(int(a.rows[0]), np.concatenate((a.rows, b.rows + len(self.x))))
            elif a.children and (a.radius >= b.radius or not b.children):
                stack += [(c, b) for c in a.children]
            elif b.children:
                stack += [(a, c) for c in b.children]
            else:
                hits = self.x[a.rows] @ self.y[b.rows].T >= self.least
                self.linked[a.rows] += hits @ self.weight[b.rows]
                for i in np.flatnonzero(hits.any(axis=1)):
                    self.join(int(a.rows[i]), b.rows[hits[i]] + len(self.x))


def _link_blocks(group: pd.DataFrame, least: float) -> pd.DataFrame:
    """Rows ``(id, linked, other)`` of one pair of blocks: what each vector is linked to, and one edge that joins it to its own."""
    sides = [group[group["side"] == s].sort_values("id") for s in (0, 1)]
    if not len(sides[1]):
        sides[1] = sides[0]
    ids = [s["id"].to_numpy() for s in sides]
    unit = [np.stack([np.frombuffer(v, np.float64) for v in s["unit"]]) for s in sides]
    weight = [s["n"].to_numpy() for s in sides]
    trees = [Node(u, np.arange(len(u))) for u in unit]
    pairs = Pairs(unit[0], unit[1], weight[1], least)
    pairs.visit(trees[0], trees[1])
    every = np.concatenate(ids)
    roots = every[[pairs.root(i) for i in range(len(every))]]
    if sides[1] is sides[0]:
        own = np.einsum("ij,ij->i", unit[0], unit[0]) >= least
        linked = np.concatenate((pairs.linked - weight[0] * own, np.zeros(len(ids[0]), dtype=np.int64)))
    else:
        back = Pairs(unit[1], unit[0], weight[0], least)
        back.visit(trees[1], trees[0])
        linked = np.concatenate((pairs.linked, back.linked))
    return pd.DataFrame({"id": every, "linked": linked, "other": roots})


def _blocks(vectors: DataFrame, references: np.ndarray, block_rows: int) -> DataFrame:
    """Rows ``(id, label, n, unit, near, away, block)``; a block has one label and reference point and at most ``block_rows`` rows."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, near, away = [], [], []
            for v in batch.column(3):
                v = np.array(v.as_py(), dtype=np.float64)
                v /= np.abs(v).max()
                v /= np.linalg.norm(v)
                distance = np.linalg.norm(references[:, : len(v)] - v, axis=1) if references.shape[1] == len(v) else np.zeros(1)
                units.append(v.tobytes())
                near.append(int(distance.argmin()))
                away.append(float(distance.min()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(units, pa.binary()), pa.array(near, pa.int32()), pa.array(away, pa.float64())],
                                             ["id", "label", "n", "unit", "near", "away"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, name, held = None, 0, 0
        for batch in batches:
            blocks = []
            for doc, label, size, near in zip(*[batch.column(c).to_pylist() for c in ("id", "label", "size", "near")], strict=True):
                if (label, size, near) != last or held == block_rows:
                    last, name, held = (label, size, near), doc, 0
                held += 1
                blocks.append(name)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(blocks, pa.int64())], [*batch.schema.names, "block"])

    placed = vectors.select("id", F.col("label").cast("string"), "n", "embedding").mapInArrow(
        place, "id bigint, label string, n bigint, unit binary, near int, away double").withColumn("size", F.length("unit"))
    order = ["label", "size", "near", "away", "id"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        cut, "id bigint, label string, n bigint, unit binary, near int, away double, size int, block bigint")


def near_vectors(vectors: DataFrame, least: float = 0.98, block_rows: int = 2048, references: int = 32) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors`` ``(vec_id, embedding, label)``.

    Two vectors are linked if their labels are equal and their cosine, in double precision, is at least ``least``. NULL, empty
    and zero vectors, those with a NULL or non-finite component, and those without a label have no links. Vectors of different
    lengths aren't linked. ``component_id`` is the smallest ``vec_id`` that links lead to. Equal vectors are compared once and
    counted each.
    """
    sound = (F.col("label").isNotNull() & (F.size("embedding") > 0) & F.exists("embedding", lambda x: x != 0)
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = vectors.select("vec_id", "embedding", "label", F.coalesce(sound, F.lit(False)).alias("_sound"),
                          F.xxhash64("embedding").alias("h1"), F.xxhash64("embedding", F.lit(1)).alias("h2"))
    distinct = saved(rows.where("_sound").groupBy("label", "h1", "h2").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("n"), F.first("embedding").alias("embedding")))
    sample = [r["embedding"] for r in distinct.orderBy(F.xxhash64("id")).limit(references).collect()]
    width = max(map(len, sample), default=1)
    points = np.array([np.array(v) / np.linalg.norm(v) for v in sample if len(v) == width] or np.zeros((1, 1)))
    blocks = saved(_blocks(distinct, points, block_rows))

    bounds = blocks.groupBy("label", "size", "near", "block").agg(F.min("away").alias("low"), F.max("away").alias("high"))
    gaps = np.linalg.norm(points[:, None] - points[None], axis=2)
    table = distinct.sparkSession.createDataFrame(
        [(i, j, float(g)) for i, row in enumerate(gaps) for j, g in enumerate(row)], "near int, near2 int, gap double")
    other = bounds.toDF("label", "size", "near2", "block2", "low2", "high2")
    reach = float(np.sqrt(2 - 2 * least)) + SLACK
    pairs = bounds.join(F.broadcast(table), "near").join(other, ["label", "size", "near2"]).where("block <= block2").where(
        (F.col("gap") - F.col("high") - F.col("high2") <= reach)
        & (F.col("low") - F.col("gap") - F.col("high2") <= reach) & (F.col("low2") - F.col("gap") - F.col("high") <= reach))
    pairs = pairs.select("block", "block2", F.xxhash64("block", "block2").alias("pair"))
    sides = pairs.select("block", "block2", F.lit(0).alias("side")).union(
        pairs.where("block < block2").select("block", "block2", F.lit(1)))
    sides = sides.select("block", "block2", "side", F.when(F.col("side") == 0, F.col("block")).otherwise(F.col("block2")).alias("own"))
    dealt = sides.join(blocks.select(F.col("block").alias("own"), "id", "n", "unit"), "own").drop("own")
    found = saved(dealt.groupBy("block", "block2").applyInPandas(lambda g: _link_blocks(g, least), "id bigint, linked bigint, other bigint"))

    counts = found.groupBy("id").agg(F.sum("linked").alias("linked"))
    components = contracted(found.select(F.col("id").alias("u"), F.col("other").alias("v"))).toDF("id", "component")
    known = distinct.select("label", "h1", "h2", "id", "n").join(counts, "id").join(components, "id", "left")
    component = F.coalesce("component", "id", "vec_id")
    return rows.join(known.withColumn("_sound", F.lit(True)), ["label", "h1", "h2", "_sound"], "left").select(
        "vec_id", F.coalesce(F.col("linked") + F.col("n") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
