"""Connected components of an edge table, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stablelens.llm.storage import saved


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among it and them.

    With ``larger_only`` only larger neighbours are moved, else only smaller ones and the node itself.
    """
    if larger_only:
        around = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        around = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    lowest = around.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    moved = around.join(lowest, "u")
    if larger_only:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("low").alias("v")).union(lowest.select("u", F.col("low").alias("v")))
    return moved.where("u <> v")


def _unfinished(edges: DataFrame) -> bool:
    """Whether some node has two links, or links to a node that links on."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")),
                                          F.struct(F.col("v").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.out").alias("out"), F.max("end.into").alias("into"))
    return nodes.where("out + into > 1 and out > 0").agg(F.count("*").alias("n")).first()["n"] > 0


def contracted(edges: DataFrame) -> DataFrame:
    """One link ``(u, v)`` from every node of the saved table ``edges`` to the smallest node ``v`` of its component.

    The smallest nodes themselves have no row. Each round links nodes to the smallest node that they or their
    neighbours know, which at least halves the distance to it; the number of rounds grows with the logarithm of the
    largest component. Rounds are saved, so a lost executor costs one round. Self-links and NULLs are ignored.
    """
    edges = edges.select("u", "v").where("u <> v")
    while True:
        edges = saved(_stars(_stars(edges, larger_only=True), larger_only=False).distinct())
        if not _unfinished(edges):
            return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has an edge ``(u, v)``; ``component`` is its smallest node."""
    links = contracted(saved(edges.where("u <> v").select("u", "v").distinct()))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
