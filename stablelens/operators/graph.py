"""The transfer graph: wallets linked by tracked-token transfers.

Each tracked transfer between two real wallets (neither NULL nor the zero
address) is an edge. Both operators iterate with DataFrame joins and cut the
lineage after every round with ``checkpoint()``, which writes to the cluster's
checkpoint folder, so a lost executor costs one round, not the whole job.

Scale: the edge list is first reduced to distinct wallet pairs. Two join keys
can be hot: an exchange wallet linked to a large share of all wallets, and the
label of a giant component, which most wallets share. Both joins look up one
row per key, so they use :func:`~stablelens.operators.common.lookup_join`: hot
keys are served by a broadcast of their few lookup rows, the rest by shuffle.
No step gathers a component or a wallet's neighbours into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stablelens.operators.common import HOT_MIN_ROWS, hot_keys, lookup_join
from stablelens.operators.marts import is_real_wallet

TRACE_HOPS = 3


def transfer_links(tracked: DataFrame) -> DataFrame:
    """Distinct directed links ``(src, dst)`` between two different real wallets."""
    return (
        tracked.where(
            is_real_wallet(F.col("from_address")) & is_real_wallet(F.col("to_address"))
            & (F.col("from_address") != F.col("to_address"))
        )
        .select(F.col("from_address").alias("src"), F.col("to_address").alias("dst"))
        .distinct()
    )


def graph_wallets(tracked: DataFrame) -> DataFrame:
    """Every real wallet that sent or received a tracked transfer."""
    wallets = tracked.select(F.explode(F.array("from_address", "to_address")).alias("wallet_address"))
    return wallets.where(is_real_wallet(F.col("wallet_address"))).distinct()


def _undirected(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def wallet_flow_components(tracked: DataFrame, min_hot_rows: int = HOT_MIN_ROWS) -> DataFrame:
    """``(wallet_address, component_id)``: the smallest address reachable from each wallet.

    Minimum-label propagation: every round a wallet takes the smallest label
    among itself and its neighbours, then jumps to its label's label. Labels
    only decrease and stay inside the component, so the loop ends when a round
    changes nothing, with every wallet labelled by its component's minimum.
    """
    edges = _undirected(transfer_links(tracked)).checkpoint()
    hubs = hot_keys(edges, "src", min_hot_rows)
    labels = graph_wallets(tracked).select("wallet_address", F.col("wallet_address").alias("label")).checkpoint()
    while True:
        offered = lookup_join(edges, "src", labels, "wallet_address", hubs).select(
            F.col("dst").alias("wallet_address"), F.col("label")
        )
        spread = labels.unionByName(offered).groupBy("wallet_address").agg(F.min("label").alias("label")).checkpoint()
        hop = spread.select(F.col("wallet_address").alias("_via"), F.col("label").alias("_via_label"))
        jumped = lookup_join(spread, "label", hop, "_via", hot_keys(spread, "label", min_hot_rows), "left").select(
            "wallet_address", F.least(F.col("label"), F.coalesce(F.col("_via_label"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "wallet_address") \
            .where(F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.select("wallet_address", F.col("label").alias("component_id"))


def trace_from(
    seeds: DataFrame, links: DataFrame, max_hops: int = TRACE_HOPS, min_hot_rows: int = HOT_MIN_ROWS
) -> DataFrame:
    """``(wallet_address, hops)``: addresses reachable from ``seeds`` in at most ``max_hops`` links.

    Breadth-first: each round follows the links out of the newly reached
    addresses only. ``hops`` is the fewest links from any seed; seeds have 0.
    """
    reached = seeds.select("wallet_address").where(F.col("wallet_address").isNotNull()).distinct() \
        .withColumn("hops", F.lit(0).cast("bigint")).checkpoint()
    frontier = reached.select("wallet_address")
    hubs = hot_keys(links, "src", min_hot_rows)
    for hop in range(1, max_hops + 1):
        nxt = lookup_join(links, "src", frontier, "wallet_address", hubs).select(
            F.col("dst").alias("wallet_address")
        ).distinct()
        fresh = nxt.join(reached, "wallet_address", "left_anti").checkpoint()
        if fresh.limit(1).count() == 0:
            break
        reached = reached.unionByName(fresh.withColumn("hops", F.lit(hop).cast("bigint"))).checkpoint()
        frontier = fresh
    return reached


def fund_trace_hops(
    tracked: DataFrame, review: DataFrame, max_hops: int = TRACE_HOPS, min_hot_rows: int = HOT_MIN_ROWS
) -> DataFrame:
    """Addresses reachable from the wallets flagged for review, with their hop distance."""
    links = transfer_links(tracked).checkpoint()
    return trace_from(review.select("wallet_address"), links, max_hops, min_hot_rows)
