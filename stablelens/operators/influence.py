"""How central each wallet is to the flow of tokens: a wallet counts for more if central wallets pay it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stablelens.operators.common import HOT_MIN_ROWS, hot_keys, lookup_join
from stablelens.operators.marts import is_real_wallet

PASSED_ON = 0.85
PRECISION = 1e-3
# After so many rounds scores are written to the checkpoint folder; a lost executor costs these at most.
STEPS_SAVED = 4


def numbered_links(ledger: DataFrame, names: DataFrame, min_hot_rows: int = HOT_MIN_ROWS) -> tuple[DataFrame, DataFrame | None]:
    """``(payer, payee, weight)`` by wallet number, what one wallet paid another in all, and the numbers of payers with very many links."""
    payer, payee = F.col("from_address"), F.col("to_address")
    paid = ledger.where(is_real_wallet(payer) & is_real_wallet(payee) & (payer != payee) & (F.col("amount") > 0))
    links = paid.groupBy(payer.alias("payer"), payee.alias("payee")).agg(F.sum(F.col("amount").cast("double")).alias("weight")).persist()
    hubs = hot_keys(links, "payer", min_hot_rows)
    half = lookup_join(links, "payer", names, "wallet_address", hubs).select(F.col("wallet").alias("payer"), "payee", "weight")
    both = lookup_join(half, "payee", names, "wallet_address", hot_keys(links, "payee", min_hot_rows)).select(
        "payer", F.col("wallet").alias("payee"), "weight").checkpoint()
    links.unpersist()
    if hubs is None:
        return both, None
    return both, names.join(F.broadcast(hubs), F.col("wallet_address") == F.col("_hot_key")).select(F.col("wallet").alias("_hot_key")).checkpoint()


def wallet_influence(ledger: DataFrame, precision: float = PRECISION, min_hot_rows: int = HOT_MIN_ROWS) -> DataFrame:
    """``(wallet_address, score)`` for every wallet in the ledger; scores add up to 1.

    A wallet passes 85% of its score on to those it paid, in proportion to the amounts; what wallets without payments would pass
    on, and the other 15%, goes to all wallets alike. Transfers to oneself, NULL and the zero address don't count.

    Each round, only wallets whose score has yet to change by more than a small part of those 15% pass that change on. When none is
    left, no score is further than ``precision`` of itself from where they lead: what all wallets still hold back is at most that
    part of what they all start from, and both are passed on alike. So the number of wallets that take part shrinks from
    round to round, and the work grows with the links, however many wallets there are.
    """
    wallets = ledger.select(F.explode(F.array("from_address", "to_address")).alias("wallet_address")).where(is_real_wallet(F.col("wallet_address"))).distinct()
    names = wallets.select(F.monotonically_increasing_id().alias("wallet"), "wallet_address").checkpoint()
    links, hubs = numbered_links(ledger, names, min_hot_rows)
    totals = links.groupBy(F.col("payer").alias("wallet")).agg(F.sum("weight").alias("total"))

    # Links stay where their payer's changes are sent, so rounds shuffle only what wallets receive. Those of hubs stay spread.
    partitions = int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hub = None if hubs is None else F.col("payer") == F.col("_hot_key")
    most = (links if hubs is None else links.join(F.broadcast(hubs), is_hub, "left_anti")).repartition(partitions, "payer").persist()
    of_hubs = None if hubs is None else links.join(F.broadcast(hubs), is_hub, "left_semi").persist()

    n = max(names.count(), 1)
    held_back = precision / 2 * (1 - PASSED_ON) / n
    moves = F.abs("change") > held_back
    scores = names.select("wallet").join(totals, "wallet", "left").select("wallet", "total", F.lit(0.0).alias("score"), F.lit(1 / n).alias("change")).persist()
    # All start from an equal share, so the first round takes back what that is above the 15%.
    to_all = scores.where(F.col("total").isNull()).count() / n - 1
    step, moving = 0, True
    while moving:
        passed = scores.where(moves & F.col("total").isNotNull()).select("wallet", (F.col("change") / F.col("total")).alias("rate"))
        paid = most.join(passed, F.col("payer") == F.col("wallet"))
        if hubs is not None:
            few = passed.join(F.broadcast(hubs), F.col("wallet") == F.col("_hot_key"), "left_semi")
            paid = paid.unionByName(of_hubs.join(F.broadcast(few), F.col("payer") == F.col("wallet")))
        received = paid.groupBy(F.col("payee").alias("wallet")).agg(F.sum(F.col("weight") * F.col("rate")).alias("received"))
        following = scores.join(received, "wallet", "left").select(
            "wallet", "total", (F.col("score") + F.when(moves, F.col("change")).otherwise(0.0)).alias("score"),
            (F.when(moves, 0.0).otherwise(F.col("change")) + PASSED_ON * (F.coalesce("received", F.lit(0.0)) + F.lit(to_all / n))).alias("change")).persist()
        found = following.agg(F.count_if(moves).alias("moving"), F.sum(F.when(moves & F.col("total").isNull(), F.col("change"))).alias("to_all"),
                              F.sum(F.col("score") + F.col("change")).alias("sum")).first()
        scores.unpersist()
        scores, step, moving, to_all = following, step + 1, found["moving"] > 0, found["to_all"] or 0.0
        if step % STEPS_SAVED == 0 and moving:
            scores = following.checkpoint()
            following.unpersist()
    result = names.join(scores, "wallet").select("wallet_address", ((F.col("score") + F.col("change")) / F.lit(found["sum"])).alias("score")).checkpoint()
    for kept in (scores, most, of_hubs):
        if kept is not None:
            kept.unpersist()
    return result
