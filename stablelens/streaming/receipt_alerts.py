"""Alerts on transactions that have no receipt an hour later, from streams of transactions and receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stablelens.session import run_id
from stablelens.streaming.keyed_state import COMPACT_EVERY, KeyedState

SENT = "array<struct<transaction_hash: string, block_number: bigint, block_timestamp: timestamp>>"
STATE = f"hash string, sent {SENT}, filed array<bigint>"


def _seen(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Both streams as one: a hash in lower case with a transaction or with the block that a receipt was filed under."""
    sent = F.struct("transaction_hash", "block_number", "block_timestamp").alias("sent")
    return transactions.select(F.lower("transaction_hash").alias("hash"), sent, F.lit(None).cast("bigint").alias("filed")).unionByName(
        receipts.select(F.lower("transaction_hash").alias("hash"), F.lit(None).cast(SENT[6:-1]).alias("sent"), F.col("block_number").alias("filed")))


def missing_receipts(state: DataFrame, blocks: DataFrame) -> DataFrame:
    """Transactions without a receipt in time that are more than an hour older than the newest transaction.

    A receipt is in time if it was filed under the transaction's block, or under one that began at most an hour after the transaction.
    """
    sent = state.select("filed", F.inline("sent"))
    newest = sent.agg(F.max("block_timestamp")).scalar()
    hour = F.expr("INTERVAL 1 HOUR")
    # Most receipts are in their transaction's block; only the others' blocks are looked up.
    waiting = sent.where(~F.coalesce(F.array_contains("filed", F.col("block_number")), F.lit(False)) & (F.col("block_timestamp") < newest - hour))
    begun = blocks.groupBy(F.col("block_number").alias("_filed")).agg(F.min("block_timestamp").alias("_begun"))
    elsewhere = waiting.select("transaction_hash", "block_timestamp", F.explode("filed").alias("_filed")).join(begun, "_filed")
    in_time = elsewhere.where(F.col("_begun") <= F.col("block_timestamp") + hour).select("transaction_hash").distinct()
    return waiting.drop("filed").join(in_time, "transaction_hash", "left_anti")


def stream_missing_receipt_alerts(transactions: DataFrame, receipts: DataFrame, blocks: DataFrame, base: str, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """The alerts ``(transaction_hash, block_number, block_timestamp)`` that hold after all that both streams hold now.

    ``blocks`` is the table of blocks. A transaction or a receipt waits for the other, whichever comes first and however late, and rows
    delivered again change nothing. Each run writes a table of its alerts below ``base``; an alert is gone once a receipt in time has come. After a stop, the next run goes on from Spark's checkpoint, and a repeated batch writes the same rows.
    """
    spark = transactions.sparkSession
    state = KeyedState(spark, f"{base}/hashes", "hash", STATE, compact_every)

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.groupBy("hash").agg(F.collect_set("sent").alias("sent"), F.collect_set("filed").alias("filed")).persist()
        try:
            known = state.before(batch_id).join(fresh.select("hash"), "hash", "left_semi")
            together = lambda name: F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
            state.write(fresh.unionByName(known).groupBy("hash").agg(together("sent"), together("filed")), batch_id)
        finally:
            fresh.unpersist()

    stream = _seen(transactions, receipts).writeStream.foreachBatch(apply).option("checkpointLocation", f"{base}/checkpoint")
    stream.trigger(availableNow=True).start().awaitTermination()
    alerts, path = missing_receipts(state.before(), blocks), f"{base}/alerts/{run_id()}"
    alerts.write.parquet(path)
    return spark.read.schema(alerts.schema).parquet(path)
