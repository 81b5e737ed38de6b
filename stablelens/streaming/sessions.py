"""Wallets' sessions of continuous activity, kept current from the transfer stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stablelens.operators.ledger import EVENT_KEY
from stablelens.operators.marts import is_real_wallet
from stablelens.streaming.keyed_state import COMPACT_EVERY, KeyedState

GAP_HOURS = 24
STATE = "wallet_address string, sessions array<struct<session_start: timestamp, session_end: timestamp, transfer_count: bigint>>"


def joined_sessions(parts: DataFrame) -> DataFrame:
    """Join stretches of activity ``(wallet_address, session_start, session_end, transfer_count)`` less than 24 hours apart.

    Whether single events or sessions of earlier batches, their order of arrival doesn't matter.
    """
    before = Window.partitionBy("wallet_address").orderBy("session_start", "session_end").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.unix_micros("session_end")).over(before)
    begins = F.coalesce(F.unix_micros("session_start") - last >= GAP_HOURS * 3_600_000_000, F.lit(True))
    so_far = Window.partitionBy("wallet_address").orderBy("session_start", "session_end").rowsBetween(Window.unboundedPreceding, 0)
    numbered = parts.withColumn("_begins", begins.cast("int")).withColumn("_session", F.sum("_begins").over(so_far))
    return numbered.groupBy("wallet_address", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("transfer_count").alias("transfer_count")).drop("_session")


def activity(events: DataFrame) -> DataFrame:
    """A stretch for each wallet and hour with transfers, so that a busy wallet brings few rows; a transfer to oneself counts once."""
    wallets = F.array_distinct(F.array(F.lower("from_address"), F.lower("to_address")))
    legs = events.select("block_timestamp", F.explode(wallets).alias("wallet_address")).where(is_real_wallet(F.col("wallet_address")))
    return legs.groupBy("wallet_address", F.date_trunc("hour", "block_timestamp").alias("_hour")).agg(
        F.min("block_timestamp").alias("session_start"), F.max("block_timestamp").alias("session_end"), F.count("*").alias("transfer_count")).drop("_hour")


def stream_wallet_sessions(source: DataFrame, assets: DataFrame, base: str, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """``(wallet_address, session_start, session_end, transfer_count)`` after all that ``source`` holds now.

    An event counts once, however often it is delivered, if it has a time and a tracked token; its quantity doesn't matter. Late events,
    however late, extend sessions or join two. Only wallets in a batch are read and written anew. Spark's checkpoint below ``base`` knows the
    events seen, so a run after a stop goes on where the last one ended, and a repeated batch writes the same rows.
    """
    spark = source.sparkSession
    state = KeyedState(spark, f"{base}/sessions", "wallet_address", STATE, compact_every)
    contracts = assets.select(F.col("contract_address").alias("_contract")).distinct()
    tracked = source.where(F.col("block_timestamp").isNotNull()).join(contracts, F.lower("address") == F.col("_contract"), "left_semi")
    events = tracked.select(*EVENT_KEY, "block_timestamp", "from_address", "to_address").dropDuplicates(list(EVENT_KEY))

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = activity(batch).persist()
        try:
            known = state.before(batch_id).join(fresh.select("wallet_address").distinct(), "wallet_address", "left_semi")
            parts = fresh.unionByName(known.select("wallet_address", F.inline("sessions")))
            session = F.struct("session_start", "session_end", "transfer_count")
            state.write(joined_sessions(parts).groupBy("wallet_address").agg(F.array_sort(F.collect_list(session)).alias("sessions")), batch_id)
        finally:
            fresh.unpersist()

    events.writeStream.foreachBatch(apply).option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return state.before().select("wallet_address", F.inline("sessions"))
