"""An all-history ledger of tracked-token transfers: every event once, dated and with a readable amount.

A chain feed delivers some rows twice, some without a time and some with an
amount that can't be read. Supply and balance reports start from the ledger
instead of handling these cases one by one; what can't be booked is kept aside
in a quarantine table rather than dropped.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stablelens.functions.amounts import raw_to_units18, to_tokens, whole_number
from stablelens.operators.common import broadcast_if_small
from stablelens.operators.marts import priced_registry

EVENT_KEY = ("transaction_hash", "log_index")


def distinct_events(raw_transfers: DataFrame) -> DataFrame:
    """Each transfer event once; rows equal in transaction hash and log index are copies."""
    rest = [c for c in raw_transfers.columns if c not in EVENT_KEY]
    return raw_transfers.groupBy(*EVENT_KEY).agg(F.max(F.struct(*rest)).alias("_row")).select(*EVENT_KEY, "_row.*")


def with_block_times(raw_transfers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Fill a missing ``block_timestamp`` with the earliest time of the transfer's block, if that is known.

    Only the few rows without a time are shuffled for it.
    """
    times = blocks.groupBy("block_number").agg(F.min("block_timestamp").alias("_time"))
    untimed = raw_transfers.where(F.col("block_timestamp").isNull()).join(times, "block_number", "left")
    filled = untimed.withColumn("block_timestamp", F.col("_time")).select(raw_transfers.columns)
    return raw_transfers.where(F.col("block_timestamp").isNotNull()).unionByName(filled)


def ledger_entries(raw_transfers: DataFrame, blocks: DataFrame, assets: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per event and tracked asset; ``amount`` is NULL where the quantity can't be read or held exactly.

    ``keep`` names further columns of the raw transfers to carry along.
    """
    events = with_block_times(distinct_events(raw_transfers), blocks)
    registry = broadcast_if_small(priced_registry(assets))
    joined = events.join(registry, F.lower(events["address"]) == registry["contract_address"])
    return joined.select(
        *EVENT_KEY, "asset_name", "asset_symbol", "block_timestamp",
        F.lower("from_address").alias("from_address"), F.lower("to_address").alias("to_address"),
        to_tokens(raw_to_units18(whole_number(F.col("quantity")), F.col("_scale"), F.col("_limit"))).alias("amount"),
        "quantity", *keep,
    )


def write_ledger(entries: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write entries in one pass below ``folder`` and return ``(ledger, quarantine)`` as read back.

    Every run writes a folder of its own, so readers of an earlier ledger aren't disturbed. The quarantine keeps the
    delivered ``quantity`` text in place of an amount.
    """
    path = f"{folder}/run-{uuid.uuid4().hex}"
    booked = F.when(F.col("amount").isNotNull(), F.lit("ledger")).otherwise(F.lit("quarantine"))
    marked = entries.withColumn("booked_in", booked)
    marked.write.partitionBy("booked_in").parquet(path)
    written = entries.sparkSession.read.schema(marked.schema).parquet(path)
    return (written.where(F.col("booked_in") == "ledger").drop("booked_in", "quantity"),
            written.where(F.col("booked_in") == "quarantine").drop("booked_in", "amount"))
