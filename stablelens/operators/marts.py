"""The four marts and the joins and aggregates they are built from.

Amounts are summed as units18 (see :mod:`stablelens.functions.amounts`) and
converted once per output row. Distinct counts are exact.

Scale notes
-----------
* The registry join is a broadcast hash join behind a row-count check, so the
  transfer table is never shuffled for it.
* Transactions and receipts meet in a shuffle join on (block_number, hash),
  keys with no hot values. Receipts have no date, so they are bounded below by
  the window's first block number before the shuffle, which is exact: a
  receipt only matches a transaction with the same block number.
* Hot wallets only ever appear inside aggregates. Spark plans each distinct
  count as a partial aggregate keyed by (group, value), so a wallet that sends
  a tenth of all transfers is spread over many tasks instead of one.
* Small per-day results are joined without hints; adaptive execution measures
  them at runtime and broadcasts when they are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stablelens.functions.amounts import (
    RAW,
    ZERO_ADDRESS,
    largest_raw_quantity,
    raw_to_units18,
    scale_to_units18,
    to_tokens,
    zero_raw,
)
from stablelens.operators.common import broadcast_if_small

ASSET_COLUMNS = ("asset_name", "asset_symbol", "issuer")


def is_real_wallet(address: Column) -> Column:
    """Neither NULL nor the zero address."""
    return address.isNotNull() & (address != F.lit(ZERO_ADDRESS))


# ---------------------------------------------------------------- joins


def priced_registry(assets: DataFrame) -> DataFrame:
    """Staged registry with the per-asset units18 factor and raw-size limit."""
    return assets.select(
        "contract_address",
        *ASSET_COLUMNS,
        scale_to_units18(F.col("decimals")).alias("_scale"),
        largest_raw_quantity(F.col("decimals")).alias("_limit"),
    )


def tracked_transfer_units(transfers: DataFrame, assets: DataFrame) -> DataFrame:
    """Staged transfers of tracked tokens with asset columns and ``units18``.

    ``units18`` is the amount in 10^-18 token units, NULL when the raw quantity
    is unknown or the amount would exceed 20 whole digits.
    """
    registry = broadcast_if_small(priced_registry(assets))
    joined = transfers.join(registry, transfers["token_address"] == registry["contract_address"], "inner")
    return joined.select(
        transfers["transaction_hash"],
        transfers["block_timestamp"],
        transfers["block_date"],
        transfers["token_address"],
        transfers["from_address"],
        transfers["to_address"],
        *[registry[c] for c in ASSET_COLUMNS],
        raw_to_units18(transfers["quantity_raw"], registry["_scale"], registry["_limit"]).alias("units18"),
    )


def tracked_transfers(transfers: DataFrame, assets: DataFrame) -> DataFrame:
    """Transfers of tracked tokens with the exact ``quantity_token`` (decimal(38,18))."""
    units = tracked_transfer_units(transfers, assets)
    return units.select(
        "transaction_hash", "block_timestamp", "block_date", "token_address", "from_address", "to_address",
        *ASSET_COLUMNS, to_tokens(F.col("units18")).alias("quantity_token"),
    )


def transactions_with_receipts(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Left join of staged transactions to staged receipts on block number and exact hash.

    Repeated rows on either side multiply; unmatched transactions keep NULL
    receipt columns.
    """
    first_block = transactions.agg(F.min("block_number")).scalar()
    bounded = receipts.where(F.col("block_number") >= first_block)
    joined = transactions.join(bounded, ["block_number", "transaction_hash"], "left")
    return joined.select(
        "block_date", "transaction_hash", "from_address", "to_address",
        "tx_status", "gas_used", "effective_gas_price_wei",
    )


def contract_flags(accounts: DataFrame) -> DataFrame:
    """One flag per lower-cased address: true if any row marks it a contract."""
    return accounts.groupBy(F.lower("address").alias("address")).agg(
        F.bool_or(F.coalesce(F.col("is_contract"), F.lit(False))).alias("is_contract")
    )


# ---------------------------------------------------------------- network mart


def daily_transaction_stats(with_receipts: DataFrame, distinct_count=F.count_distinct) -> DataFrame:
    """Per day: rows, distinct senders and receivers, successes, gas used and fees in ETH.

    ``distinct_count`` counts senders and receivers; pass an estimator (see
    :mod:`stablelens.operators.approx`) to trade exactness for one shuffle less.
    """
    fee_wei = F.try_multiply(F.col("effective_gas_price_wei"), F.col("gas_used"))
    return with_receipts.groupBy("block_date").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        distinct_count(F.col("from_address")).alias("active_senders"),
        distinct_count(F.col("to_address")).alias("active_receivers"),
        F.count_if(F.col("tx_status") == 1).alias("successful_transaction_count"),
        F.try_sum("gas_used").cast(RAW).alias("total_gas_used"),
        to_tokens(F.try_sum(fee_wei).cast(RAW)).alias("total_gas_paid_eth"),
    )


def daily_block_stats(blocks: DataFrame) -> DataFrame:
    """Block rows per day and the mean known base fee in gwei (NULL if none known)."""
    return blocks.groupBy("block_date").agg(
        F.count(F.lit(1)).alias("block_count"),
        (F.avg("base_fee_per_gas_wei").cast("double") / F.lit(1e9)).alias("avg_base_fee_gwei"),
    )


def _network_from_stats(tx_stats: DataFrame, block_stats: DataFrame) -> DataFrame:
    joined = tx_stats.join(block_stats, "block_date", "left")
    return joined.select(
        "block_date", "block_count", "transaction_count", "active_senders", "active_receivers",
        "successful_transaction_count", "total_gas_used", "total_gas_paid_eth", "avg_base_fee_gwei",
    )


def daily_network_activity(
    transactions: DataFrame, receipts: DataFrame, blocks: DataFrame, distinct_count=F.count_distinct
) -> DataFrame:
    """Network mart from staged transactions, receipts and blocks.

    Only days with a staged transaction appear; a day without staged blocks has
    NULL block columns.
    """
    tx_stats = daily_transaction_stats(transactions_with_receipts(transactions, receipts), distinct_count)
    return _network_from_stats(tx_stats, daily_block_stats(blocks))


# ---------------------------------------------------------------- flows and share


def active_wallets(tracked: DataFrame, keys: Sequence[str], name: str, distinct_count=F.count_distinct) -> DataFrame:
    """Distinct real wallets (sender or receiver) per ``keys``."""
    wallets = tracked.select(*keys, F.explode(F.array("from_address", "to_address")).alias("_wallet"))
    return (
        wallets.where(is_real_wallet(F.col("_wallet")))
        .groupBy(*keys)
        .agg(distinct_count(F.col("_wallet")).alias(name))
    )


def daily_asset_active_wallets(tracked: DataFrame) -> DataFrame:
    return active_wallets(tracked, ["block_date", "asset_symbol"], "active_wallet_count")


def daily_active_wallets(tracked: DataFrame) -> DataFrame:
    return active_wallets(tracked, ["block_date"], "stablecoin_active_wallet_count")


def _mint_units() -> Column:
    return F.when(F.col("from_address") == F.lit(ZERO_ADDRESS), F.col("units18")).otherwise(zero_raw())


def _burn_units() -> Column:
    return F.when(F.col("to_address") == F.lit(ZERO_ADDRESS), F.col("units18")).otherwise(zero_raw())


def daily_asset_flows(tracked_units: DataFrame) -> DataFrame:
    """Flows mart from :func:`tracked_transfer_units` output."""
    keys = ["block_date", *ASSET_COLUMNS]
    flows = tracked_units.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transfer_count"),
        F.count_distinct("transaction_hash").alias("transaction_count"),
        F.try_sum("units18").cast(RAW).alias("_volume"),
        F.try_sum(_mint_units()).cast(RAW).alias("_minted"),
        F.try_sum(_burn_units()).cast(RAW).alias("_burned"),
        F.count_if(F.col("from_address") == F.lit(ZERO_ADDRESS)).alias("mint_event_count"),
        F.count_if(F.col("to_address") == F.lit(ZERO_ADDRESS)).alias("burn_event_count"),
    )
    wallets = daily_asset_active_wallets(tracked_units)
    joined = flows.join(wallets, ["block_date", "asset_symbol"], "left")
    return joined.select(
        "block_date", *ASSET_COLUMNS, "transfer_count", "transaction_count", "active_wallet_count",
        to_tokens(F.col("_volume")).alias("quantity_transferred"),
        to_tokens(F.col("_minted")).alias("minted_quantity"),
        to_tokens(F.col("_burned")).alias("burned_quantity"),
        to_tokens((F.col("_minted") - F.col("_burned")).cast(RAW)).alias("net_issuance"),
        "mint_event_count", "burn_event_count",
    )


def daily_network_share(tracked_units: DataFrame, network: DataFrame) -> DataFrame:
    """Share mart: tracked-token activity per day against the network mart."""
    daily = tracked_units.groupBy("block_date").agg(
        F.count(F.lit(1)).alias("stablecoin_transfer_count"),
        F.count_distinct("transaction_hash").alias("stablecoin_transaction_count"),
        F.try_sum("units18").cast(RAW).alias("_volume"),
    )
    wallets = daily_active_wallets(tracked_units)
    network_counts = network.select("block_date", F.col("transaction_count").alias("network_transaction_count"))
    joined = daily.join(wallets, "block_date", "left").join(network_counts, "block_date", "left")
    return joined.select(
        "block_date", "stablecoin_transfer_count", "stablecoin_transaction_count",
        "stablecoin_active_wallet_count",
        to_tokens(F.col("_volume")).alias("stablecoin_quantity_transferred"),
        "network_transaction_count",
        F.try_divide(F.col("stablecoin_transaction_count"), F.col("network_transaction_count"))
        .cast("double").alias("share_of_network_transactions"),
    )


# ---------------------------------------------------------------- wallet mart


def wallet_leg_units(tracked_units: DataFrame) -> DataFrame:
    """Two legs per transfer in one scan: outflow for the sender, inflow for the receiver."""
    legs = F.array(
        F.struct(
            F.col("from_address").alias("wallet_address"),
            F.col("units18").alias("outflow_units"),
            zero_raw().alias("inflow_units"),
        ),
        F.struct(
            F.col("to_address").alias("wallet_address"),
            zero_raw().alias("outflow_units"),
            F.col("units18").alias("inflow_units"),
        ),
    )
    return tracked_units.select(
        *ASSET_COLUMNS, "block_timestamp", "block_date", "transaction_hash", F.inline(legs)
    )


def wallet_legs(tracked_units: DataFrame) -> DataFrame:
    """Public form of the legs, amounts as decimal(38,18); NULL and zero wallets kept."""
    return wallet_leg_units(tracked_units).select(
        *ASSET_COLUMNS, "wallet_address", "block_timestamp", "transaction_hash",
        to_tokens(F.col("outflow_units")).alias("gross_outflow"),
        to_tokens(F.col("inflow_units")).alias("gross_inflow"),
    )


def wallet_activity(tracked_units: DataFrame, flags: DataFrame) -> DataFrame:
    """Wallet mart: per asset and real wallet, activity over the window.

    NULL and zero wallets are dropped before the shuffle. Contract flags are
    joined after aggregating, one row per address (see :func:`contract_flags`).
    """
    legs = wallet_leg_units(tracked_units).where(is_real_wallet(F.col("wallet_address")))
    return wallet_activity_from_legs(legs, flags)


def wallet_activity_from_legs(legs: DataFrame, flags: DataFrame) -> DataFrame:
    """Wallet mart rows from real-wallet legs (see :func:`wallet_leg_units`)."""
    per_wallet = legs.groupBy(*ASSET_COLUMNS, "wallet_address").agg(
        F.min("block_timestamp").alias("first_seen_at"),
        F.max("block_timestamp").alias("last_seen_at"),
        F.count_distinct("transaction_hash").alias("transaction_count"),
        F.try_sum("inflow_units").cast(RAW).alias("_in"),
        F.try_sum("outflow_units").cast(RAW).alias("_out"),
        F.count_distinct("block_date").alias("active_days"),
    )
    flagged = per_wallet.join(flags.withColumnRenamed("address", "wallet_address"), "wallet_address", "left")
    return flagged.select(
        *ASSET_COLUMNS, "wallet_address", "first_seen_at", "last_seen_at", "transaction_count",
        to_tokens(F.col("_in")).alias("gross_inflow"),
        to_tokens(F.col("_out")).alias("gross_outflow"),
        to_tokens((F.col("_in") - F.col("_out")).cast(RAW)).alias("net_flow"),
        "active_days",
        F.coalesce(F.col("is_contract"), F.lit(False)).alias("is_contract"),
    )
