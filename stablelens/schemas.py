"""Declared schemas for every input and output table. Types are never inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW = DecimalType(38, 0)
AMOUNT = DecimalType(38, 18)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw chain tables as delivered. Big numbers arrive as decimal text.
BLOCKS = _schema(
    ("block_number", LongType()),
    ("block_timestamp", TimestampType()),
    ("base_fee_per_gas", StringType()),
)
TRANSACTIONS = _schema(
    ("block_number", LongType()),
    ("transaction_hash", StringType()),
    ("from_address", StringType()),
    ("to_address", StringType()),
    ("block_timestamp", TimestampType()),
    ("value", StringType()),
)
RECEIPTS = _schema(
    ("block_number", LongType()),
    ("transaction_hash", StringType()),
    ("gas_used", StringType()),
    ("effective_gas_price", StringType()),
    ("status", LongType()),
)
TOKEN_TRANSFERS = _schema(
    ("transaction_hash", StringType()),
    ("block_timestamp", TimestampType()),
    ("address", StringType()),
    ("from_address", StringType()),
    ("to_address", StringType()),
    ("quantity", StringType()),
    ("block_number", LongType()),
    ("log_index", LongType()),
)
ACCOUNTS = _schema(
    ("address", StringType()),
    ("is_contract", BooleanType()),
)
ASSET_REGISTRY = _schema(
    ("asset_name", StringType()),
    ("asset_symbol", StringType()),
    ("asset_type", StringType()),
    ("chain", StringType()),
    ("issuer", StringType()),
    ("contract_address", StringType()),
    ("decimals", LongType()),
)

CHAIN_TABLES: dict[str, StructType] = {
    "blocks": BLOCKS,
    "transactions": TRANSACTIONS,
    "receipts": RECEIPTS,
    "token_transfers": TOKEN_TRANSFERS,
    "accounts": ACCOUNTS,
}

# Marts, in output column order.
NETWORK_MART = _schema(
    ("block_date", DateType()),
    ("block_count", LongType()),
    ("transaction_count", LongType()),
    ("active_senders", LongType()),
    ("active_receivers", LongType()),
    ("successful_transaction_count", LongType()),
    ("total_gas_used", RAW),
    ("total_gas_paid_eth", AMOUNT),
    ("avg_base_fee_gwei", DoubleType()),
)
FLOWS_MART = _schema(
    ("block_date", DateType()),
    ("asset_name", StringType()),
    ("asset_symbol", StringType()),
    ("issuer", StringType()),
    ("transfer_count", LongType()),
    ("transaction_count", LongType()),
    ("active_wallet_count", LongType()),
    ("quantity_transferred", AMOUNT),
    ("minted_quantity", AMOUNT),
    ("burned_quantity", AMOUNT),
    ("net_issuance", AMOUNT),
    ("mint_event_count", LongType()),
    ("burn_event_count", LongType()),
)
SHARE_MART = _schema(
    ("block_date", DateType()),
    ("stablecoin_transfer_count", LongType()),
    ("stablecoin_transaction_count", LongType()),
    ("stablecoin_active_wallet_count", LongType()),
    ("stablecoin_quantity_transferred", AMOUNT),
    ("network_transaction_count", LongType()),
    ("share_of_network_transactions", DoubleType()),
)
WALLET_MART = _schema(
    ("asset_name", StringType()),
    ("asset_symbol", StringType()),
    ("issuer", StringType()),
    ("wallet_address", StringType()),
    ("first_seen_at", TimestampType()),
    ("last_seen_at", TimestampType()),
    ("transaction_count", LongType()),
    ("gross_inflow", AMOUNT),
    ("gross_outflow", AMOUNT),
    ("net_flow", AMOUNT),
    ("active_days", LongType()),
    ("is_contract", BooleanType()),
)
