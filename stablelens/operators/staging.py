"""Staging: type, normalise and window the raw chain tables.

Addresses and token contracts are lower-cased; transaction hashes keep their
letter case, so the receipt match stays case-sensitive. Big numbers are read
with :func:`~stablelens.functions.amounts.whole_number`, which never raises.
Blocks, transactions and transfers keep only rows whose UTC date is on or after
``as_of - lookback_days`` (no upper bound, so later rows stay); receipts and
accounts keep all history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stablelens.functions.amounts import whole_number
from stablelens.functions.dates import lookback_start, start_of_day_utc, utc_date
from stablelens.sources.chain import usable_decimals

DEFAULT_LOOKBACK_DAYS = 30


def within_lookback(
    df: DataFrame,
    as_of: dt.date | str | None = None,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    ts_column: str = "block_timestamp",
) -> DataFrame:
    """Rows whose UTC date is on or after ``as_of - lookback_days``.

    The bound is a timestamp literal at midnight UTC, so the comparison reaches
    the Parquet scan as a pushed filter. NULL times are dropped; rows are not
    altered. ``as_of`` defaults to today in UTC.
    """
    bound = start_of_day_utc(lookback_start(as_of, lookback_days))
    return df.where(F.col(ts_column) >= F.lit(bound))


def stage_blocks(raw: DataFrame, as_of=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    return within_lookback(raw, as_of, lookback_days).select(
        F.col("block_number").cast("bigint").alias("block_number"),
        F.col("block_timestamp"),
        utc_date(F.col("block_timestamp")).alias("block_date"),
        whole_number(F.col("base_fee_per_gas")).alias("base_fee_per_gas_wei"),
    )


def stage_transactions(raw: DataFrame, as_of=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    return within_lookback(raw, as_of, lookback_days).select(
        F.col("block_number").cast("bigint").alias("block_number"),
        F.col("transaction_hash"),
        F.lower("from_address").alias("from_address"),
        F.lower("to_address").alias("to_address"),
        F.col("block_timestamp"),
        utc_date(F.col("block_timestamp")).alias("block_date"),
        whole_number(F.col("value")).alias("value_wei"),
    )


def stage_receipts(raw: DataFrame) -> DataFrame:
    """All receipts, typed. No date window: receipts carry no time."""
    return raw.select(
        F.col("block_number").cast("bigint").alias("block_number"),
        F.col("transaction_hash"),
        whole_number(F.col("gas_used")).alias("gas_used"),
        whole_number(F.col("effective_gas_price")).alias("effective_gas_price_wei"),
        F.col("status").cast("bigint").alias("tx_status"),
    )


def stage_token_transfers(
    raw: DataFrame, as_of=None, lookback_days: int | None = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Typed transfers. ``lookback_days=None`` keeps all history, NULL times included."""
    windowed = raw if lookback_days is None else within_lookback(raw, as_of, lookback_days)
    return windowed.select(
        F.col("transaction_hash"),
        F.col("block_timestamp"),
        utc_date(F.col("block_timestamp")).alias("block_date"),
        F.lower("address").alias("token_address"),
        F.lower("from_address").alias("from_address"),
        F.lower("to_address").alias("to_address"),
        whole_number(F.col("quantity")).alias("quantity_raw"),
    )


def stage_accounts(raw: DataFrame) -> DataFrame:
    """Every account row with a lower-cased address; duplicates are kept."""
    return raw.select(
        F.lower("address").alias("address"),
        F.col("is_contract").cast("boolean").alias("is_contract"),
    )


def stage_assets(registry: DataFrame) -> DataFrame:
    """Normalised registry rows whose decimals allow exact amounts."""
    return registry.where(usable_decimals(F.col("decimals"))).select(
        F.lower("contract_address").alias("contract_address"),
        F.col("asset_name"),
        F.upper("asset_symbol").alias("asset_symbol"),
        F.lower("asset_type").alias("asset_type"),
        F.lower("chain").alias("chain"),
        F.col("issuer"),
        F.col("decimals").cast("bigint").alias("decimals"),
    )
