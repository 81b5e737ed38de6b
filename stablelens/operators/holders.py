"""All-history holder balances of one tracked asset, its largest holders, and supply by day.

Unlike the wallet mart, which covers the lookback window, a balance sums every
transfer ever delivered: late rows, rows without a time and repeated rows all
count. The zero address and a NULL address are accounts like any other, so
with no unknown quantity the balances of an asset add up to zero.

Scale: transfers of the asset are split into a credit and a debit leg in one
scan and summed per account. Sums combine map-side, so an exchange wallet that
appears in a tenth of all rows costs one partial row per task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stablelens.functions.amounts import RAW, ZERO_ADDRESS, to_tokens, zero_raw
from stablelens.operators.common import broadcast_if_small
from stablelens.operators.ledger import distinct_events, with_block_times
from stablelens.operators.marts import is_real_wallet, priced_registry, tracked_transfer_units, wallet_leg_units
from stablelens.operators.staging import stage_token_transfers


def asset_contracts(assets: DataFrame, symbol: str) -> DataFrame:
    """Staged registry rows (with the units18 factor) whose symbol is ``symbol``."""
    return priced_registry(assets.where(F.col("asset_symbol") == F.upper(F.lit(symbol))))


def holder_legs(raw_transfers: DataFrame, assets: DataFrame, symbol: str) -> DataFrame:
    """Credit and debit legs ``(block_date, account, credit_units, debit_units)`` over all history."""
    staged = stage_token_transfers(raw_transfers, lookback_days=None)
    contracts = broadcast_if_small(asset_contracts(assets, symbol))
    joined = staged.join(contracts, staged["token_address"] == contracts["contract_address"], "inner")
    units = F.when(joined["quantity_raw"] <= joined["_limit"], joined["quantity_raw"] * joined["_scale"]).cast(RAW)
    legs = F.array(
        F.struct(F.col("to_address").alias("account"), units.alias("credit_units"), zero_raw().alias("debit_units")),
        F.struct(F.col("from_address").alias("account"), zero_raw().alias("credit_units"), units.alias("debit_units")),
    )
    return joined.select("block_date", F.inline(legs))


def balances_from_legs(legs: DataFrame) -> DataFrame:
    """``balance = credits - debits``; NULL only when one side has no known amount."""
    sums = legs.groupBy("account").agg(
        F.try_sum("credit_units").cast(RAW).alias("_in"),
        F.try_sum("debit_units").cast(RAW).alias("_out"),
    )
    return sums.select("account", to_tokens((F.col("_in") - F.col("_out")).cast(RAW)).alias("balance"))


def holder_balances(raw_transfers: DataFrame, assets: DataFrame, symbol: str) -> DataFrame:
    """Balance of every account in the asset(s) with ``symbol``, over all history.

    ``raw_transfers`` is the raw token transfer table; ``assets`` the staged
    registry. Amounts are exact ``decimal(38,18)``.
    """
    return balances_from_legs(holder_legs(raw_transfers, assets, symbol))


def top_holders(balances: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest balances, NULL last, ties by account (NULL last)."""
    return balances.orderBy(F.col("balance").desc_nulls_last(), F.col("account").asc_nulls_last()).limit(k)


def asset_supply_by_day(raw_transfers: DataFrame, blocks: DataFrame, assets: DataFrame) -> DataFrame:
    """Circulating supply of every tracked asset at the end of each day, over all history.

    Per asset and UTC day, ``net_issuance`` is minted minus burned (a transfer
    from the zero address mints, one to it burns, a zero-to-zero row does
    both); unknown amounts add nothing. ``circulating_supply`` is the running
    sum of ``net_issuance`` over the asset's days up to that one, so it counts
    from the first delivered transfer: for data that starts after an asset's
    launch it is the supply change since then. An event
    delivered more than once, equal in transaction hash and log index, counts once. A transfer
    without a time takes that of its block in ``blocks``; one whose block is missing too is left out. Days are aggregated
    first (map-side), so the running sum only orders one row per asset and day.
    """
    events = with_block_times(distinct_events(raw_transfers), blocks).where(F.col("block_timestamp").isNotNull())
    staged = stage_token_transfers(events, lookback_days=None)
    tracked = tracked_transfer_units(staged, assets)
    minted = F.when(F.col("from_address") == F.lit(ZERO_ADDRESS), F.col("units18"))
    burned = F.when(F.col("to_address") == F.lit(ZERO_ADDRESS), F.col("units18"))
    keys = ["asset_name", "asset_symbol", "issuer"]
    daily = tracked.groupBy("block_date", *keys).agg(
        F.coalesce(F.try_sum(minted), zero_raw()).cast(RAW).alias("_minted"),
        F.coalesce(F.try_sum(burned), zero_raw()).cast(RAW).alias("_burned"),
    ).withColumn("_net", (F.col("_minted") - F.col("_burned")).cast(RAW))
    running = Window.partitionBy(*keys).orderBy("block_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "block_date", *keys,
        to_tokens(F.col("_net")).alias("net_issuance"),
        to_tokens(F.try_sum("_net").over(running).cast(RAW)).alias("circulating_supply"),
    )


def holder_balance_history(raw_transfers: DataFrame, blocks: DataFrame, assets: DataFrame, symbol: str) -> DataFrame:
    """Every account's balance at the end of each day on which it sent or received the asset.

    The balance holds from ``block_date`` through ``valid_to``: the day before the account's next row or, on its last, the
    asset's latest day. A transfer without a time takes its block's day, and the asset's latest day if that is unknown too.
    Each account's last balance is that of :func:`holder_balances`. Legs are summed by account and day, map-side,
    so the running sum orders at most one row per day of an account.
    """
    legs = holder_legs(with_block_times(raw_transfers, blocks), assets, symbol)
    latest = legs.agg(F.max("block_date")).scalar()
    side = lambda c: [F.try_sum(c).cast(RAW).alias(c), (F.count(c) > 0).alias(f"_{c}")]
    daily = legs.groupBy("account", F.coalesce("block_date", latest).alias("block_date")).agg(*side("credit_units"), *side("debit_units"))
    by_day = Window.partitionBy("account").orderBy("block_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    # A day's sum that is too large to hold makes every later balance unknown.
    held = lambda c: F.when(~F.bool_or(F.col(f"_{c}") & F.col(c).isNull()).over(so_far), F.try_sum(c).over(so_far)).cast(RAW)
    return daily.select(
        "account", "block_date",
        to_tokens((held("credit_units") - held("debit_units")).cast(RAW)).alias("balance"),
        F.coalesce(F.date_sub(F.lead("block_date").over(by_day), 1), latest).alias("valid_to"),
    )


def holder_concentration(raw_transfers: DataFrame, assets: DataFrame, top: int = 10) -> DataFrame:
    """Per asset symbol: holders, what they hold, the share of the ``top`` largest and the sum of squared shares.

    A holder is an account with a balance above 0, the zero address aside. The largest balances are picked within tasks before
    they meet, so a token with very many holders is never sorted in one task.
    """
    legs = wallet_leg_units(tracked_transfer_units(stage_token_transfers(raw_transfers, lookback_days=None), assets))
    balances = legs.where(is_real_wallet(F.col("wallet_address"))).groupBy("asset_symbol", "wallet_address").agg(
        (F.try_sum("inflow_units").cast(RAW) - F.try_sum("outflow_units").cast(RAW)).cast(RAW).alias("units")).where("units > 0")
    number = F.col("units").cast("double")
    totals = balances.groupBy("asset_symbol").agg(
        F.count("*").alias("holder_count"), F.try_sum("units").cast(RAW).alias("_held"), F.sum(number).alias("_total"), F.sum(number * number).alias("_squares"))
    largest = Window.partitionBy("asset_symbol").orderBy(F.col("units").desc())
    leading = balances.withColumn("_rank", F.row_number().over(largest)).where(F.col("_rank") <= top).groupBy("asset_symbol").agg(
        F.sum(number).alias("_top"))
    share = F.when(F.col("holder_count") <= top, F.lit(1.0)).otherwise(F.col("_top") / F.col("_total"))
    index = F.greatest(F.least(F.col("_squares") / (F.col("_total") * F.col("_total")), F.lit(1.0)), F.lit(1.0) / F.col("holder_count"))
    return totals.join(leading, "asset_symbol").select(
        "asset_symbol", "holder_count", to_tokens(F.col("_held")).alias("held_total"), share.alias("top10_share"), index.alias("concentration_index"))
