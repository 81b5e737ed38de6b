"""Exports, top-k lists and rankings over the marts.

Every order ends in the table's full key, so a top-k list is the same on every
engine and every run. ``orderBy(...).limit(k)`` plans as a distributed top-k
(each task keeps its own k rows), so no ranking sorts a whole mart in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WALLET_TIES = ("asset_symbol", "asset_name", "issuer", "wallet_address")

SEGMENTS = ("All", "Contracts", "EOAs")
RANK_MEASURES = ("net_flow", "gross_inflow", "gross_outflow", "transaction_count")

WALLET_EXPORT_LIMIT = 100
MINT_BURN_LIMIT = 100
CONCENTRATION_LIMIT = 50
REVIEW_LIMIT = 5


def _asc(names) -> list[Column]:
    return [F.col(n).asc() for n in names]


def export_network(network: DataFrame) -> DataFrame:
    """Every network day, newest first."""
    return network.orderBy(F.col("block_date").desc())


def export_flows(flows: DataFrame) -> DataFrame:
    """Every flow row, newest day first, then by symbol, name and issuer (NULL first)."""
    return flows.orderBy(
        F.col("block_date").desc(), F.col("asset_symbol").asc(), F.col("asset_name").asc(),
        F.col("issuer").asc_nulls_first(),
    )


def export_share(share: DataFrame) -> DataFrame:
    """Every share day, newest first."""
    return share.orderBy(F.col("block_date").desc())


def mart_exports(marts) -> dict[str, DataFrame]:
    """The four exports of a mart set, keyed ``network``, ``flows``, ``share`` and ``wallets``."""
    return {
        "network": export_network(marts.network),
        "flows": export_flows(marts.flows),
        "share": export_share(marts.share),
        "wallets": export_wallets(marts.wallets),
    }


def export_wallets(wallets: DataFrame, k: int = WALLET_EXPORT_LIMIT) -> DataFrame:
    """The ``k`` rows with the largest absolute net flow, then most transactions."""
    return wallets.orderBy(
        F.abs("net_flow").desc_nulls_last(), F.col("transaction_count").desc(), *_asc(WALLET_TIES)
    ).limit(k)


def mint_burn_days(flows: DataFrame, k: int = MINT_BURN_LIMIT) -> DataFrame:
    """Newest flow rows with a mint or burn, largest absolute net issuance first within a day."""
    return (
        flows.where((F.col("mint_event_count") > 0) | (F.col("burn_event_count") > 0))
        .orderBy(
            F.col("block_date").desc(), F.abs("net_issuance").desc_nulls_last(),
            *_asc(("asset_symbol", "asset_name", "issuer")),
        )
        .limit(k)
        .select(
            "block_date", "asset_symbol", "issuer", "minted_quantity", "burned_quantity", "net_issuance",
            "mint_event_count", "burn_event_count",
        )
    )


def wallet_concentration(wallets: DataFrame, k: int = CONCENTRATION_LIMIT) -> DataFrame:
    """The ``k`` wallets with the largest absolute net flow."""
    return (
        wallets.orderBy(F.abs("net_flow").desc_nulls_last(), *_asc(WALLET_TIES))
        .limit(k)
        .select(
            "asset_symbol", "wallet_address", "issuer", "gross_inflow", "gross_outflow", "net_flow",
            "transaction_count", "is_contract",
        )
    )


def filter_wallet_segment(wallets: DataFrame, segment: str = "All") -> DataFrame:
    """``All`` wallets, ``Contracts`` only, or ``EOAs`` (non-contract accounts) only."""
    if segment == "All":
        return wallets
    if segment == "Contracts":
        return wallets.where(F.col("is_contract"))
    if segment == "EOAs":
        return wallets.where(~F.col("is_contract"))
    raise ValueError(f"segment must be one of {SEGMENTS}, not {segment!r}")


def rank_wallets(
    wallets: DataFrame, measure: str = "net_flow", segment: str = "All", k: int = 25
) -> DataFrame:
    """Top ``k`` wallets of a segment by a measure; ``net_flow`` ranks by its absolute value."""
    if measure not in RANK_MEASURES:
        raise ValueError(f"measure must be one of {RANK_MEASURES}, not {measure!r}")
    if not 1 <= k:
        raise ValueError("k must be positive")
    key = F.abs("net_flow") if measure == "net_flow" else F.col(measure)
    return (
        filter_wallet_segment(wallets, segment)
        .orderBy(key.desc_nulls_last(), *_asc(WALLET_TIES))
        .limit(k)
        .select(
            "asset_symbol", "issuer", "wallet_address", "transaction_count", "gross_inflow", "gross_outflow",
            "net_flow", "active_days", "is_contract",
        )
    )


def latest_asset_rows(flows: DataFrame, symbol: str, k: int = 20) -> DataFrame:
    """One symbol's ``k`` newest flow rows."""
    return (
        flows.where(F.col("asset_symbol") == F.upper(F.lit(symbol)))
        .orderBy(F.col("block_date").desc(), F.col("asset_name").asc(), F.col("issuer").asc())
        .limit(k)
    )


def wallets_to_review(wallets: DataFrame, order: str = "absolute", k: int = REVIEW_LIMIT) -> DataFrame:
    """``k`` wallets for review, by absolute (default) or signed net flow, then most transactions."""
    if order == "absolute":
        key = F.abs("net_flow")
    elif order == "signed":
        key = F.col("net_flow")
    else:
        raise ValueError("order must be 'absolute' or 'signed'")
    return (
        wallets.orderBy(
            key.desc_nulls_last(), F.col("transaction_count").desc(),
            *_asc(("asset_symbol", "wallet_address", "asset_name", "issuer")),
        )
        .limit(k)
        .select(
            "asset_symbol", "wallet_address", "issuer", F.col("net_flow").cast("double").alias("net_flow"),
            "transaction_count",
        )
    )


def wallet_type_mix(wallets: DataFrame) -> DataFrame:
    """Distinct wallets that are contracts and that are not; an address in two assets counts once."""
    segment = F.when(F.col("is_contract"), F.lit("Contracts")).when(~F.col("is_contract"), F.lit("EOAs"))
    return (
        wallets.select(segment.alias("segment"), "wallet_address")
        .where(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(F.count_distinct("wallet_address").alias("wallet_count"))
    )
