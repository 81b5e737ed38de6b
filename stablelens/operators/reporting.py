"""Dashboard calculations over the four marts: coercion, scoping, series and KPIs.

Marts keep NULLs; reports read a NULL number as 0. :func:`coerce_marts` is the
one place where that happens, so every report sees the same numbers.

All inputs here are daily marts (one row per day, or per day and asset), whose
size grows with the number of days and assets, not with the chain tables.
Trailing means use a distributed top-k of the newest rows rather than a window
over the whole mart.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stablelens.operators.common import nulls_as_zero, union_all
from stablelens.operators.marts import daily_network_share
from stablelens.operators.rankings import filter_wallet_segment, wallet_type_mix

PRIOR_ROWS = 7

NETWORK_NUMBERS = (
    "block_count", "transaction_count", "active_senders", "active_receivers", "successful_transaction_count",
    "total_gas_used", "total_gas_paid_eth", "avg_base_fee_gwei",
)
FLOW_NUMBERS = (
    "transfer_count", "transaction_count", "active_wallet_count", "quantity_transferred", "minted_quantity",
    "burned_quantity", "net_issuance", "mint_event_count", "burn_event_count",
)
SHARE_NUMBERS = (
    "stablecoin_transfer_count", "stablecoin_transaction_count", "stablecoin_active_wallet_count",
    "stablecoin_quantity_transferred", "network_transaction_count", "share_of_network_transactions",
)
WALLET_NUMBERS = ("transaction_count", "gross_inflow", "gross_outflow", "net_flow", "active_days")

SHARE_COLUMNS = (
    "block_date", "stablecoin_transfer_count", "stablecoin_transaction_count", "stablecoin_active_wallet_count",
    "stablecoin_quantity_transferred", "network_transaction_count", "share_of_network_transactions",
)

FLOW_MEASURES = ("quantity_transferred", "net_issuance", "transfer_count")
ISSUANCE_MEASURES = ("minted_quantity", "burned_quantity", "net_issuance")


@dataclass(frozen=True)
class MartSet:
    """The four marts as DataFrames."""

    network: DataFrame
    flows: DataFrame
    share: DataFrame
    wallets: DataFrame


def coerce_marts(marts: MartSet) -> MartSet:
    """NULL numbers become 0 and a NULL contract flag becomes false, types unchanged."""
    wallets = nulls_as_zero(marts.wallets, WALLET_NUMBERS)
    if "is_contract" in wallets.columns:
        wallets = wallets.withColumn("is_contract", F.coalesce(F.col("is_contract"), F.lit(False)))
    return MartSet(
        network=nulls_as_zero(marts.network, NETWORK_NUMBERS),
        flows=nulls_as_zero(marts.flows, FLOW_NUMBERS),
        share=nulls_as_zero(marts.share, SHARE_NUMBERS),
        wallets=wallets,
    )


# ---------------------------------------------------------------- filters


def filter_dates(marts: MartSet, start: dt.date | None, end: dt.date | None) -> MartSet:
    """Inclusive date range on network, flows and share; wallets have no date and are kept."""

    def keep(df: DataFrame) -> DataFrame:
        cond = F.lit(True)
        if start is not None:
            cond = cond & (F.col("block_date") >= F.lit(start))
        if end is not None:
            cond = cond & (F.col("block_date") <= F.lit(end))
        return df.where(cond)

    return replace(marts, network=keep(marts.network), flows=keep(marts.flows), share=keep(marts.share))


def filter_assets(marts: MartSet, symbols: Sequence[str]) -> MartSet:
    """Chosen symbols in flows and wallets; an empty choice keeps every symbol."""
    if not symbols:
        return marts
    chosen = [s.upper() for s in symbols]
    return replace(
        marts,
        flows=marts.flows.where(F.col("asset_symbol").isin(chosen)),
        wallets=marts.wallets.where(F.col("asset_symbol").isin(chosen)),
    )


def symbols_present(flows: DataFrame) -> list[str]:
    """Sorted distinct non-NULL symbols of a flows mart (at most one per registry row)."""
    rows = flows.where(F.col("asset_symbol").isNotNull()).select("asset_symbol").distinct().collect()
    return sorted(r[0] for r in rows)


# ---------------------------------------------------------------- subset share


def estimated_subset_share(flows: DataFrame, network: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Share for chosen symbols summed from per-asset flow rows, over every network day.

    Per-asset distinct counts are added, so a transaction or wallet that
    touches two chosen assets counts twice; :func:`exact_subset_share` counts
    it once. Inputs are coerced marts; a day without chosen flows gives 0.
    """
    chosen = [s.upper() for s in symbols]
    per_day = (
        flows.where(F.col("asset_symbol").isin(chosen))
        .groupBy("block_date")
        .agg(
            F.sum("transfer_count").alias("stablecoin_transfer_count"),
            F.sum("transaction_count").alias("stablecoin_transaction_count"),
            F.sum("active_wallet_count").alias("stablecoin_active_wallet_count"),
            F.sum("quantity_transferred").alias("stablecoin_quantity_transferred"),
        )
    )
    days = network.select("block_date", F.col("transaction_count").alias("network_transaction_count"))
    joined = days.join(per_day, "block_date", "left")
    zero_amount = F.lit(0).cast(flows.schema["quantity_transferred"].dataType)
    tx = F.coalesce(F.col("stablecoin_transaction_count"), F.lit(0)).cast("bigint")
    return joined.select(
        "block_date",
        F.coalesce(F.col("network_transaction_count"), F.lit(0)).cast("bigint").alias("network_transaction_count"),
        F.coalesce(F.col("stablecoin_transfer_count"), F.lit(0)).cast("bigint").alias("stablecoin_transfer_count"),
        tx.alias("stablecoin_transaction_count"),
        F.coalesce(F.col("stablecoin_active_wallet_count"), F.lit(0)).cast("bigint")
        .alias("stablecoin_active_wallet_count"),
        F.coalesce(F.col("stablecoin_quantity_transferred"), zero_amount)
        .cast(flows.schema["quantity_transferred"].dataType).alias("stablecoin_quantity_transferred"),
        F.coalesce(F.try_divide(tx.cast("double"), F.col("network_transaction_count").cast("double")), F.lit(0.0))
        .alias("share_of_network_transactions"),
    )


def exact_subset_share(tracked_units: DataFrame, network: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """The share mart computed on the chosen symbols' transfers only."""
    chosen = [s.upper() for s in symbols]
    return daily_network_share(tracked_units.where(F.col("asset_symbol").isin(chosen)), network)


# ---------------------------------------------------------------- scope


@dataclass(frozen=True)
class ScopedReport:
    """Marts narrowed to a dashboard scope, with the share table to show."""

    network: DataFrame
    flows: DataFrame
    share: DataFrame
    wallets: DataFrame
    share_is_estimated: bool


def scope_report(
    marts: MartSet,
    start: dt.date | None = None,
    end: dt.date | None = None,
    symbols: Sequence[str] = (),
    segment: str = "All",
) -> ScopedReport:
    """Filter coerced marts by dates, symbols and wallet segment.

    When the chosen symbols differ from every symbol of the unfiltered flows,
    the share table is :func:`estimated_subset_share` over the network days in
    range and ``share_is_estimated`` is true.
    """
    everything = symbols_present(marts.flows)
    chosen = sorted({s.upper() for s in symbols}) if symbols else everything
    estimated = chosen != everything
    dated = filter_dates(marts, start, end)
    narrowed = filter_assets(dated, chosen if symbols else ())
    if estimated:
        share = estimated_subset_share(narrowed.flows, dated.network, chosen).select(*SHARE_COLUMNS)
    else:
        share = dated.share.select(*SHARE_COLUMNS)
    return ScopedReport(
        network=dated.network,
        flows=narrowed.flows,
        share=share.withColumn("share_is_estimated", F.lit(estimated)),
        wallets=filter_wallet_segment(narrowed.wallets, segment),
        share_is_estimated=estimated,
    )


# ---------------------------------------------------------------- series


def network_trend(share: DataFrame, network: DataFrame) -> DataFrame:
    """Share rows beside the same day's network transactions and fees, oldest first."""
    day = network.select("block_date", "transaction_count", "total_gas_paid_eth")
    return share.join(day, "block_date", "left").select(*share.columns, "transaction_count", "total_gas_paid_eth") \
        .orderBy("block_date")


def asset_metric_series(flows: DataFrame, measure: str = "quantity_transferred", symbol: str | None = None) -> DataFrame:
    """One flow measure per day and asset (NULL read as 0), oldest first."""
    if measure not in FLOW_MEASURES:
        raise ValueError(f"measure must be one of {FLOW_MEASURES}")
    rows = flows if symbol is None else flows.where(F.col("asset_symbol") == F.upper(F.lit(symbol)))
    dtype = flows.schema[measure].dataType
    return rows.select(
        "block_date", "asset_name", "asset_symbol",
        F.coalesce(F.col(measure), F.lit(0).cast(dtype)).alias(measure),
    ).orderBy("block_date", "asset_symbol", "asset_name")


def issuance_long(flows: DataFrame, symbol: str) -> DataFrame:
    """One symbol's minted, burned and net issuance as ``(block_date, metric, amount)`` rows."""
    rows = flows.where(F.col("asset_symbol") == F.upper(F.lit(symbol))).select("block_date", *ISSUANCE_MEASURES)
    return rows.unpivot("block_date", list(ISSUANCE_MEASURES), "metric", "amount")


def report_coverage(marts: MartSet) -> DataFrame:
    """One row: flow date range, symbols present, latest share date and which marts are empty.

    The four marts are tagged and unioned, and one aggregate reads them all.
    """
    def tagged(df: DataFrame, mart: str, date: bool, symbol: bool) -> DataFrame:
        return df.select(
            F.lit(mart).alias("_mart"),
            (F.col("block_date") if date else F.lit(None).cast("date")).alias("block_date"),
            (F.col("asset_symbol") if symbol else F.lit(None).cast("string")).alias("asset_symbol"),
        )

    rows = union_all([
        tagged(marts.flows, "flows", True, True), tagged(marts.share, "share", True, False),
        tagged(marts.network, "network", False, False), tagged(marts.wallets, "wallets", False, False),
    ])
    is_flow, is_share = F.col("_mart") == "flows", F.col("_mart") == "share"
    return rows.agg(
        F.min(F.when(is_flow, F.col("block_date"))).alias("first_flow_date"),
        F.max(F.when(is_flow, F.col("block_date"))).alias("last_flow_date"),
        F.sort_array(F.collect_set(F.when(is_flow, F.col("asset_symbol")))).alias("symbols"),
        F.max(F.when(is_share, F.col("block_date"))).alias("latest_share_date"),
        *[(F.count_if(F.col("_mart") == m) == 0).alias(f"{m}_empty") for m in ("network", "flows", "share", "wallets")],
    )


# ---------------------------------------------------------------- trailing KPIs


def _newest_rows(df: DataFrame, values: dict[str, Column], n: int) -> DataFrame:
    """The newest ``n + 1`` rows as one struct column ``row``: the date, then ``values`` as doubles."""
    top = df.orderBy(F.col("block_date").desc()).limit(n + 1)
    return top.select(F.struct(F.col("block_date"), *[v.cast("double").alias(k) for k, v in values.items()])
                      .alias("row"))


def _latest_rows(df: DataFrame, values: dict[str, Column], n: int) -> DataFrame:
    """One row holding ``rows``: the newest ``n + 1`` rows' values as doubles, newest first."""
    return _newest_rows(df, values, n).agg(F.sort_array(F.collect_list("row"), asc=False).alias("rows"))


def _kpi(rows: Column, field: str, n: int) -> tuple[Column, Column]:
    latest = F.coalesce(F.get(rows, 0)[field], F.lit(0.0))
    prior = F.slice(rows, 2, n)
    total = F.aggregate(prior, F.lit(0.0), lambda acc, r: acc + F.coalesce(r[field], F.lit(0.0)))
    prior_avg = F.coalesce(F.try_divide(total, F.size(prior).cast("double")), F.lit(0.0))
    return latest, prior_avg


def latest_vs_prior(df: DataFrame, columns: dict[str, str], n: int = PRIOR_ROWS) -> DataFrame:
    """``(kpi, latest, prior_avg, delta)`` per column: newest row against up to ``n`` earlier rows.

    ``columns`` maps a KPI name to a column of ``df``. Earlier rows are taken
    whatever their dates, so gaps are not filled. With no earlier row the mean
    is 0; with no rows at all every figure is 0. NULL values count as 0.
    """
    packed = _latest_rows(df, {kpi: F.col(col) for kpi, col in columns.items()}, n)
    entries = []
    for kpi in columns:
        latest, prior_avg = _kpi(F.col("rows"), kpi, n)
        entries.append(
            F.struct(F.lit(kpi).alias("kpi"), latest.alias("latest"), prior_avg.alias("prior_avg"),
                     (latest - prior_avg).alias("delta"))
        )
    return packed.select(F.inline(F.array(*entries)))


NETWORK_KPIS = {"transaction_count": "transaction_count", "total_gas_paid_eth": "total_gas_paid_eth"}


def latest_vs_prior_network(network: DataFrame) -> DataFrame:
    """Newest network day's transactions and fees against up to seven earlier rows."""
    return latest_vs_prior(network, NETWORK_KPIS)


def overview_kpis(network: DataFrame, share: DataFrame) -> DataFrame:
    """Network transactions, share, volume and active wallets, newest against prior rows."""
    return union_all([
        latest_vs_prior(network, {"network_transactions": "transaction_count"}),
        latest_vs_prior(share, {
            "stablecoin_share": "share_of_network_transactions",
            "stablecoin_volume": "stablecoin_quantity_transferred",
            "active_wallets": "stablecoin_active_wallet_count",
        }),
    ])


def asset_snapshot(flows: DataFrame, n: int = PRIOR_ROWS) -> DataFrame:
    """Each symbol's newest flow row, with the mean active wallets of its ``n`` earlier rows.

    The window is partitioned by symbol and keeps ``n + 1`` rows per symbol, so
    Spark limits each group before sorting it.
    """
    order = Window.partitionBy("asset_symbol").orderBy(F.col("block_date").desc(), F.col("asset_name").asc())
    ranked = flows.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= n + 1)
    wallets = F.coalesce(F.col("active_wallet_count"), F.lit(0)).cast("double")
    snap = ranked.groupBy("asset_symbol").agg(
        F.min_by(F.struct(
            "block_date", "issuer", "quantity_transferred", "net_issuance", "minted_quantity", "burned_quantity",
            "active_wallet_count", "transfer_count",
        ), F.col("_rn")).alias("latest"),
        F.sum(F.when(F.col("_rn") > 1, wallets)).alias("_prior_sum"),
        F.count_if(F.col("_rn") > 1).alias("_prior_n"),
    )
    return snap.select(
        "asset_symbol", "latest.block_date", "latest.issuer", "latest.quantity_transferred", "latest.net_issuance",
        "latest.minted_quantity", "latest.burned_quantity", "latest.active_wallet_count", "latest.transfer_count",
        F.coalesce(F.try_divide(F.col("_prior_sum"), F.col("_prior_n").cast("double")), F.lit(0.0))
        .alias("prior_avg_active_wallets"),
    )


def latest_report_day(share: DataFrame, network: DataFrame) -> DataFrame:
    """One row, ``latest_day``: newest share date, or newest network date when share is empty."""
    days = share.select(F.lit(True).alias("_share"), "block_date").unionByName(
        network.select(F.lit(False).alias("_share"), "block_date"))
    return days.agg(F.coalesce(F.max(F.when(F.col("_share"), F.col("block_date"))),
                               F.max(F.when(~F.col("_share"), F.col("block_date")))).alias("latest_day"))


def latest_day_highlights(flows: DataFrame, share: DataFrame, network: DataFrame) -> DataFrame:
    """Per-asset volume, net issuance and wallets on the latest reported day (coerced marts)."""
    day = F.broadcast(latest_report_day(share, network))
    rows = flows.join(day, flows["block_date"] == day["latest_day"], "left_semi")
    return rows.select(
        "asset_symbol", "issuer",
        F.coalesce(F.col("quantity_transferred").cast("double"), F.lit(0.0)).alias("quantity_transferred"),
        F.coalesce(F.col("net_issuance").cast("double"), F.lit(0.0)).alias("net_issuance"),
        F.coalesce(F.col("active_wallet_count"), F.lit(0)).cast("bigint").alias("active_wallet_count"),
    )


ASSET_FIGURES = ("quantity_transferred", "net_issuance", "minted_quantity", "burned_quantity", "active_wallet_count", "transfer_count",
                 "prior_avg_active_wallets")


def dashboard_figures(marts: MartSet) -> DataFrame:
    """The dashboard's headline figures as rows of ``(section, item, measure, figure)``, from the four marts alone."""
    marts = coerce_marts(marts)

    def figures(section: str, rows: DataFrame, item: str, measures: Sequence[str]) -> DataFrame:
        entries = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("figure")) for m in measures]
        return rows.select(F.lit(section).alias("section"), F.col(item).alias("item"), F.inline(F.array(*entries)))

    return union_all([
        figures("overview", overview_kpis(marts.network, marts.share), "kpi", ("latest", "prior_avg", "delta")),
        figures("assets", asset_snapshot(marts.flows), "asset_symbol", ASSET_FIGURES),
        figures("wallets", wallet_type_mix(marts.wallets), "segment", ("wallet_count",)),
    ])
