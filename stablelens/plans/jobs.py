"""Ready-to-run jobs: each takes a session and a folder of input tables.

The folder holds the five chain tables and the registry as
``<name>.parquet``. ``as_of`` defaults to the UTC date of the newest delivered
block, the day a snapshot of the chain reports on, and the lookback to 30
days. Jobs that write (published marts, staged tables, exports, brief files,
stream state) do so below the session's checkpoint folder, in a folder named
after the job and the input folder, so a rerun resumes or replaces its own
output and nothing else.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stablelens import schemas
from stablelens.operators import anomalies as an
from stablelens.operators import approx as ap
from stablelens.operators import brief as br
from stablelens.operators import graph as gr
from stablelens.operators import holders as ho
from stablelens.operators import ledger as lg
from stablelens.operators import marts as m
from stablelens.operators import quality as q
from stablelens.operators import rankings as rk
from stablelens.operators import reporting as rp
from stablelens.operators import staging as st
from stablelens.plans import refresh as rf
from stablelens.plans.build import build_marts, newest_block_date, read_inputs, stage_inputs
from stablelens.session import checkpoint_dir, job_folder
from stablelens.sources import chain as ch
from stablelens.sources import exports as ex
from stablelens.sources import mart_store as ms
from stablelens.streaming import jobs as sj
from stablelens.streaming.receipt_alerts import stream_missing_receipt_alerts as stream_alerts
from stablelens.streaming.sessions import stream_wallet_sessions as stream_sessions

LOOKBACK_DAYS = 30
SCOPE_START = dt.date(2024, 3, 20)
SCOPE_END = dt.date(2024, 4, 10)
SCOPE_SYMBOLS = ("CVD", "HLD")
SCOPE_SEGMENT = "EOAs"


# ---------------------------------------------------------------- helpers


def _folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """This job's folder for this input folder."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{job_folder(spark, job)}/{key}"


def _snapshot_day(chain) -> dt.date:
    day = newest_block_date(chain.blocks)
    return day if day is not None else dt.datetime.now(dt.timezone.utc).date()


def _as_of(chain, as_of) -> dt.date:
    return _snapshot_day(chain) if as_of is None else as_of


def _staged(spark: SparkSession, data_dir: str, as_of=None, lookback_days: int = LOOKBACK_DAYS):
    chain, registry = read_inputs(spark, data_dir)
    return stage_inputs(chain, registry, _as_of(chain, as_of), lookback_days)


def _marts(spark: SparkSession, data_dir: str, as_of=None, lookback_days: int = LOOKBACK_DAYS) -> rp.MartSet:
    return build_marts(_staged(spark, data_dir, as_of, lookback_days))


def _coerced(spark, data_dir, as_of=None, lookback_days=LOOKBACK_DAYS) -> rp.MartSet:
    return rp.coerce_marts(_marts(spark, data_dir, as_of, lookback_days))


def _count_rows(named: Sequence[tuple[str, DataFrame]], name_col: str) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(name_col), "row_count")
             for n, df in named]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# ---------------------------------------------------------------- sources and staging


def scan_chain_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every raw chain table, read with its declared schema."""
    chain, _ = read_inputs(spark, data_dir)
    return ch.scan_chain_tables(chain)


def load_asset_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows whose decimals allow exact amounts; the rest are logged as rejected."""
    _, registry = read_inputs(spark, data_dir)
    load = ch.load_asset_registry(registry)
    ch.report_rejected_registry_rows(load)
    return load.accepted


def within_lookback(spark: SparkSession, data_dir: str, as_of=None, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    chain, _ = read_inputs(spark, data_dir)
    return st.within_lookback(chain.token_transfers, _as_of(chain, as_of), lookback_days)


def stage_blocks(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return _staged(spark, data_dir, as_of, lookback_days).blocks


def stage_transactions(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return _staged(spark, data_dir, as_of, lookback_days).transactions


def stage_receipts(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return _staged(spark, data_dir, as_of, lookback_days).receipts


def stage_token_transfers(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return _staged(spark, data_dir, as_of, lookback_days).transfers


def stage_accounts(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return _staged(spark, data_dir, as_of, lookback_days).accounts


def stage_assets(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return _staged(spark, data_dir, as_of, lookback_days).assets


STAGED_TABLES = ("staged_blocks", "staged_transactions", "staged_receipts", "staged_transfers", "staged_accounts",
                 "staged_assets")


def stage_chain_tables(spark: SparkSession, data_dir: str, as_of=None, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Write the six staged tables, register them as views by name, and count their rows."""
    s = _staged(spark, data_dir, as_of, lookback_days)
    folder = _folder(spark, "staged", data_dir)
    frames = dict(zip(STAGED_TABLES, (s.blocks, s.transactions, s.receipts, s.transfers, s.accounts, s.assets)))
    written = []
    for name, df in frames.items():
        path = f"{folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        table = spark.read.parquet(path)
        table.createOrReplaceTempView(name)
        written.append((name, table))
    return _count_rows(written, "table_name")


# ---------------------------------------------------------------- joins and marts


def tracked_transfers(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    s = _staged(spark, data_dir, as_of, lookback_days)
    return m.tracked_transfers(s.transfers, s.assets)


def transactions_with_receipts(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    s = _staged(spark, data_dir, as_of, lookback_days)
    return m.transactions_with_receipts(s.transactions, s.receipts)


def contract_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    chain, _ = read_inputs(spark, data_dir)
    return m.contract_flags(chain.accounts)


def daily_transaction_stats(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    s = _staged(spark, data_dir, as_of, lookback_days)
    return m.daily_transaction_stats(m.transactions_with_receipts(s.transactions, s.receipts))


def daily_block_stats(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return m.daily_block_stats(_staged(spark, data_dir, as_of, lookback_days).blocks)


def daily_network_activity(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return _marts(spark, data_dir, as_of, lookback_days).network


def daily_asset_active_wallets(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return m.daily_asset_active_wallets(_staged(spark, data_dir, as_of, lookback_days).tracked_units())


def daily_active_wallets(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return m.daily_active_wallets(_staged(spark, data_dir, as_of, lookback_days).tracked_units())


def daily_asset_flows(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return _marts(spark, data_dir, as_of, lookback_days).flows


def daily_network_share(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return _marts(spark, data_dir, as_of, lookback_days).share


def wallet_legs(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return m.wallet_legs(_staged(spark, data_dir, as_of, lookback_days).tracked_units())


def wallet_activity(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return _marts(spark, data_dir, as_of, lookback_days).wallets


def approx_daily_active_wallets(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return ap.approx_daily_asset_active_wallets(_staged(spark, data_dir, as_of, lookback_days).tracked_units())


def approx_daily_network_activity(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    s = _staged(spark, data_dir, as_of, lookback_days)
    return ap.approx_daily_network_activity(s.transactions, s.receipts, s.blocks)


# ---------------------------------------------------------------- balances and rankings


def holder_balances(spark: SparkSession, data_dir: str, symbol: str = "CVD") -> DataFrame:
    chain, registry = read_inputs(spark, data_dir)
    return ho.holder_balances(chain.token_transfers, st.stage_assets(registry), symbol)


def asset_supply_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tracked asset's daily net issuance and end-of-day circulating supply, over all history."""
    chain, registry = read_inputs(spark, data_dir)
    return ho.asset_supply_by_day(chain.token_transfers, chain.blocks, st.stage_assets(registry))


def holder_balance_history(spark: SparkSession, data_dir: str, symbol: str = "CVD") -> DataFrame:
    """End-of-day balances of every account in one asset, each with the days that it holds for."""
    chain, registry = read_inputs(spark, data_dir)
    return ho.holder_balance_history(chain.token_transfers, chain.blocks, st.stage_assets(registry), symbol)


def holder_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked asset, how many hold it and how much of it lies with the largest holders."""
    chain, registry = read_inputs(spark, data_dir)
    return ho.holder_concentration(chain.token_transfers, st.stage_assets(registry))


def clean_transfer_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger of tracked transfers and its quarantine table; returns the ledger."""
    chain, registry = read_inputs(spark, data_dir)
    entries = lg.ledger_entries(chain.token_transfers, chain.blocks, st.stage_assets(registry))
    ledger, _ = lg.write_ledger(entries, _folder(spark, "transfer_ledger", data_dir))
    return ledger


def top_holders(spark: SparkSession, data_dir: str, symbol: str = "CVD", k: int = 20) -> DataFrame:
    return ho.top_holders(holder_balances(spark, data_dir, symbol), k)


def export_network(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return rk.export_network(_marts(spark, data_dir, as_of, lookback_days).network)


def export_flows(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return rk.export_flows(_marts(spark, data_dir, as_of, lookback_days).flows)


def export_share(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return rk.export_share(_marts(spark, data_dir, as_of, lookback_days).share)


def export_wallets(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return rk.export_wallets(_marts(spark, data_dir, as_of, lookback_days).wallets)


def mint_burn_days(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return rk.mint_burn_days(_marts(spark, data_dir, as_of, lookback_days).flows)


def wallet_concentration(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return rk.wallet_concentration(_marts(spark, data_dir, as_of, lookback_days).wallets)


def rank_wallets(
    spark: SparkSession, data_dir: str, measure: str = "gross_inflow", segment: str = "EOAs", k: int = 25, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    return rk.rank_wallets(_marts(spark, data_dir, as_of, lookback_days).wallets, measure, segment, k)


def latest_asset_rows(
    spark: SparkSession, data_dir: str, symbol: str = "HLD", k: int = 20, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return rk.latest_asset_rows(_marts(spark, data_dir, as_of, lookback_days).flows, symbol, k)


def wallets_to_review(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return rk.wallets_to_review(_marts(spark, data_dir, as_of, lookback_days).wallets, "absolute")


def wallets_to_review_signed(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return rk.wallets_to_review(_marts(spark, data_dir, as_of, lookback_days).wallets, "signed")


def wallet_type_mix(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return rk.wallet_type_mix(_marts(spark, data_dir, as_of, lookback_days).wallets)


# ---------------------------------------------------------------- reporting


def network_trend(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    marts = _marts(spark, data_dir, as_of, lookback_days)
    return rp.network_trend(marts.share, marts.network)


def asset_metric_series(
    spark: SparkSession, data_dir: str, measure: str = "quantity_transferred", as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return rp.asset_metric_series(_marts(spark, data_dir, as_of, lookback_days).flows, measure)


def issuance_long(
    spark: SparkSession, data_dir: str, symbol: str = "CVD", as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return rp.issuance_long(_marts(spark, data_dir, as_of, lookback_days).flows, symbol)


def report_coverage(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return rp.report_coverage(_marts(spark, data_dir, as_of, lookback_days))


def estimated_subset_share(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] = SCOPE_SYMBOLS, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    marts = _coerced(spark, data_dir, as_of, lookback_days)
    return rp.estimated_subset_share(marts.flows, marts.network, symbols)


def exact_subset_share(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] = SCOPE_SYMBOLS, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    s = _staged(spark, data_dir, as_of, lookback_days)
    network = m.daily_network_activity(s.transactions, s.receipts, s.blocks)
    return rp.exact_subset_share(s.tracked_units(), network, symbols)


def latest_vs_prior_network(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return rp.latest_vs_prior_network(_coerced(spark, data_dir, as_of, lookback_days).network)


def overview_kpis(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    marts = _coerced(spark, data_dir, as_of, lookback_days)
    return rp.overview_kpis(marts.network, marts.share)


def asset_snapshot(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return rp.asset_snapshot(_coerced(spark, data_dir, as_of, lookback_days).flows)


def latest_day_highlights(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    marts = _coerced(spark, data_dir, as_of, lookback_days)
    return rp.latest_day_highlights(marts.flows, marts.share, marts.network)


def ops_summary(
    spark: SparkSession, data_dir: str, wallet_order: str = "absolute", as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return br.ops_summary(_coerced(spark, data_dir, as_of, lookback_days), wallet_order)


def ops_brief(
    spark: SparkSession, data_dir: str, wallet_order: str = "absolute", as_of: dt.date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return br.ops_brief(ops_summary(spark, data_dir, wallet_order, as_of, lookback_days))


def scope_report(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    scoped = rp.scope_report(_coerced(spark, data_dir, as_of, lookback_days), SCOPE_START, SCOPE_END, SCOPE_SYMBOLS, SCOPE_SEGMENT)
    return scoped.share


def scoped_dashboard_view(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Refresh and publish the marts, read them back, coerce once, scope, and report the overview KPIs."""
    store = _folder(spark, "marts", data_dir)
    chain, registry = read_inputs(spark, data_dir)
    rf.refresh_marts(spark, chain, registry, store, _as_of(chain, as_of), lookback_days, keep_digests=False)
    marts = rp.coerce_marts(ms.read_marts(spark, store))
    scoped = rp.scope_report(marts, SCOPE_START, SCOPE_END, SCOPE_SYMBOLS, SCOPE_SEGMENT)
    kpis = rp.overview_kpis(scoped.network, scoped.share)
    return kpis.withColumn("share_is_estimated", F.lit(scoped.share_is_estimated))


def dashboard_figures(spark: SparkSession, store: str) -> DataFrame:
    """Headline figures from the marts last published in ``store``; fails if one is missing."""
    return rp.dashboard_figures(ms.read_marts(spark, store))


def refreshed_dashboard_figures(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Publish the marts of an input folder, then report from what was published."""
    store = _folder(spark, f"dashboard_marts_{lookback_days}", data_dir)
    chain, registry = read_inputs(spark, data_dir)
    rf.refresh_marts(spark, chain, registry, store, _as_of(chain, as_of), lookback_days, keep_digests=False)
    return dashboard_figures(spark, store)


def flow_anomaly_days(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Days on which an asset's volume or net issuance is far from its trailing mean."""
    return an.flow_anomaly_days(_marts(spark, data_dir, as_of, lookback_days).flows)


def flow_anomaly_drivers(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """The wallets behind each day of unusual volume."""
    units = _staged(spark, data_dir, as_of, lookback_days).tracked_units()
    return an.flow_anomaly_drivers(m.daily_asset_flows(units), units)


def volume_change_by_asset(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Each asset's part in the latest change of volume."""
    return an.volume_change_by_asset(_marts(spark, data_dir, as_of, lookback_days).flows)


# ---------------------------------------------------------------- checks


def receipt_coverage(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Per day, transactions without a receipt and receipts that the receipt join misses."""
    s = _staged(spark, data_dir, as_of, lookback_days)
    return q.receipt_coverage(s.transactions, s.receipts)


def null_violations(spark: SparkSession, data_dir: str, table: str = "token_transfers",
                    column: str = "to_address") -> DataFrame:
    return q.null_violations(ch.read_chain_table(spark, data_dir, table), column)


def duplicate_keys(spark: SparkSession, data_dir: str, table: str = "transactions",
                   column: str = "transaction_hash") -> DataFrame:
    return q.duplicate_keys(ch.read_chain_table(spark, data_dir, table), column)


def quality_report(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    s = _staged(spark, data_dir, as_of, lookback_days)
    marts = _marts(spark, data_dir, as_of, lookback_days)
    return q.quality_report({
        "monitored_assets": s.registry,
        "staged_assets": s.assets,
        "staged_blocks": s.blocks,
        "staged_transactions": s.transactions,
        "staged_receipts": s.receipts,
        "wallet_activity": marts.wallets,
        "daily_network_activity": marts.network,
        "daily_asset_flows": marts.flows,
        "daily_network_share": marts.share,
    })


def unparsed_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    chain, _ = read_inputs(spark, data_dir)
    return q.unparsed_quantities(chain.token_transfers)


# ---------------------------------------------------------------- refresh and exports


def refresh_marts(spark: SparkSession, data_dir: str, as_of=None, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Full refresh into this input folder's mart store; returns the 19 check rows."""
    chain, registry = read_inputs(spark, data_dir)
    result = rf.refresh_marts(spark, chain, registry, _folder(spark, "marts", data_dir),
                              _as_of(chain, as_of), lookback_days)
    return result.report


def refresh_marts_after_stop(
    spark: SparkSession, data_dir: str, stop_after: int = 2, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Stop a refresh after ``stop_after`` mart writes, rerun it, and count the published marts."""
    store = _folder(spark, "marts_after_stop", data_dir)
    chain, registry = read_inputs(spark, data_dir)
    day = _as_of(chain, as_of)
    written: list[str] = []

    def stop(name: str) -> None:
        written.append(name)
        if len(written) >= stop_after:
            raise rf.RefreshStopped(f"stopped after {name}")

    try:
        rf.refresh_marts(spark, chain, registry, store, day, lookback_days, on_written=stop, keep_digests=False)
    except rf.RefreshStopped:
        pass
    rf.refresh_marts(spark, chain, registry, store, day, lookback_days, keep_digests=False)
    return ms.published_row_counts(spark, store)


def incremental_daily_refresh(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Publish the marts for the day before, then advance them one day incrementally."""
    store = _folder(spark, "marts_incremental", data_dir)
    chain, registry = read_inputs(spark, data_dir)
    day = _as_of(chain, as_of)
    rf.refresh_marts(spark, chain, registry, store, day - dt.timedelta(days=1), lookback_days)
    rf.incremental_refresh(spark, chain, registry, store, day, lookback_days)
    return ms.read_marts(spark, store).flows


def export_mart_csvs(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    return ex.export_marts_csv(rk.mart_exports(_marts(spark, data_dir, as_of, lookback_days)), _folder(spark, "exports", data_dir))


def reload_exported_marts(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    folder = _folder(spark, "exports", data_dir)
    ex.export_marts_csv(rk.mart_exports(_marts(spark, data_dir, as_of, lookback_days)), folder)
    return ex.coerce_text_marts(ex.read_mart_exports(spark, folder)).flows


def build_ops_brief(
    spark: SparkSession, data_dir: str, wallet_order: str = "absolute", as_of: dt.date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    checkpoint_dir(spark)
    brief = ops_brief(spark, data_dir, wallet_order, as_of, lookback_days).checkpoint()
    ex.write_brief_pack(brief, _folder(spark, "brief", data_dir))
    return brief


# ---------------------------------------------------------------- streaming


def _stream_paths(spark: SparkSession, job: str, data_dir: str) -> sj.StreamPaths:
    return sj.StreamPaths(_folder(spark, job, data_dir))


def _transfer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return sj.read_table_stream(spark, f"{data_dir}/token_transfers.parquet", schemas.TOKEN_TRANSFERS)


def stream_stage_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sj.stream_stage_transfers(_transfer_stream(spark, data_dir),
                                     _stream_paths(spark, "stream_stage_transfers", data_dir))


def stream_daily_asset_flows(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    chain, registry = read_inputs(spark, data_dir)
    return sj.stream_daily_asset_flows(
        _transfer_stream(spark, data_dir), st.stage_assets(registry),
        _stream_paths(spark, "stream_daily_asset_flows", data_dir), _as_of(chain, as_of), lookback_days)


def stream_daily_network_activity(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    chain, _ = read_inputs(spark, data_dir)
    return sj.stream_daily_network_activity(
        sj.read_table_stream(spark, f"{data_dir}/transactions.parquet", schemas.TRANSACTIONS),
        sj.read_table_stream(spark, f"{data_dir}/receipts.parquet", schemas.RECEIPTS),
        sj.read_table_stream(spark, f"{data_dir}/blocks.parquet", schemas.BLOCKS),
        _stream_paths(spark, "stream_daily_network_activity", data_dir), _as_of(chain, as_of),
        lookback_days)


def stream_wallet_activity_upsert(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    chain, registry = read_inputs(spark, data_dir)
    return sj.stream_wallet_activity_upsert(
        _transfer_stream(spark, data_dir), st.stage_assets(registry), m.contract_flags(chain.accounts),
        _stream_paths(spark, "stream_wallet_activity", data_dir), _as_of(chain, as_of), lookback_days)


def stream_holder_balances(spark: SparkSession, data_dir: str, symbol: str = "CVD") -> DataFrame:
    _, registry = read_inputs(spark, data_dir)
    return sj.stream_holder_balances(_transfer_stream(spark, data_dir), st.stage_assets(registry), symbol,
                                     _stream_paths(spark, f"stream_holder_balances_{symbol.lower()}", data_dir))


def stream_wallet_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wallet's sessions of continuous activity, from the transfer stream."""
    _, registry = read_inputs(spark, data_dir)
    return stream_sessions(_transfer_stream(spark, data_dir), st.stage_assets(registry), _folder(spark, "stream_wallet_sessions", data_dir))


def stream_missing_receipt_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that have no receipt an hour later, from the streams of both."""
    chain, _ = read_inputs(spark, data_dir)
    return stream_alerts(sj.read_table_stream(spark, f"{data_dir}/transactions.parquet", schemas.TRANSACTIONS),
                         sj.read_table_stream(spark, f"{data_dir}/receipts.parquet", schemas.RECEIPTS), chain.blocks,
                         _folder(spark, "stream_missing_receipt_alerts", data_dir))


# ---------------------------------------------------------------- graph


def wallet_flow_components(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    checkpoint_dir(spark)
    return gr.wallet_flow_components(_staged(spark, data_dir, as_of, lookback_days).tracked_units())


def fund_trace_hops(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    checkpoint_dir(spark)
    marts = _marts(spark, data_dir, as_of, lookback_days)
    review = rk.wallets_to_review(marts.wallets, "absolute")
    return gr.fund_trace_hops(_staged(spark, data_dir, as_of, lookback_days).tracked_units(), review)
