"""Ready-to-run jobs over all delivered history: each takes a session and a folder of input tables.

They start from a table that the job writes once: the clean transfer ledger, or summaries per day and asset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stablelens.operators import circles as ci
from stablelens.operators import influence as inf
from stablelens.operators import ledger as lg
from stablelens.operators import levels as lv
from stablelens.operators import marts as m
from stablelens.operators import staging as st
from stablelens.operators import statements as sm
from stablelens.operators import summaries as su
from stablelens.plans.build import read_inputs
from stablelens.session import checkpoint_dir, job_folder, run_id


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table of this run, and read back."""
    path = f"{job_folder(df.sparkSession, name)}/{run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean transfer ledger with each transfer's block, as written for this run."""
    checkpoint_dir(spark)
    chain, registry = read_inputs(spark, data_dir)
    entries = lg.ledger_entries(chain.token_transfers, chain.blocks, st.stage_assets(registry), keep=["block_number"])
    return lg.write_ledger(entries, job_folder(spark, "history_ledger"))[0]


def _all_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    chain, registry = read_inputs(spark, data_dir)
    return m.tracked_transfer_units(st.stage_token_transfers(chain.token_transfers, lookback_days=None), st.stage_assets(registry))


def balance_after_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's balance after each of its transfers."""
    return sm.balance_after_transfer(_ledger(spark, data_dir))


def token_holding_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each account held what it received before sending it on."""
    return sm.token_holding_times(_ledger(spark, data_dir))


def wallet_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct wallets over 1, 7 and 30 days up to each date, from one stored summary per day and asset."""
    return su.wallet_reach(_stored(su.daily_wallet_sets(_all_tracked(spark, data_dir)), "wallet_sets"))


def transfer_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and large transfer sizes per day, week and month, from one stored summary per day and asset."""
    return su.transfer_size_percentiles(_stored(su.daily_transfer_sizes(_ledger(spark, data_dir)), "transfer_sizes"))


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money that returned to its sender through two other wallets."""
    return ci.round_trips(_ledger(spark, data_dir))


def wallet_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each wallet is to the flow of tracked tokens."""
    return inf.wallet_influence(_ledger(spark, data_dir))


def flow_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasting shifts in each asset's daily volume and net issuance."""
    tracked = _all_tracked(spark, data_dir)
    return lv.flow_level_shifts(m.daily_asset_flows(tracked.where(tracked["block_date"].isNotNull())))
