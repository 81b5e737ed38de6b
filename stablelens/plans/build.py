"""Stage the inputs for one ``as_of`` and lookback, and build the four marts lazily.

Nothing here triggers a job except the registry size check behind the
broadcast, and no table is opened before a staged table needs it. Callers decide what to write, cache or return.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stablelens.functions.dates import to_date_value, utc_date
from stablelens.operators import marts as m
from stablelens.operators import staging as st
from stablelens.operators.reporting import MartSet
from stablelens.sources.chain import ChainTables, read_asset_registry, read_chain_tables, table_path


class Staged:
    """Staged inputs for one window, each built on first use.

    ``registry`` is the registry as loaded; the other attributes are the
    staged tables. Nothing is read until an attribute is used.
    """

    def __init__(self, chain: ChainTables, registry: DataFrame, as_of: dt.date, lookback_days: int) -> None:
        self.chain, self.registry, self.as_of, self.lookback_days = chain, registry, as_of, lookback_days

    @cached_property
    def assets(self) -> DataFrame:
        return st.stage_assets(self.registry)

    @cached_property
    def blocks(self) -> DataFrame:
        return st.stage_blocks(self.chain.blocks, self.as_of, self.lookback_days)

    @cached_property
    def transactions(self) -> DataFrame:
        return st.stage_transactions(self.chain.transactions, self.as_of, self.lookback_days)

    @cached_property
    def receipts(self) -> DataFrame:
        return st.stage_receipts(self.chain.receipts)

    @cached_property
    def transfers(self) -> DataFrame:
        return st.stage_token_transfers(self.chain.token_transfers, self.as_of, self.lookback_days)

    @cached_property
    def accounts(self) -> DataFrame:
        return st.stage_accounts(self.chain.accounts)

    def tracked_units(self) -> DataFrame:
        return m.tracked_transfer_units(self.transfers, self.assets)


def stage_inputs(
    chain: ChainTables, registry: DataFrame, as_of=None, lookback_days: int = st.DEFAULT_LOOKBACK_DAYS
) -> Staged:
    return Staged(chain, registry, to_date_value(as_of), lookback_days)


def build_marts(staged: Staged, network: DataFrame | None = None) -> MartSet:
    """All four marts, lazily. ``network`` lets the share mart read a written network mart."""
    tracked = staged.tracked_units()
    built_network = m.daily_network_activity(staged.transactions, staged.receipts, staged.blocks)
    return MartSet(
        network=built_network,
        flows=m.daily_asset_flows(tracked),
        share=m.daily_network_share(tracked, built_network if network is None else network),
        wallets=m.wallet_activity(tracked, m.contract_flags(staged.accounts)),
    )


def read_inputs(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> tuple[ChainTables, DataFrame]:
    """The five chain tables and the registry stored side by side in ``data_dir``."""
    chain = read_chain_tables(spark, data_dir, fmt)
    registry = read_asset_registry(spark, table_path(data_dir, "monitored_assets", fmt), fmt)
    return chain, registry


def newest_block_date(blocks: DataFrame) -> dt.date | None:
    """UTC date of the newest delivered block: the day a snapshot run reports on."""
    row = blocks.agg(F.max(utc_date(F.col("block_timestamp"))).alias("d")).first()
    return None if row is None else row["d"]
