"""Streams read a table as a file or as a folder, and forget days that leave the window."""

from __future__ import annotations

import datetime as dt

import pytest

from stablelens import schemas
from stablelens.operators import staging as st
from stablelens.plans import jobs
from stablelens.plans.build import read_inputs
from stablelens.sources.chain import conform
from stablelens.streaming import jobs as sj

DAY = dt.date(2024, 4, 10)


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("as_folder", [False, True])
def test_flows_and_wallets_follow_the_window(spark, odd_dir, tmp_path, as_folder):
    chain, registry = read_inputs(spark, odd_dir)
    source = f"{odd_dir}/token_transfers.parquet"
    if as_folder:
        source = str(tmp_path / "token_transfers.parquet")
        chain.token_transfers.repartition(3).write.parquet(source)
    assets, flags = st.stage_assets(registry), jobs.contract_flags(spark, odd_dir)
    for as_of in (DAY, DAY + dt.timedelta(days=4)):
        stream = sj.read_table_stream(spark, source, schemas.TOKEN_TRANSFERS)
        flows = sj.stream_daily_asset_flows(stream, assets, sj.StreamPaths(str(tmp_path / "flows")), as_of)
        if as_of == DAY or not as_folder:
            wallets = sj.stream_wallet_activity_upsert(stream, assets, flags, sj.StreamPaths(str(tmp_path / "wallets")), as_of)
            assert rows(wallets) == rows(jobs.wallet_activity(spark, odd_dir, as_of).select(wallets.columns))
        assert rows(flows) == rows(jobs.daily_asset_flows(spark, odd_dir, as_of).select(flows.columns))


@pytest.mark.parametrize("kind", ["bigint", "decimal(38,9)", "double"])
def test_whole_numbers_become_plain_digits(spark, kind):
    df = spark.sql(f"SELECT CAST(x AS {kind}) AS v FROM VALUES (500000000), (0), (NULL) AS t(x)")
    schema = spark.createDataFrame([], "v string").schema
    assert [r["v"] for r in conform(df, schema).collect()] == ["500000000", "0", None]
