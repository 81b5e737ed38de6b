"""Streaming jobs end equal to the batch jobs, across micro-batches and restarts.

Each raw table is cut, in file order, into several files that arrive one per
micro-batch, so late rows reach days already written, and receipts come
before or after their transactions. A stop and restart falls between two
arrivals.
"""

from __future__ import annotations

import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from compare import spark_rows
from stablelens import schemas
from stablelens.operators import holders as ho
from stablelens.operators import marts as m
from stablelens.operators import staging as st
from stablelens.plans import jobs
from stablelens.plans.build import read_inputs
from stablelens.streaming import jobs as sj

AS_OF = "2024-04-14"


def _chunks(table_file: str, parts: int, reverse: bool = False):
    table = pq.read_table(table_file)
    size = -(-table.num_rows // parts)
    pieces = [table.slice(i * size, size) for i in range(parts)]
    return list(reversed(pieces)) if reverse else pieces


def _deliver(pieces, folder: Path, name: str, start: int, stop: int) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    for i in range(start, stop):
        pq.write_table(pieces[i], folder / f"{name}-{i:03d}.parquet")


def _stream(spark, folder: Path, schema):
    return sj.read_stream(spark, str(folder), schema, "*.parquet", max_files_per_trigger=1)


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _same(a, b) -> None:
    assert sorted(spark_rows(a), key=_key) == sorted(spark_rows(b.select(*a.columns)), key=_key)


@pytest.fixture()
def workdir():
    return Path(tempfile.mkdtemp(prefix="stablelens-stream-"))


def test_staged_transfers_survive_a_restart(spark, odd_dir, workdir):
    pieces = _chunks(f"{odd_dir}/token_transfers.parquet", 5)
    src, paths = workdir / "in", sj.StreamPaths(str(workdir / "job"))
    _deliver(pieces, src, "t", 0, 2)
    sj.stream_stage_transfers(_stream(spark, src, schemas.TOKEN_TRANSFERS), paths)
    _deliver(pieces, src, "t", 2, 5)
    table = sj.stream_stage_transfers(_stream(spark, src, schemas.TOKEN_TRANSFERS), paths)
    chain, _ = read_inputs(spark, odd_dir)
    _same(table, st.stage_token_transfers(chain.token_transfers, lookback_days=None))


def test_streamed_flows_equal_the_batch_mart(spark, odd_dir, workdir):
    pieces = _chunks(f"{odd_dir}/token_transfers.parquet", 6)
    src, paths = workdir / "in", sj.StreamPaths(str(workdir / "job"))
    _, registry = read_inputs(spark, odd_dir)
    assets = st.stage_assets(registry)
    _deliver(pieces, src, "t", 0, 3)
    sj.stream_daily_asset_flows(_stream(spark, src, schemas.TOKEN_TRANSFERS), assets, paths, AS_OF)
    _deliver(pieces, src, "t", 3, 6)
    flows = sj.stream_daily_asset_flows(_stream(spark, src, schemas.TOKEN_TRANSFERS), assets, paths, AS_OF)
    _same(flows, jobs.daily_asset_flows(spark, odd_dir))


def test_streamed_network_matches_receipts_in_any_order(spark, odd_dir, workdir):
    txs = _chunks(f"{odd_dir}/transactions.parquet", 4, reverse=True)
    rcs = _chunks(f"{odd_dir}/receipts.parquet", 4)
    bls = _chunks(f"{odd_dir}/blocks.parquet", 2, reverse=True)
    paths = sj.StreamPaths(str(workdir / "job"))

    def run():
        return sj.stream_daily_network_activity(
            _stream(spark, workdir / "tx", schemas.TRANSACTIONS), _stream(spark, workdir / "rc", schemas.RECEIPTS),
            _stream(spark, workdir / "bl", schemas.BLOCKS), paths, AS_OF)

    _deliver(txs, workdir / "tx", "t", 0, 2)
    _deliver(rcs, workdir / "rc", "r", 0, 3)
    _deliver(bls, workdir / "bl", "b", 0, 1)
    run()
    _deliver(txs, workdir / "tx", "t", 2, 4)
    _deliver(rcs, workdir / "rc", "r", 3, 4)
    _deliver(bls, workdir / "bl", "b", 1, 2)
    _same(run(), jobs.daily_network_activity(spark, odd_dir))


def test_wallet_upserts_equal_the_batch_mart(spark, odd_dir, workdir):
    pieces = _chunks(f"{odd_dir}/token_transfers.parquet", 5)
    src, paths = workdir / "in", sj.StreamPaths(str(workdir / "job"))
    chain, registry = read_inputs(spark, odd_dir)
    assets, flags = st.stage_assets(registry), m.contract_flags(chain.accounts)
    _deliver(pieces, src, "t", 0, 2)
    sj.stream_wallet_activity_upsert(_stream(spark, src, schemas.TOKEN_TRANSFERS), assets, flags, paths, AS_OF,
                                     buckets=8)
    _deliver(pieces, src, "t", 2, 5)
    table = sj.stream_wallet_activity_upsert(_stream(spark, src, schemas.TOKEN_TRANSFERS), assets, flags, paths,
                                             AS_OF, buckets=8)
    _same(table, jobs.wallet_activity(spark, odd_dir))


def test_streamed_balances_survive_a_restart(spark, odd_dir, workdir):
    pieces = _chunks(f"{odd_dir}/token_transfers.parquet", 4)
    src, paths = workdir / "in", sj.StreamPaths(str(workdir / "job"))
    chain, registry = read_inputs(spark, odd_dir)
    assets = st.stage_assets(registry)
    _deliver(pieces, src, "t", 0, 1)
    sj.stream_holder_balances(_stream(spark, src, schemas.TOKEN_TRANSFERS), assets, "CVD", paths, compact_every=2)
    _deliver(pieces, src, "t", 1, 4)
    balances = sj.stream_holder_balances(_stream(spark, src, schemas.TOKEN_TRANSFERS), assets, "CVD", paths,
                                         compact_every=2)
    assert (Path(paths.log("snapshots")) / "snapshot_batch=1").exists()
    _same(balances, ho.holder_balances(chain.token_transfers, assets, "CVD"))
