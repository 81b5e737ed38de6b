"""Sessions and receipt alerts from streams, over several batches and a restart, against plain loops over all rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from stablelens import schemas
from stablelens.functions.amounts import ZERO_ADDRESS
from stablelens.operators.staging import stage_assets
from stablelens.streaming.jobs import read_stream
from stablelens.streaming.receipt_alerts import stream_missing_receipt_alerts
from stablelens.streaming.sessions import stream_wallet_sessions

DAY, HOUR = dt.timedelta(hours=24), dt.timedelta(hours=1)


def deliver(table, folder, part: int, parts: int = 4) -> None:
    """Add one part of the rows, picked without regard to their time, as a file of its own."""
    table.where(f"pmod(hash(transaction_hash, block_number), {parts}) = {part}").coalesce(1).write.mode("append").parquet(str(folder))


def expected_sessions(transfers, contracts) -> set[tuple]:
    events = {(r["transaction_hash"], r["log_index"]): r for r in transfers if r["block_timestamp"] and r["address"].lower() in contracts}
    times = defaultdict(list)
    for r in events.values():
        for wallet in {a.lower() for a in (r["from_address"], r["to_address"]) if a} - {ZERO_ADDRESS}:
            times[wallet].append(r["block_timestamp"])
    found = set()
    for wallet, at in times.items():
        at.sort()
        begins = [i for i in range(len(at)) if i == 0 or at[i] - at[i - 1] >= DAY]
        found |= {(wallet, at[a], at[b - 1], b - a) for a, b in zip(begins, [*begins[1:], len(at)], strict=True)}
    return found


def test_sessions_of_late_rows_after_a_restart(spark, odd_dir, tmp_path):
    transfers = spark.read.parquet(f"{odd_dir}/token_transfers.parquet").select(*schemas.TOKEN_TRANSFERS.fieldNames())
    assets = stage_assets(spark.read.parquet(f"{odd_dir}/monitored_assets.parquet"))
    source = lambda: read_stream(spark, str(tmp_path / "in"), schemas.TOKEN_TRANSFERS, "*.parquet", 1)
    for parts in ((0, 1), (2, 3), ()):
        for part in parts:
            deliver(transfers, tmp_path / "in", part)
        found = stream_wallet_sessions(source(), assets, str(tmp_path / "state"), compact_every=3)
    rows = [tuple(r) for r in found.select("wallet_address", "session_start", "session_end", "transfer_count").collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected_sessions(transfers.collect(), {r["contract_address"] for r in assets.collect()})


@pytest.mark.parametrize("receipts_first", [True, False])
def test_alerts_whichever_side_comes_first(spark, odd_dir, tmp_path, receipts_first):
    transactions, receipts, blocks = (spark.read.parquet(f"{odd_dir}/{n}.parquet") for n in ("transactions", "receipts", "blocks"))
    transactions = transactions.select(*schemas.TRANSACTIONS.fieldNames())
    receipts = receipts.select(*schemas.RECEIPTS.fieldNames())
    folders = {"sent": (transactions, schemas.TRANSACTIONS), "filed": (receipts, schemas.RECEIPTS)}
    for name, (table, _) in folders.items():
        deliver(table, tmp_path / name, 0, 2)
    base = str(tmp_path / "state")
    run = lambda: stream_missing_receipt_alerts(*[read_stream(spark, str(tmp_path / n), s, "*.parquet", 1) for n, (_, s) in folders.items()], blocks, base, 2)
    run()
    for name in ("filed", "sent") if receipts_first else ("sent", "filed"):
        deliver(folders[name][0], tmp_path / name, 1, 2)
        found = run()
    begun, filed = {}, defaultdict(set)
    for r in blocks.collect():
        begun[r["block_number"]] = min(r["block_timestamp"], begun.get(r["block_number"], r["block_timestamp"]))
    for r in receipts.collect():
        filed[r["transaction_hash"].lower()].add(r["block_number"])
    sent = {r["transaction_hash"]: r for r in transactions.collect()}
    newest = max(r["block_timestamp"] for r in sent.values())
    in_time = lambda r: any(b == r["block_number"] or (b in begun and begun[b] <= r["block_timestamp"] + HOUR) for b in filed[r["transaction_hash"].lower()])
    wanted = {(h, r["block_number"], r["block_timestamp"]) for h, r in sent.items() if r["block_timestamp"] < newest - HOUR and not in_time(r)}
    assert sorted(map(tuple, found.collect())) == sorted(wanted) and wanted
