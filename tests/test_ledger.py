"""The transfer ledger, balance history and dashboard figures on small hand-worked tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stablelens.operators.holders import holder_balance_history, holder_concentration
from stablelens.operators.ledger import ledger_entries, write_ledger
from stablelens.plans import jobs

ZERO, TOKEN = "0x" + "0" * 40, "0x" + "a" * 40


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up events: a mint delivered twice, a transfer whose time only its block tells, one without any time, and an unreadable amount.
    rows = [("h1", 0, "2024-03-01 12:00:00", ZERO, "0xA", "500", 1), ("h1", 0, "2024-03-01 12:00:00", ZERO, "0xA", "500", 1),
            ("h2", 0, None, "0xa", "0xb", "100", 2), ("h3", 0, "2024-03-05 01:00:00", "0xb", "0xa", "30", 5),
            ("h4", 0, None, "0xa", "0xb", "7", 99), ("h5", 1, "2024-03-02 10:00:00", "0xa", "0xb", "n/a", 2)]
    transfers = spark.createDataFrame(
        [(*r[:3], TOKEN.upper().replace("X", "x"), *r[3:]) for r in rows],
        "transaction_hash string, log_index bigint, block_timestamp string, address string, from_address string, to_address string, "
        "quantity string, block_number bigint").selectExpr("* EXCEPT (block_timestamp)", "CAST(block_timestamp AS timestamp) AS block_timestamp")
    blocks = spark.sql("SELECT 2L AS block_number, TIMESTAMP '2024-03-03 09:00:00' AS block_timestamp")
    assets = spark.sql(f"SELECT '{TOKEN}' AS contract_address, 'Coin' AS asset_name, 'CN' AS asset_symbol, 'I' AS issuer, 0L AS decimals")
    return transfers, blocks, assets


def test_every_event_is_in_the_ledger_or_the_quarantine_once(tables, tmp_path):
    ledger, quarantine = write_ledger(ledger_entries(*tables), str(tmp_path))
    booked = {r["transaction_hash"]: (int(r["amount"]), r["block_timestamp"]) for r in ledger.collect()}
    assert ledger.count() == 4
    assert booked == {"h1": (500, dt.datetime(2024, 3, 1, 12)), "h2": (100, dt.datetime(2024, 3, 3, 9)),
                      "h3": (30, dt.datetime(2024, 3, 5, 1)), "h4": (7, None)}
    assert [(r["transaction_hash"], r["log_index"], r["quantity"]) for r in quarantine.collect()] == [("h5", 1, "n/a")]


def test_an_empty_ledger_can_be_read(tables, tmp_path):
    transfers, blocks, assets = tables
    ledger, quarantine = write_ledger(ledger_entries(transfers.limit(0), blocks, assets), str(tmp_path))
    assert ledger.count() == quarantine.count() == 0


def test_balances_hold_until_the_next_movement(tables):
    rows = holder_balance_history(*tables, "CN").where("account <> '0x" + "0" * 40 + "'").orderBy("account", "block_date").collect()
    day = lambda d: dt.date(2024, 3, d)
    # Both deliveries of the mint count; the transfer without any time falls on the latest day.
    # An account whose credits are all unreadable so far has no known balance.
    assert [(r["account"], r["block_date"], None if r["balance"] is None else int(r["balance"]), r["valid_to"]) for r in rows] == [
        ("0xa", day(1), 1000, day(1)), ("0xa", day(2), 1000, day(2)), ("0xa", day(3), 900, day(4)), ("0xa", day(5), 923, day(5)),
        ("0xb", day(2), None, day(2)), ("0xb", day(3), 100, day(4)), ("0xb", day(5), 77, day(5))]


def test_concentration_of_two_holders(tables):
    row = holder_concentration(tables[0], tables[2]).first()
    assert (row["holder_count"], int(row["held_total"]), row["top10_share"]) == (2, 1000, 1.0)
    assert row["concentration_index"] == pytest.approx(0.923**2 + 0.077**2)


def test_last_balance_of_the_history_is_the_holder_balance(spark, odd_dir):
    history = jobs.holder_balance_history(spark, odd_dir)
    last = {r["account"]: r["b"] for r in history.groupBy("account").agg(F.max_by("balance", "block_date").alias("b")).collect()}
    assert last == {r["account"]: r["balance"] for r in jobs.holder_balances(spark, odd_dir).collect()}


def test_dashboard_figures_need_published_marts(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.dashboard_figures(spark, str(tmp_path / "nothing"))


def test_dashboard_figures_are_those_of_the_reports(spark, odd_dir):
    as_of = dt.date(2024, 4, 14)
    found = {(r["section"], r["item"], r["measure"]): r["figure"] for r in jobs.refreshed_dashboard_figures(spark, odd_dir, as_of, 5).collect()}
    for r in jobs.overview_kpis(spark, odd_dir, as_of, 5).collect():
        assert found["overview", r["kpi"], "delta"] == pytest.approx(r["delta"])
    for r in jobs.wallet_type_mix(spark, odd_dir, as_of, 5).collect():
        assert found["wallets", r["segment"], "wallet_count"] == r["wallet_count"]
