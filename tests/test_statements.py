"""Balances after each transfer and holding times against plain loops over the same ledger."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from decimal import Context, Decimal

import pytest

from stablelens.functions.amounts import ZERO_ADDRESS
from stablelens.operators.running import in_ranges
from stablelens.operators.statements import ACCOUNT, EVENT_ORDER, account_changes, balance_after_transfer, token_holding_times
from stablelens.plans import history

LEDGER = ("transaction_hash string, log_index bigint, asset_name string, block_timestamp timestamp, from_address string, to_address string, "
          "amount decimal(38,18), block_number bigint")
LIMIT = 10**38


def units(amount) -> int:
    return int(Context(prec=60).scaleb(amount, 18))


def accounts(rows):
    """Each account's transfers in order: ``(asset, account) -> [(row, change)]``."""
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["block_number"], r["transaction_hash"], r["log_index"])):
        a, b, n = r["from_address"], r["to_address"], units(r["amount"])
        for account, change in [(a, 0)] if a == b else [(a, -n), (b, n)]:
            found[r["asset_name"], account].append((r, change))
    return found


def expected_balances(rows) -> dict:
    found = {}
    for (asset, account), moves in accounts(rows).items():
        balance = 0
        for r, change in moves:
            balance += change
            found[asset, account, r["transaction_hash"], r["log_index"]] = (change, balance if abs(balance) < LIMIT else None)
    return found


def expected_holdings(rows) -> Counter:
    found = Counter()
    for (asset, account), moves in accounts(rows).items():
        queue = deque()
        if account in (None, ZERO_ADDRESS):
            continue
        for r, change in moves:
            event = (r["transaction_hash"], r["log_index"])
            if change > 0:
                queue.append([r, change])
            left = max(-change, 0)
            while left and queue:
                first, part = queue[0][0], min(left, queue[0][1])
                times = (first["block_timestamp"], r["block_timestamp"])
                seconds = None if None in times else (times[1] - times[0]).total_seconds()
                found[asset, account, first["transaction_hash"], first["log_index"], *event, part, seconds] += 1
                left, queue[0][1] = left - part, queue[0][1] - part
                if not queue[0][1]:
                    queue.popleft()
            if left:
                found[asset, account, None, None, *event, left, None] += 1
        for r, part in queue:
            found[asset, account, r["transaction_hash"], r["log_index"], None, None, part, None] += 1
    return found


def check(ledger) -> None:
    rows = ledger.collect()
    balances = {(*[r[c] for c in ("asset_name", "account", "transaction_hash", "log_index")],): (
        units(r["change"]), None if r["balance"] is None else units(r["balance"])) for r in balance_after_transfer(ledger).collect()}
    assert balances == expected_balances(rows)
    holdings = Counter((*r[:6], units(r["amount"]), r["held_seconds"]) for r in token_holding_times(ledger).collect())
    assert holdings == expected_holdings(rows)


@pytest.fixture(scope="module")
def busy(spark):
    """Made-up transfers, half of them of one account, with amounts whose totals pass 38 digits, unknown accounts and undated rows."""
    big = "99999999999999999999.999999999999999999"
    rows = spark.range(4000).selectExpr(
        "concat('h', id div 2) AS transaction_hash", "id % 2 AS log_index", "if(id % 5 = 0, 'B', 'A') AS asset_name",
        "if(id % 11 = 0, NULL, timestamp_seconds(1709251200 + 60 * (id div 3))) AS block_timestamp",
        f"CASE WHEN id % 4 = 0 THEN 'hub' WHEN id % 97 = 0 THEN NULL WHEN id % 31 = 0 THEN '{ZERO_ADDRESS}' ELSE concat('w', id * 7 % 90) END AS from_address",
        "CASE WHEN id % 4 = 1 THEN 'hub' WHEN id % 89 = 0 THEN NULL ELSE concat('w', id * 13 % 90) END AS to_address",
        f"CAST(CASE WHEN id % 50 IN (1, 5, 9) THEN '{big}' WHEN id % 50 IN (20, 24) THEN '{big}' WHEN id % 17 = 0 THEN '0' ELSE concat(id * 37 % 1000, '.', id) END AS decimal(38,18)) AS amount",
        "id div 3 AS block_number")
    return rows.select(*[f.split()[0] for f in LEDGER.split(", ")]).repartition(6)


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Small tables would be put into one range, and totals would never cross ranges."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_loops_agree_for_a_busy_account(busy):
    check(busy)


def test_loops_agree_on_odd_rows(spark, odd_dir):
    check(history._ledger(spark, odd_dir))


def test_a_busy_account_is_spread_over_ranges(busy):
    ranged = in_ranges(account_changes(busy), ACCOUNT, EVENT_ORDER)
    assert ranged.where("account = 'hub' AND asset_name = 'A'").select("_range").distinct().count() > 1


def test_an_empty_ledger_has_no_statements(spark):
    empty = spark.createDataFrame([], LEDGER)
    assert balance_after_transfer(empty).collect() == token_holding_times(empty).collect() == []


def test_first_in_first_out(spark):
    at = lambda h: f"2024-03-01 {h:02}:00:00"
    rows = [("a", 0, "C", at(1), "x", "w", "5", 1), ("b", 0, "C", at(2), "y", "w", "5", 2), ("c", 0, "C", at(4), "w", "z", "7", 3),
            ("d", 0, "C", at(5), "w", "z", "4", 4), ("e", 0, "C", at(6), "x", "w", "2", 5)]
    ledger = spark.createDataFrame([(*r[:3], *r[3:]) for r in rows], LEDGER.replace("block_timestamp timestamp", "block_timestamp string").replace("decimal(38,18)", "string"))
    ledger = ledger.withColumns({c: ledger[c].cast(t) for c, t in (("block_timestamp", "timestamp"), ("amount", "decimal(38,18)"))})
    found = {(r["received_hash"], r["sent_hash"]): (r["amount"], r["held_seconds"]) for r in token_holding_times(ledger).where("account = 'w'").collect()}
    assert found == {("a", "c"): (Decimal(5), 10800.0), ("b", "c"): (Decimal(2), 7200.0), ("b", "d"): (Decimal(3), 10800.0),
                     (None, "d"): (Decimal(1), None), ("e", None): (Decimal(2), None)}
