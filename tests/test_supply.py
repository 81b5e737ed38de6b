"""Supply by day: a running sum of net issuance, against a plain-Python fold."""

from __future__ import annotations

from collections import defaultdict

from stablelens.plans import jobs


def test_supply_is_the_running_sum_of_daily_net_issuance(spark, odd_dir):
    rows = jobs.asset_supply_by_day(spark, odd_dir).collect()
    by_asset = defaultdict(list)
    for r in rows:
        by_asset[(r["asset_name"], r["asset_symbol"], r["issuer"])].append(r)
    assert by_asset
    for series in by_asset.values():
        total = 0
        for r in sorted(series, key=lambda r: r["block_date"]):
            total += r["net_issuance"]
            assert r["circulating_supply"] == total


def test_copies_count_once_and_a_missing_time_comes_from_the_block(spark):
    # Made-up events: a mint delivered twice, one without a time, one whose block is unknown too, and a burn.
    from stablelens.operators.holders import asset_supply_by_day

    zero, token = "0x" + "0" * 40, "0x" + "a" * 40
    day = lambda d: f"2024-03-0{d} 12:00:00"
    events = [("h1", day(1), zero, "0x1", "500", 1, 0), ("h1", day(1), zero, "0x1", "500", 1, 0), ("h1", day(1), zero, "0x1", "500", 1, 1),
              ("h2", None, zero, "0x1", "70", 2, 0), ("h3", None, zero, "0x1", "9", 99, 0), ("h4", day(3), "0x1", zero, "100", 3, 0)]
    transfers = spark.createDataFrame(
        [(h, t, token, a, b, q, n, i) for h, t, a, b, q, n, i in events],
        "transaction_hash string, t string, address string, from_address string, to_address string, quantity string, block_number bigint, log_index bigint",
    ).selectExpr("transaction_hash", "CAST(t AS timestamp) AS block_timestamp", "address", "from_address", "to_address", "quantity", "block_number", "log_index")
    blocks = spark.sql(f"SELECT 2L AS block_number, TIMESTAMP '{day(2)}' AS block_timestamp, '1' AS base_fee_per_gas")
    assets = spark.sql(f"SELECT '{token}' AS contract_address, 'A' AS asset_name, 'A' AS asset_symbol, 'erc20' AS asset_type, "
                       "'ethereum' AS chain, 'I' AS issuer, 0L AS decimals")
    found = {str(r["block_date"]): int(r["circulating_supply"]) for r in asset_supply_by_day(transfers, blocks, assets).collect()}
    assert found == {"2024-03-01": 1000, "2024-03-02": 1070, "2024-03-03": 970}
