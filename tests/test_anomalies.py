"""The wallets behind unusual days, with volumes near the largest that an amount can hold."""

from __future__ import annotations

import datetime as dt

import pytest

from stablelens.operators.anomalies import flow_anomaly_days, flow_anomaly_drivers


def test_very_large_volumes_keep_their_drivers(spark):
    # Made-up days: seven quiet ones, then a transfer of 2 * 10^19 tokens beside a small one.
    rows = [(dt.date(2024, 3, d), "whale", "pal", 10**18 * (1 + d % 2)) for d in range(1, 8)]
    rows += [(dt.date(2024, 3, 8), "whale", "shop", 2 * 10**37), (dt.date(2024, 3, 8), "pal", "pal", 5 * 10**18)]
    units = spark.createDataFrame([("Coin", d, a, b, str(n)) for d, a, b, n in rows],
                                  "asset_name string, block_date date, from_address string, to_address string, units string")
    units = units.selectExpr("*", "CAST(units AS decimal(38,0)) AS units18").drop("units")
    flows = units.groupBy("block_date", "asset_name").agg({"units18": "sum"}).selectExpr(
        "block_date", "asset_name", "'CN' AS asset_symbol", "CAST(`sum(units18)` AS double) / 1e18 AS quantity_transferred", "0.0D AS net_issuance")
    assert [r["block_date"] for r in flow_anomaly_days(flows).collect()] == [dt.date(2024, 3, 8)]
    found = [(r["driver_rank"], r["wallet_address"], r["change"]) for r in flow_anomaly_drivers(flows, units).orderBy("driver_rank").collect()]
    assert found == [(1, "shop", pytest.approx(2e19)), (2, "whale", pytest.approx(2e19)), (3, "pal", pytest.approx(5 - 11 / 7))]
