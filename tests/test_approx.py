"""Approximate distinct counts stay within their stated error."""

from __future__ import annotations

from stablelens.plans import jobs


def _within(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_active_wallet_estimates(spark, medium_dir):
    exact = {(r[0], r[1]): r[2] for r in jobs.daily_asset_active_wallets(spark, medium_dir).collect()}
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_daily_active_wallets(spark, medium_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[k], exact[k]) for k in exact)


def test_network_estimates_keep_other_columns_exact(spark, medium_dir):
    exact = {r["block_date"]: r for r in jobs.daily_network_activity(spark, medium_dir).collect()}
    approx = {r["block_date"]: r for r in jobs.approx_daily_network_activity(spark, medium_dir).collect()}
    assert approx.keys() == exact.keys()
    for day, row in exact.items():
        est = approx[day]
        for col in ("active_senders", "active_receivers"):
            assert _within(est[col], row[col]), (day, col)
        for col in row.asDict():
            if col not in ("active_senders", "active_receivers"):
                assert est[col] == row[col], (day, col)
