"""Every job with reference SQL returns exactly what the SQL states.

The SQL in ``stablelens/plans/sql`` restates each job's rules independently;
both run over the same sample tables, including the small data set full of
NULLs, repeated rows, repeated keys and unreadable numbers.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from stablelens.plans import jobs
from stablelens.plans.reference_sql import reference_sql, stated_jobs

ORDERED = {
    "export_network", "export_flows", "export_share", "export_wallets", "mint_burn_days", "wallet_concentration",
    "rank_wallets", "latest_asset_rows", "wallets_to_review", "wallets_to_review_signed", "top_holders",
    "network_trend",
}
SLOW = {"scoped_dashboard_view", "refresh_marts", "refresh_marts_after_stop", "incremental_daily_refresh",
        "export_mart_csvs", "reload_exported_marts"}


@pytest.fixture(scope="module")
def connections(small_dir, odd_dir):
    return {"small": (small_dir, duck(small_dir)), "odd": (odd_dir, duck(odd_dir))}


@pytest.mark.parametrize("job", stated_jobs())
@pytest.mark.parametrize("data", ["small", "odd"])
def test_job_matches_reference_sql(spark, connections, job, data):
    if data == "small" and job in SLOW:
        pytest.skip("the odd data set covers this job")
    folder, con = connections[data]
    result = getattr(jobs, job)(spark, folder)
    assert_same_rows(result, con, reference_sql(job), ordered=job in ORDERED)
