"""The build on catalog tables gives the marts that files give, and publishes them by name."""

from __future__ import annotations

import datetime as dt

import pytest
from stablelens import schemas
from stablelens.plans.catalog import build_from_named_sources

DAY, LOOKBACK = dt.date(2024, 4, 10), 7


@pytest.fixture(scope="module")
def sources(spark, odd_dir, tmp_path_factory):
    """The sample's chain tables as catalog tables, and its registry as CSV."""
    spark.sql("CREATE DATABASE IF NOT EXISTS chain_test")
    for name in schemas.CHAIN_TABLES:
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.mode("overwrite").saveAsTable(f"chain_test.{name}")
    path = str(tmp_path_factory.mktemp("registry") / "assets.csv")
    spark.read.parquet(f"{odd_dir}/monitored_assets.parquet").write.option("header", "true").csv(path)
    return "chain_test", path


def test_only_days_of_the_window_count(spark, sources, tmp_path):
    build_from_named_sources(spark, *sources, "marts_test", str(tmp_path), DAY, 0)
    assert spark.table("marts_test.daily_network_share").where(f"block_date < '{DAY}'").count() == 0
    assert spark.table("marts_test.daily_network_share").count() > 0
