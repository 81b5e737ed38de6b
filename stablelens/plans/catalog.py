"""The whole build on catalog tables: named source tables in, named marts out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from stablelens.plans.refresh import RefreshResult, refresh_marts
from stablelens.sources import mart_store as ms
from stablelens.sources.chain import read_asset_registry, read_chain_tables


def publish_marts(spark: SparkSession, store: str, run_id: str, database: str) -> None:
    """Let the tables ``<database>.<mart>`` name the marts of a run.

    Marts are replaced once all four are written. Tables only refer to a run's files, so those of earlier runs stay readable.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for mart in ms.MART_NAMES:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{mart}")
        spark.catalog.createTable(f"{database}.{mart}", ms.mart_path(store, run_id, mart), "parquet")


def build_from_named_sources(
    spark: SparkSession, sources: str, registry_csv: str, marts: str, store: str, as_of: dt.date | str | None = None, lookback_days: int = 30,
) -> RefreshResult:
    """Build the four marts from the chain tables in the database ``sources`` and publish them as tables of the database ``marts``.

    ``registry_csv`` is the tracked-asset registry with a header. ``as_of`` and ``lookback_days`` hold for every stage. Files are
    kept below ``store``. The 19 checks run on what was published; if one fails, the result has ``passed`` False, and the marts stay.
    """
    return refresh_marts(
        spark, read_chain_tables(spark, sources, "table"), read_asset_registry(spark, registry_csv, "csv"), store, as_of, lookback_days,
        keep_digests=False, on_published=lambda run_id: publish_marts(spark, store, run_id, marts))
