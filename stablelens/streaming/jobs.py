"""Structured Streaming versions of the staging, the marts and holder balances.

A chain table arrives as files in a folder. Each streaming job reads it with a
declared schema and processes what is there with an ``availableNow`` trigger,
so it can run on a schedule or continuously with another trigger. Restart
safety comes from Spark's checkpoint (offsets and state) plus writes that a
replayed micro-batch repeats exactly:

* staged transfers go to a file sink, which commits each batch once;
* the marts keep an append-only log of staged rows, written per batch into a
  ``batch_id`` partition that a replay overwrites, and recompute only the days
  (or wallet buckets) a batch touched from that log, replacing those partitions
  of the mart table. Late rows, however late, just touch an older day;
* holder balances are additive, so they are a stateful streaming aggregation
  whose changed rows are appended to a change log, one partition per batch,
  with a snapshot of the current totals every so many batches.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stablelens import schemas
from stablelens.functions.dates import lookback_start, utc_date
from stablelens.functions.amounts import RAW, to_tokens, zero_raw
from stablelens.operators import marts as m
from stablelens.operators.common import broadcast_if_small
from stablelens.operators.holders import asset_contracts
from stablelens.operators.staging import (
    stage_blocks,
    stage_receipts,
    stage_token_transfers,
    stage_transactions,
)

WALLET_BUCKETS = 64
COMPACT_EVERY = 50
RECEIPT_BLOCK_GROUP = 1000

STAGED_RECEIPTS = ("block_number bigint, transaction_hash string, gas_used decimal(38,0), "
                   "effective_gas_price_wei decimal(38,0), tx_status bigint")
STAGED_BLOCKS = "block_number bigint, block_timestamp timestamp, block_date date, base_fee_per_gas_wei decimal(38,0)"


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its checkpoint, logs and result table."""

    base: str

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/checkpoint"

    @property
    def table(self) -> str:
        return f"{self.base}/table"

    def log(self, name: str) -> str:
        return f"{self.base}/log_{name}"


def read_stream(
    spark: SparkSession, folder: str, schema: StructType, file_glob: str = "*", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files of ``folder`` matching ``file_glob`` with a declared schema."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream a table that is one Parquet file or a folder of part files, with a declared schema."""
    # A stream's plain path must be a folder; a pattern that fits this one path may also name a file.
    return spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")


def _written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been written there yet. Any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _mart(spark: SparkSession, path: str, schema: StructType, day: Column, as_of: dt.date, lookback_days: int) -> DataFrame:
    """The written mart without rows whose ``day`` has left the window."""
    table = _written(spark, path)
    if table is None:
        return spark.createDataFrame([], schema)
    first = lookback_start(as_of, lookback_days)
    return table.where(day >= F.lit(first)).select(*schema.fieldNames())


def _run_available(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _write_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace only the partitions present in ``df``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)


def _touched(batch: DataFrame, column: str) -> list:
    """Distinct values of a low-cardinality key (days or buckets) in one micro-batch."""
    return [r[0] for r in batch.select(column).where(F.col(column).isNotNull()).distinct().collect()]


def _read_log(spark: SparkSession, path: str, column: str, values: list) -> DataFrame:
    return spark.read.parquet(path).where(F.col(column).isin(values)).drop("batch_id")


# ---------------------------------------------------------------- staged transfers


def stream_stage_transfers(source: DataFrame, paths: StreamPaths) -> DataFrame:
    """Append every streamed transfer, staged with no date window, to a table.

    Rows without a time stay, with a NULL date. The file sink records each
    committed batch, so a restart neither loses nor repeats a row.
    """
    staged = stage_token_transfers(source, lookback_days=None)
    _run_available(
        staged.writeStream.format("parquet").option("path", paths.table)
        .option("checkpointLocation", paths.checkpoint).outputMode("append")
    )
    return source.sparkSession.read.schema(staged.schema).parquet(paths.table)


# ---------------------------------------------------------------- flows mart


def stream_daily_asset_flows(
    source: DataFrame, assets: DataFrame, paths: StreamPaths, as_of: dt.date, lookback_days: int = 30
) -> DataFrame:
    """Keep the flows mart current from a transfer stream; touched days are rebuilt exactly."""
    spark = source.sparkSession
    log_path = paths.log("tracked")

    def apply(batch: DataFrame, batch_id: int) -> None:
        staged = stage_token_transfers(batch, as_of, lookback_days)
        units = m.tracked_transfer_units(staged, assets).withColumn("batch_id", F.lit(batch_id))
        _write_partitions(units, log_path, "block_date", "batch_id")
        days = _touched(units, "block_date")
        if not days:
            return
        flows = m.daily_asset_flows(_read_log(spark, log_path, "block_date", days))
        _write_partitions(flows.select(*[c for c in flows.columns if c != "block_date"], "block_date"),
                          paths.table, "block_date")

    _run_available(source.writeStream.foreachBatch(apply).option("checkpointLocation", paths.checkpoint))
    return _mart(spark, paths.table, schemas.FLOWS_MART, F.col("block_date"), as_of, lookback_days)


def read_flows_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    table = _written(spark, paths.table)
    if table is None:
        return spark.createDataFrame([], schemas.FLOWS_MART)
    return table.select(*schemas.FLOWS_MART.fieldNames())


# ---------------------------------------------------------------- network mart

_CHAIN_FIELDS = (
    ("block_number", "bigint"), ("transaction_hash", "string"), ("from_address", "string"),
    ("to_address", "string"), ("block_timestamp", "timestamp"), ("value", "string"),
    ("base_fee_per_gas", "string"), ("gas_used", "string"), ("effective_gas_price", "string"),
    ("status", "bigint"),
)


def _tagged(df: DataFrame, kind: str) -> DataFrame:
    present = set(df.columns)
    return df.select(F.lit(kind).alias("kind"), *[
        (F.col(n) if n in present else F.lit(None)).cast(t).alias(n) for n, t in _CHAIN_FIELDS
    ])


def stream_daily_network_activity(
    transactions: DataFrame, receipts: DataFrame, blocks: DataFrame, paths: StreamPaths,
    as_of: dt.date, lookback_days: int = 30,
) -> DataFrame:
    """Keep the network mart current from three streams, in any arrival order.

    A receipt that arrives before its transaction waits in the receipt log;
    when the transaction arrives its day is rebuilt and the receipt matched.
    A receipt arriving later touches the day of the logged transactions with
    its block number.
    """
    spark = transactions.sparkSession
    tx_log, rc_log, bl_log = paths.log("transactions"), paths.log("receipts"), paths.log("blocks")
    day_map = paths.log("block_days")
    stream = _tagged(transactions, "tx").unionByName(_tagged(receipts, "rc")).unionByName(_tagged(blocks, "bl"))

    def block_group(df: DataFrame) -> DataFrame:
        return df.withColumn("block_group", F.floor(F.col("block_number") / RECEIPT_BLOCK_GROUP).cast("bigint"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            tx = stage_transactions(batch.where(F.col("kind") == "tx"), as_of, lookback_days)
            rc = block_group(stage_receipts(batch.where(F.col("kind") == "rc")))
            bl = stage_blocks(batch.where(F.col("kind") == "bl"), as_of, lookback_days)
            _write_partitions(tx.withColumn("batch_id", F.lit(batch_id)), tx_log, "block_date", "batch_id")
            _write_partitions(rc.withColumn("batch_id", F.lit(batch_id)), rc_log, "block_group", "batch_id")
            _write_partitions(bl.withColumn("batch_id", F.lit(batch_id)), bl_log, "block_date", "batch_id")
            # Which day each logged transaction's block belongs to, filed by block group, so that a
            # receipt finds its transactions' days by reading only its own group.
            _write_partitions(block_group(tx.select("block_number", "block_date").distinct())
                              .withColumn("batch_id", F.lit(batch_id)), day_map, "block_group", "batch_id")
            days = set(_touched(tx, "block_date")) | set(_touched(bl, "block_date"))
            rc_groups = _touched(rc, "block_group")
            if rc_groups and _exists(spark, day_map):
                rc_blocks = rc.select("block_number").distinct()
                known = _read_log(spark, day_map, "block_group", rc_groups)
                days |= set(_touched(known.join(broadcast_if_small(rc_blocks), "block_number", "left_semi"),
                                     "block_date"))
        finally:
            batch.unpersist()
        if not days or not _exists(spark, tx_log):
            return
        days = sorted(days)
        day_tx = _read_log(spark, tx_log, "block_date", days)
        groups = _touched(block_group(day_tx.select("block_number")), "block_group")
        day_rc = _read_log(spark, rc_log, "block_group", groups).drop("block_group") \
            if _exists(spark, rc_log) else spark.createDataFrame([], STAGED_RECEIPTS)
        day_bl = _read_log(spark, bl_log, "block_date", days) \
            if _exists(spark, bl_log) else spark.createDataFrame([], STAGED_BLOCKS)
        network = m.daily_network_activity(day_tx, day_rc, day_bl)
        _write_partitions(network.select(*[c for c in network.columns if c != "block_date"], "block_date"),
                          paths.table, "block_date")

    _run_available(stream.writeStream.foreachBatch(apply).option("checkpointLocation", paths.checkpoint))
    return _mart(spark, paths.table, schemas.NETWORK_MART, F.col("block_date"), as_of, lookback_days)


def _exists(spark: SparkSession, path: str) -> bool:
    return _written(spark, path) is not None


# ---------------------------------------------------------------- wallet mart


def wallet_bucket(address: F.Column, buckets: int = WALLET_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(address), F.lit(buckets)).cast("int")


def stream_wallet_activity_upsert(
    source: DataFrame, assets: DataFrame, flags: DataFrame, paths: StreamPaths,
    as_of: dt.date, lookback_days: int = 30, buckets: int = WALLET_BUCKETS,
) -> DataFrame:
    """Upsert changed wallets into a written wallet mart from a transfer stream.

    Wallet legs are logged by a hash bucket of the wallet. A batch rebuilds the
    buckets its wallets fall in and replaces those buckets of the table: new
    wallets are inserted and changed ones replaced, and a replayed batch
    rewrites the same rows.
    """
    spark = source.sparkSession
    log_path = paths.log("legs")
    first = lookback_start(as_of, lookback_days)

    def apply(batch: DataFrame, batch_id: int) -> None:
        staged = stage_token_transfers(batch, as_of, lookback_days)
        legs = m.wallet_leg_units(m.tracked_transfer_units(staged, assets)) \
            .where(m.is_real_wallet(F.col("wallet_address"))) \
            .withColumn("wallet_bucket", wallet_bucket(F.col("wallet_address"), buckets)) \
            .withColumn("batch_id", F.lit(batch_id))
        _write_partitions(legs, log_path, "wallet_bucket", "batch_id")
        rebuild(_touched(legs, "wallet_bucket"))

    def rebuild(touched: list) -> None:
        if not touched:
            return
        logged = _read_log(spark, log_path, "wallet_bucket", touched).where(F.col("block_date") >= F.lit(first))
        rows = m.wallet_activity_from_legs(logged.drop("wallet_bucket"), flags) \
            .withColumn("wallet_bucket", wallet_bucket(F.col("wallet_address"), buckets))
        _write_partitions(rows, paths.table, "wallet_bucket")

    _run_available(source.writeStream.foreachBatch(apply).option("checkpointLocation", paths.checkpoint))
    log = _written(spark, log_path)
    if log is not None:  # wallets lose what has left the window since the last run
        rebuild(_touched(log.where(F.col("block_date") < F.lit(first)), "wallet_bucket"))
    return _mart(spark, paths.table, schemas.WALLET_MART, utc_date(F.col("last_seen_at")), as_of, lookback_days)


# ---------------------------------------------------------------- holder balances


def stream_holder_balances(
    source: DataFrame, assets: DataFrame, symbol: str, paths: StreamPaths, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Running all-history balances of one asset from a transfer stream.

    Credits and debits are summed in Spark's state store; each batch appends
    the accounts it changed, with their new totals, to a change log (one
    partition per batch, so a replayed batch rewrites its own rows). Every
    ``compact_every`` batches the current totals are written as a snapshot
    partition, so reading the balances costs the newest snapshot plus the
    batches after it, not the whole history of batches.
    """
    spark = source.sparkSession
    staged = stage_token_transfers(source, lookback_days=None)
    contracts = asset_contracts(assets, symbol)
    joined = staged.join(F.broadcast(contracts), staged["token_address"] == contracts["contract_address"], "inner")
    units = F.when(joined["quantity_raw"] <= joined["_limit"], joined["quantity_raw"] * joined["_scale"]).cast(RAW)
    legs = joined.select(F.inline(F.array(
        F.struct(F.col("to_address").alias("account"), units.alias("credit_units"), zero_raw().alias("debit_units")),
        F.struct(F.col("from_address").alias("account"), zero_raw().alias("credit_units"), units.alias("debit_units")),
    )))
    totals = legs.groupBy("account").agg(
        F.sum("credit_units").cast(RAW).alias("credit_units"), F.sum("debit_units").cast(RAW).alias("debit_units")
    )
    changes, snapshots = paths.log("changes"), paths.log("snapshots")

    def apply(batch: DataFrame, batch_id: int) -> None:
        _write_partitions(batch.withColumn("batch_id", F.lit(batch_id)), changes, "batch_id")
        if (batch_id + 1) % compact_every == 0:
            current = current_totals(spark, changes, snapshots)
            _write_partitions(current.withColumn("snapshot_batch", F.lit(batch_id)), snapshots, "snapshot_batch")

    _run_available(
        totals.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", paths.checkpoint)
    )
    return current_balances(spark, changes, snapshots)


def current_totals(spark: SparkSession, changes: str, snapshots: str) -> DataFrame:
    """``(account, credit_units, debit_units)``: the newest totals per account.

    Reads the newest snapshot, if any, and the change-log batches after it.
    """
    if not _exists(spark, changes):
        return spark.createDataFrame([], "account string, credit_units decimal(38,0), debit_units decimal(38,0)")
    log = spark.read.parquet(changes)
    since = -1
    if _exists(spark, snapshots):
        snap = spark.read.parquet(snapshots)
        newest = snap.agg(F.max("snapshot_batch")).first()[0]
        if newest is not None:
            since = newest
            log = snap.where(F.col("snapshot_batch") == newest).select(
                "account", "credit_units", "debit_units", F.col("snapshot_batch").cast("long").alias("batch_id")
            ).unionByName(log.where(F.col("batch_id") > newest).select(
                "account", "credit_units", "debit_units", F.col("batch_id").cast("long")))
    if since < 0:
        log = log.select("account", "credit_units", "debit_units", F.col("batch_id").cast("long"))
    newest_rows = log.groupBy("account").agg(
        F.max_by(F.struct("credit_units", "debit_units"), F.col("batch_id")).alias("t")
    )
    return newest_rows.select("account", F.col("t.credit_units").alias("credit_units"),
                              F.col("t.debit_units").alias("debit_units"))


def current_balances(spark: SparkSession, changes: str, snapshots: str) -> DataFrame:
    """Newest credit and debit totals per account, as a balance."""
    totals = current_totals(spark, changes, snapshots)
    return totals.select(
        "account", to_tokens((F.col("credit_units") - F.col("debit_units")).cast(RAW)).alias("balance")
    )
