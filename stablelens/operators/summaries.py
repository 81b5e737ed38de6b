"""Small summaries per day and asset that answer questions about any longer period without reading transfers again.

A set of wallets is kept as a theta sketch, which can be united with others and intersected; transfer sizes are kept as a
quantile sketch, which can be merged. Each is at most some hundred kilobytes, however many transfers a day has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stablelens.functions.dates import utc_date
from stablelens.operators.marts import is_real_wallet

# The standard error of a count is 1 in 128, that is 0.8%.
WALLET_SKETCH_BITS = 14
# A quantile's rank is right within 0.13% at 99% confidence.
SIZE_SKETCH_K = 4096
SPANS = (1, 7, 30)
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_wallet_sets(tracked: DataFrame) -> DataFrame:
    """``(block_date, asset_symbol, wallets)``: who sent or received a symbol's tokens on a date, as a sketch to store."""
    wallets = tracked.where(F.col("block_date").isNotNull()).select(
        "block_date", "asset_symbol", F.explode(F.array("from_address", "to_address")).alias("wallet"))
    real = F.when(is_real_wallet(F.col("wallet")), F.col("wallet"))
    return wallets.groupBy("block_date", "asset_symbol").agg(F.theta_sketch_agg(real, WALLET_SKETCH_BITS).alias("wallets"))


def _united(sets: Column) -> Column:
    return F.theta_union_agg(sets, WALLET_SKETCH_BITS)


def _size(wallets: Column) -> Column:
    return F.theta_sketch_estimate(wallets)


def wallets_reached(sets: DataFrame, first: Column, last: Column, symbols: Sequence[str] | None = None) -> DataFrame:
    """One row, ``wallets``: how many wallets were active from ``first`` to ``last`` in any of ``symbols``, or in any asset."""
    asked = sets.where(F.col("block_date").between(first, last))
    asked = asked if symbols is None else asked.where(F.col("asset_symbol").isin(*symbols))
    return asked.agg(F.coalesce(_size(_united(F.col("wallets"))), F.lit(0)).cast("bigint").alias("wallets"))


def wallet_reach(sets: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """Distinct wallets of each asset, and of all, over the days up to each date; ``sets`` is :func:`daily_wallet_sets` as stored.

    Per ``last_date``, ``span_days`` and ``asset_symbol``: ``asset_wallets`` used the asset within the span, ``shared_wallets`` used another
    one too, and ``all_wallets`` used any. A wallet counts once, however often it was active. Assets without a wallet have no row.
    """
    dates = sets.select(F.col("block_date").alias("last_date")).distinct()
    span = F.explode(F.array(*[F.lit(n).cast("bigint") for n in spans])).alias("span_days")
    reached = sets.select("*", span).select(
        "asset_symbol", "span_days", "wallets", F.explode(F.sequence("block_date", F.date_add("block_date", F.col("span_days").cast("int") - 1))).alias("last_date"))
    by_asset = reached.join(dates, "last_date", "left_semi").groupBy("last_date", "span_days", "asset_symbol").agg(_united(F.col("wallets")).alias("own"))
    # All other assets are those before and those after, so no asset has to meet each other one.
    question = Window.partitionBy("last_date", "span_days")
    before, after = (question.orderBy(o).rowsBetween(Window.unboundedPreceding, -1) for o in (F.asc("asset_symbol"), F.desc("asset_symbol")))
    beside = by_asset.select("*", _united(F.col("own")).over(before).alias("before"), _united(F.col("own")).over(after).alias("after"))
    others = F.theta_union("before", "after", WALLET_SKETCH_BITS)
    return beside.withColumn("others", others).select(
        "last_date", "span_days", "asset_symbol", _size(F.col("own")).alias("asset_wallets"),
        _size(F.theta_intersection("own", "others")).alias("shared_wallets"),
        _size(F.theta_union("own", "others", WALLET_SKETCH_BITS)).alias("all_wallets")).where("asset_wallets > 0")


def daily_transfer_sizes(ledger: DataFrame) -> DataFrame:
    """``(asset_name, block_date, transfer_count, sizes)``: each day's amounts as a sketch to store; undated rows are left out."""
    dated = ledger.where(F.col("block_timestamp").isNotNull())
    return dated.groupBy("asset_name", utc_date(F.col("block_timestamp")).alias("block_date")).agg(
        F.count("*").alias("transfer_count"), F.kll_sketch_agg_double(F.col("amount").cast("double"), SIZE_SKETCH_K).alias("sizes"))


def transfer_size_percentiles(sizes: DataFrame) -> DataFrame:
    """The 50th, 90th and 99th percentile of each asset's transfer amounts per day, week and month.

    ``sizes`` is :func:`daily_transfer_sizes` as stored. Weeks begin on Monday; ``period_start`` is a period's first date, whether or not it
    has transfers. Merging days in another order keeps the bound on the rank's error.
    """
    starts = {"day": F.col("block_date"), "week": F.trunc("block_date", "week"), "month": F.trunc("block_date", "month")}
    periods = F.inline(F.array(*[F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in starts.items()]))
    merged = sizes.select("asset_name", "transfer_count", "sizes", periods).groupBy("asset_name", "period", "period_start").agg(
        F.sum("transfer_count").alias("transfer_count"), F.kll_merge_agg_double("sizes", SIZE_SKETCH_K).alias("sizes"))
    return merged.select("asset_name", "period", "period_start", "transfer_count", *[
        F.kll_sketch_get_quantile_double("sizes", F.lit(p)).alias(name) for name, p in PERCENTILES.items()])
