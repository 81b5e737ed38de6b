"""Unusual days of an asset, the wallets behind them, and the assets behind the latest change in volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stablelens.functions.amounts import RAW, high_part, low_part, negated, to_tokens, wide, zero_raw
from stablelens.operators.marts import is_real_wallet

METRICS = ("quantity_transferred", "net_issuance")
PRIOR_ROWS = 7
DEVIATIONS = 3.0


def _unusual_days(flows: DataFrame, prior_rows: int, deviations: float) -> DataFrame:
    """The rows of :func:`flow_anomaly_days` with ``prior_dates``, the dates that each was compared with."""
    number = lambda metric: F.coalesce(F.col(metric).cast("double"), F.lit(0.0))
    series = flows.select("block_date", "asset_name", "asset_symbol", F.inline(F.array(
        *[F.struct(F.lit(m).alias("metric"), number(m).alias("value")) for m in METRICS])))
    before = Window.partitionBy("asset_name", "metric").orderBy("block_date").rowsBetween(-prior_rows, -1)
    # Equal values have exactly their own mean and no deviation, which sums of doubles may miss by a rounding.
    level = F.min("value").over(before) == F.max("value").over(before)
    judged = series.select(
        "*",
        F.collect_list("block_date").over(before).alias("prior_dates"),
        F.when(level, F.min("value").over(before)).otherwise(F.avg("value").over(before)).alias("trailing_mean"),
        F.when(level, F.lit(0.0)).otherwise(F.stddev_samp("value").over(before)).alias("trailing_stddev"),
    ).where(F.size("prior_dates") == prior_rows)
    away = F.col("value") - F.col("trailing_mean")
    return judged.where(F.abs(away) > F.lit(deviations) * F.col("trailing_stddev")).withColumn(
        "deviations", F.try_divide(away, F.col("trailing_stddev")))


def flow_anomaly_days(flows: DataFrame, prior_rows: int = PRIOR_ROWS, deviations: float = DEVIATIONS) -> DataFrame:
    """Days whose volume or net issuance is over ``deviations`` standard deviations from the asset's trailing mean.

    ``flows`` is the daily flows mart; NULL amounts count as 0. A day is compared with the asset's ``prior_rows`` rows before it; days with
    fewer aren't judged. After equal values any other value is unusual, and ``deviations`` is NULL.
    """
    return _unusual_days(flows, prior_rows, deviations).select(
        "block_date", "asset_name", "metric", "asset_symbol", "value", "trailing_mean", "trailing_stddev", "deviations")


def _exact_change(now: Column, prior: Column, n: int | Column) -> Column:
    """``n`` times the change against the mean of ``n`` prior values, without a division."""
    return F.try_subtract(F.try_multiply(now, n), prior)


def flow_anomaly_drivers(flows: DataFrame, tracked_units: DataFrame, k: int = 5, prior_rows: int = PRIOR_ROWS,
                         deviations: float = DEVIATIONS) -> DataFrame:
    """For each day of unusual volume, the ``k`` wallets whose own volume moved most in the same direction.

    A wallet's volume counts a transfer to itself once. Transfers are first summed by asset, day and wallet, map-side, so neither a busy
    wallet nor a busy asset gathers in one task; only days that some anomaly was compared with go further.
    """
    unusual = _unusual_days(flows, prior_rows, deviations).where(F.col("metric") == METRICS[0])
    days = unusual.select(
        "asset_name", F.col("block_date").alias("day"), (F.col("value") > F.col("trailing_mean")).alias("up"),
        F.explode(F.concat(F.array("block_date"), "prior_dates")).alias("block_date"))
    wallets = tracked_units.select("asset_name", "block_date", "units18", F.explode(
        F.array_distinct(F.array("from_address", "to_address"))).alias("wallet_address"))
    volumes = wallets.where(is_real_wallet(F.col("wallet_address"))).groupBy("asset_name", "block_date", "wallet_address").agg(
        F.try_sum("units18").cast(RAW).alias("units"))
    total = lambda on_day: F.coalesce(F.try_sum(F.when(on_day, F.col("units"))), zero_raw()).cast(RAW)
    compared = volumes.join(days, ["asset_name", "block_date"]).groupBy("asset_name", "day", "up", "wallet_address").agg(
        total(F.col("block_date") == F.col("day")).alias("_now"), total(F.col("block_date") != F.col("day")).alias("_prior"))
    # The change against the mean, times the number of prior rows, can pass 38 digits.
    times = F.lit(prior_rows).cast("decimal(2,0)")
    change = lambda part: (part(F.col("_now")) * times - part(F.col("_prior"))).cast(RAW)
    toward = lambda units: F.when(F.col("up"), units).otherwise(negated(units)).cast(RAW)
    moved = compared.withColumn("_change", wide(toward(change(high_part)), toward(change(low_part)))).where(
        (F.col("_change.high") > 0) | ((F.col("_change.high") == 0) & (F.col("_change.low") > 0)))
    order = Window.partitionBy("asset_name", "day").orderBy(F.col("_change").desc(), "wallet_address")
    size = F.col("_change.high").cast("double") * 1e20 + F.col("_change.low").cast("double")
    tokens = lambda units: to_tokens(F.col(units)).cast("double")
    return moved.withColumn("driver_rank", F.row_number().over(order)).where(F.col("driver_rank") <= k).select(
        F.col("day").alias("block_date"), "asset_name", F.col("driver_rank").cast("bigint").alias("driver_rank"), "wallet_address",
        tokens("_now").alias("wallet_volume"), (tokens("_prior") / prior_rows).alias("prior_avg"),
        (F.when(F.col("up"), size).otherwise(-size) / prior_rows / 1e18).alias("change"))


def volume_change_by_asset(flows: DataFrame, prior_days: int = PRIOR_ROWS) -> DataFrame:
    """Each asset's part in the latest day's change of volume against the mean of up to ``prior_days`` earlier days.

    Days are those on which any asset has a row; an asset without a row on one counts 0 there.
    """
    newest = flows.select("block_date").distinct().orderBy(F.col("block_date").desc()).limit(prior_days + 1)
    days = newest.select("block_date", F.row_number().over(Window.orderBy(F.col("block_date").desc())).alias("_place"))
    prior = days.where("_place > 1").agg(F.count("*")).scalar()
    volume = F.coalesce(F.col("quantity_transferred"), F.lit(0).cast("decimal(38,18)"))
    total = lambda on_day: F.coalesce(F.try_sum(F.when(on_day, volume)), F.lit(0)).cast("decimal(38,18)")
    by_asset = flows.join(F.broadcast(days), "block_date", "left").groupBy("asset_name", "asset_symbol", "issuer").agg(
        total(F.col("_place") == 1).alias("_latest"), total(F.col("_place") > 1).alias("_prior")).withColumn("_n", prior)
    # Without prior days the whole latest volume is the change.
    change = _exact_change(F.col("_latest"), F.col("_prior"), F.greatest("_n", F.lit(1)).cast("decimal(2,0)"))
    prior_avg = F.coalesce(F.try_divide(F.col("_prior").cast("double"), F.col("_n").cast("double")), F.lit(0.0))
    changed = by_asset.withColumn("_change", change)
    everything = Window.partitionBy()
    return changed.select(
        "asset_name", "asset_symbol", "issuer", F.col("_latest").cast("double").alias("latest_volume"), prior_avg.alias("prior_avg_volume"),
        (F.col("_latest").cast("double") - prior_avg).alias("volume_change"),
        F.try_divide(F.col("_change").cast("double"), F.try_sum("_change").over(everything).cast("double")).alias("share_of_change"),
        F.row_number().over(Window.orderBy(F.abs("_change").desc(), "asset_name")).cast("bigint").alias("driver_rank"))
