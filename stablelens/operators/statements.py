"""Account statements from the transfer ledger: balances after each transfer, and how long tokens are held.

An account's transfers are taken in the order of their blocks, then of transaction hash and log index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stablelens.functions.amounts import RAW, high_part, low_part, narrowed, negated, to_tokens, wide, wide_minus, wide_plus, widened, zero_raw
from stablelens.operators.marts import is_real_wallet
from stablelens.operators.running import LAST, LEAST, SUM, in_ranges, running

ACCOUNT = ("asset_name", "account")
EVENT_ORDER = ("block_number", "transaction_hash", "log_index")


def units_of(amount: Column) -> Column:
    """A token amount as a whole number of 10^-18 units."""
    whole = F.floor(amount).cast("decimal(20,0)")
    one = F.lit(10**18).cast("decimal(19,0)")
    return (whole * one + (amount % F.lit(1).cast("decimal(1,0)") * one).cast("decimal(18,0)")).cast(RAW)


def account_changes(ledger: DataFrame) -> DataFrame:
    """A row for each ledger row and account in it; a transfer to oneself is one row that changes nothing."""
    itself = F.col("from_address").eqNullSafe(F.col("to_address"))
    units = F.col("_units")
    leg = lambda account, change: F.struct(F.col(account).alias("account"), change.cast(RAW).alias("change_units"))
    legs = F.when(itself, F.array(leg("to_address", zero_raw()))).otherwise(F.array(leg("from_address", negated(units)), leg("to_address", units)))
    return ledger.withColumn("_units", units_of(F.col("amount"))).select(
        "asset_name", *EVENT_ORDER, "block_timestamp", F.inline(legs))


def balance_after_transfer(ledger: DataFrame) -> DataFrame:
    """Every account's balance of each asset after each of its transfers, starting from 0.

    ``ledger`` is the clean transfer ledger with its ``block_number``. A balance below 0 shows that the account held tokens before
    the ledger begins. NULL and the zero address are accounts like others. A balance of more than 20 whole digits is NULL,
    and later ones are still right. An account with most of all transfers is spread over many tasks.
    """
    ranged = in_ranges(account_changes(ledger), ACCOUNT, EVENT_ORDER)
    change = F.col("change_units")
    summed = running(ranged, ACCOUNT, EVENT_ORDER, {"_high": (SUM, high_part(change)), "_low": (SUM, low_part(change))})
    return summed.select(
        "asset_name", "account", "transaction_hash", "log_index", "block_timestamp", to_tokens(change).alias("change"),
        to_tokens(narrowed(wide(F.col("_high"), F.col("_low")))).alias("balance"))


def token_holding_times(ledger: DataFrame) -> DataFrame:
    """What each account sent, matched with what it had received earliest, and what it still holds.

    All received amounts are laid end to end, and so are all sent ones as far as the account had received enough by then. Where two
    stretches overlap, the overlap was received by the one transfer and sent by the other. Of a sent amount, what the account had not
    received before has NULL in the columns of a received transfer; what is never sent has NULL in those of a sent one. Amounts of 0
    and transfers to oneself don't count, nor do NULL and the zero address. Neither step gathers an account in one task.
    """
    moves = account_changes(ledger).where((F.col("change_units") != 0) & is_real_wallet(F.col("account")))
    change, amount = F.col("change_units"), F.when(F.col("change_units") < 0, negated(F.col("change_units"))).otherwise(F.col("change_units"))
    received, sent = (F.when(side, amount).otherwise(zero_raw()) for side in (change > 0, change < 0))
    parts = {"_in_high": high_part(received), "_in_low": low_part(received), "_out_high": high_part(sent), "_out_low": low_part(sent)}
    totals = running(in_ranges(moves, ACCOUNT, EVENT_ORDER), ACCOUNT, EVENT_ORDER, {n: (SUM, c) for n, c in parts.items()})
    # Before each transfer: all received, all sent, and the balance.
    before = lambda high, low, own: wide((high - high_part(own)).cast(RAW), (low - low_part(own)).cast(RAW))
    total = {n: F.col(n) for n in parts}
    totals = totals.select(
        *ACCOUNT, *EVENT_ORDER, "_range", "block_timestamp", (change > 0).alias("_is_in"), amount.alias("_amount"),
        before(total["_in_high"], total["_in_low"], received).alias("_received"), before(total["_out_high"], total["_out_low"], sent).alias("_sent"),
        before(total["_in_high"] - total["_out_high"], total["_in_low"] - total["_out_low"], change).alias("_held")).checkpoint()
    # At the lowest balance so far, all that was missing is known to be older than the ledger.
    placed = running(totals, ACCOUNT, EVENT_ORDER, {"_lowest": (LEAST, F.col("_held"))}).withColumn(
        "_queue", wide_minus(F.col("_held"), F.col("_lowest"))).withColumn("_asked", widened(F.col("_amount")))
    enough = F.col("_is_in") | (F.col("_queue") >= F.col("_asked"))
    placed = placed.withColumn("_covered", F.when(enough, F.col("_amount")).otherwise(narrowed(F.col("_queue"))))
    placed = placed.withColumn("_start", F.when(F.col("_is_in"), F.col("_received")).otherwise(wide_plus(F.col("_sent"), F.col("_lowest"))))
    placed = placed.withColumn("_end", wide_plus(F.col("_start"), F.when(enough, F.col("_asked")).otherwise(F.col("_queue")))).checkpoint()

    stretch = F.struct("transaction_hash", "log_index", "block_timestamp", F.col("_end").alias("end"))
    covered = placed.where("_covered > 0").select(
        *ACCOUNT, F.col("_start").alias("at"), F.when(F.col("_is_in"), stretch).alias("received"), F.when(~F.col("_is_in"), stretch).alias("sent"))
    # What follows the last sent stretch is still held; its stretch has no end.
    nothing = F.struct(zero_raw().alias("high"), zero_raw().alias("low"))
    held = placed.groupBy(*ACCOUNT).agg(F.coalesce(F.max(F.when(~F.col("_is_in") & (F.col("_covered") > 0), F.col("_end"))), nothing).alias("at"))
    none = covered.schema["sent"].dataType
    still = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in none.fields])
    markers = covered.unionByName(held.select("*", F.lit(None).cast(none).alias("received"), still.alias("sent")))
    markers = markers.withColumn("_kind", F.col("sent").isNotNull()).withColumns({"_high": F.col("at.high"), "_low": F.col("at.low")})
    order = ("_high", "_low", "_kind")
    both = running(in_ranges(markers, ACCOUNT, order), ACCOUNT, order, {"_from": (LAST, F.col("received")), "_to": (LAST, F.col("sent"))})
    open_ended = F.col("_to.end").isNull()
    overlap = both.where((F.col("_from.end") > F.col("at")) & F.col("_to").isNotNull() & (open_ended | (F.col("_to.end") > F.col("at"))))
    until = F.when(open_ended, F.col("_from.end")).otherwise(F.least("_from.end", "_to.end"))
    seconds = (F.unix_micros("_to.block_timestamp") - F.unix_micros("_from.block_timestamp")) / F.lit(1e6)
    matched = overlap.select(
        *ACCOUNT, F.col("_from.transaction_hash").alias("received_hash"), F.col("_from.log_index").alias("received_log_index"),
        F.col("_to.transaction_hash").alias("sent_hash"), F.col("_to.log_index").alias("sent_log_index"),
        to_tokens(narrowed(wide_minus(until, F.col("at")))).alias("amount"), seconds.alias("held_seconds"))
    older = placed.where(~F.col("_is_in") & (F.col("_covered") < F.col("_amount"))).select(
        *ACCOUNT, F.lit(None).cast("string").alias("received_hash"), F.lit(None).cast("bigint").alias("received_log_index"),
        F.col("transaction_hash").alias("sent_hash"), F.col("log_index").alias("sent_log_index"),
        to_tokens((F.col("_amount") - F.col("_covered")).cast(RAW)).alias("amount"), F.lit(None).cast("double").alias("held_seconds"))
    return matched.unionByName(older)
