"""Money that comes back: circles of three payments that return to their sender."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stablelens.operators.marts import is_real_wallet
from stablelens.operators.running import LEAST, in_ranges, running

PAIR = ("asset_name", "payer", "payee")


def _payments(ledger: DataFrame) -> DataFrame:
    """Dated payments above 0 between two different wallets."""
    payer, payee = F.col("from_address"), F.col("to_address")
    paid = is_real_wallet(payer) & is_real_wallet(payee) & (payer != payee) & (F.col("amount") > 0) & F.col("block_timestamp").isNotNull()
    return ledger.where(paid).select("asset_name", payer.alias("payer"), payee.alias("payee"), F.unix_micros("block_timestamp").alias("at"), "amount")


def _circles(links: DataFrame) -> DataFrame:
    """Each circle of links once: ``(asset_name, a, b, c, ab, bc, ca)``, where ``a`` is its wallet with the fewest links.

    Links are joined only at that wallet, so an exchange linked to very many others doesn't meet all pairs of them.
    """
    ends = links.select("asset_name", F.explode(F.array("payer", "payee")).alias("wallet"))
    busy = ends.groupBy("asset_name", "wallet").agg(F.struct(F.count("*").alias("n"), F.col("wallet").alias("name")).alias("rank"))
    rank = lambda side: busy.toDF("asset_name", side, f"{side}_rank")
    link = F.struct("first", "last", "total").alias("link")
    ranked = links.join(rank("payer"), ["asset_name", "payer"]).join(rank("payee"), ["asset_name", "payee"]).select(
        *PAIR, link, (F.col("payer_rank") < F.col("payee_rank")).alias("from_fewer")).checkpoint()
    out = ranked.where("from_fewer").select("asset_name", F.col("payer").alias("a"), F.col("payee").alias("b"), F.col("link").alias("ab"))
    back = ranked.where("NOT from_fewer").select("asset_name", F.col("payee").alias("a"), F.col("payer").alias("c"), F.col("link").alias("ca"))
    across = ranked.select("asset_name", F.col("payer").alias("b"), F.col("payee").alias("c"), F.col("link").alias("bc"))
    return out.join(back, ["asset_name", "a"]).where("b <> c").join(across, ["asset_name", "b", "c"])


def _next_payment(asked: DataFrame, payments: DataFrame, payer: str, payee: str, after: str, name: str) -> DataFrame:
    """``asked`` with the time of the pair's first payment at ``after`` or later; rows without one are dropped.

    Questions are sorted in among a pair's payments, latest first, so a pair that pays each other all the time costs one pass.
    """
    questions = asked.select("asset_name", F.col(payer).alias("payer"), F.col(payee).alias("payee"), F.col(after).alias("at")).distinct()
    paid = payments.select(*PAIR, "at").distinct().join(questions.select(*PAIR).distinct(), list(PAIR), "left_semi")
    rows = questions.withColumn("asks", F.lit(True)).unionByName(paid.withColumn("asks", F.lit(False))).withColumn("back", -F.col("at"))
    order = ("back", "asks")
    answered = running(in_ranges(rows, PAIR, order), PAIR, order, {name: (LEAST, F.when(~F.col("asks"), F.col("at")))})
    answers = answered.where(F.col("asks") & F.col(name).isNotNull()).select(
        "asset_name", F.col("payer").alias(payer), F.col("payee").alias(payee), F.col("at").alias(after), name)
    return asked.join(answers, ["asset_name", payer, payee, after])


def round_trips(ledger: DataFrame) -> DataFrame:
    """Circles in which ``sender`` pays ``second``, who then pays ``third``, who then pays ``sender``, in one asset.

    Payments at the same time count as being in order. ``returned_at`` is when all three had first happened in order, and
    ``largest_return`` the smallest of the sums that the three ever paid each other. A circle whose order holds from several of its wallets has
    a row for each as ``sender``. NULL, the zero address, undated rows and amounts of 0 don't count.
    """
    payments = _payments(ledger).checkpoint()
    links = payments.groupBy(*PAIR).agg(F.min("at").alias("first"), F.max("at").alias("last"), F.sum(F.col("amount").cast("double")).alias("total"))
    turn = lambda x, y, z: F.struct(F.col(x).alias("sender"), F.col(y).alias("second"), F.col(z).alias("third"),
                                    *[F.col(f"{p}{q}").alias(n) for p, q, n in ((x, y, "out"), (y, z, "on"), (z, x, "home"))])
    circles = _circles(links).select("asset_name", F.inline(F.array(turn("a", "b", "c"), turn("b", "c", "a"), turn("c", "a", "b"))))
    begun: Column = F.col("out.first")
    possible = circles.where((begun <= F.col("on.last")) & (begun <= F.col("home.last"))).select(
        "asset_name", "sender", "second", "third", begun.alias("sent"), F.least("out.total", "on.total", "home.total").alias("largest_return")).checkpoint()
    passed = _next_payment(possible, payments, "second", "third", "sent", "passed")
    returned = _next_payment(passed, payments, "third", "sender", "passed", "returned")
    return returned.select("asset_name", "sender", "second", "third", F.timestamp_micros("returned").alias("returned_at"), "largest_return")
