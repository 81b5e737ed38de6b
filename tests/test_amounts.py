"""Whole-number reading and exact token amounts."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from stablelens.functions.amounts import (
    largest_raw_quantity,
    raw_to_units18,
    scale_to_units18,
    to_tokens,
    whole_number,
)
from stablelens.functions.dates import utc_date

D = decimal.Decimal


def test_whole_number_reads_only_1_to_38_ascii_digits(spark):
    texts = ["0", "007", "1" * 38, "1" * 39, "", "n/a", " 12", "12 ", "-5", "+5", "1e5", "1.0", "١٢", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(whole_number(F.col("t"))).collect()]
    assert got == [D(0), D(7), D("1" * 38), None, None, None, None, None, None, None, None, None, None, None]


def _tokens(spark, raw: str | None, decimals: int):
    df = spark.createDataFrame([(raw, decimals)], "q string, d bigint")
    units = raw_to_units18(whole_number(F.col("q")), scale_to_units18(F.col("d")), largest_raw_quantity(F.col("d")))
    return df.select(to_tokens(units).alias("a")).first()["a"]


def test_amounts_move_the_point_without_rounding(spark):
    assert _tokens(spark, "1", 18) == D("0.000000000000000001")
    assert _tokens(spark, "123456789012345678901234567890123456", 18) == D("123456789012345678.901234567890123456")
    assert _tokens(spark, "99999999999999999999" + "0" * 6, 6) == D("99999999999999999999")
    assert _tokens(spark, "123", 0) == D(123)
    assert _tokens(spark, "12345", 2) == D("123.45")


def test_amounts_beyond_twenty_whole_digits_are_unknown(spark):
    assert _tokens(spark, "1" + "0" * 20, 0) is None
    assert _tokens(spark, "1" + "0" * 26, 6) is None
    assert _tokens(spark, None, 6) is None
    assert _tokens(spark, "n/a", 6) is None


def test_sums_of_units_stay_exact(spark):
    rows = [("1",), ("2",), ("99999999999999999999999999999999999",)]
    df = spark.createDataFrame(rows, "q string")
    units = raw_to_units18(whole_number(F.col("q")), scale_to_units18(F.lit(18)), largest_raw_quantity(F.lit(18)))
    total = df.select(units.alias("u")).agg(to_tokens(F.sum("u").cast("decimal(38,0)")).alias("t")).first()["t"]
    assert total == D("100000000000000000.000000000000000002")


def test_utc_date_ignores_the_session_time_zone(spark):
    import datetime as dt

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        ts = dt.datetime(2024, 3, 15, 0, 30, tzinfo=dt.timezone.utc)
        late = dt.datetime(2024, 3, 14, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,), (late,)], "ts timestamp")
        got = [r[0] for r in df.select(utc_date(F.col("ts"))).collect()]
        assert got == [dt.date(2024, 3, 15), dt.date(2024, 3, 14)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
