"""Exact token and ether amounts.

Spark's decimal arithmetic silently drops fractional digits once a result
would need more than 38 digits (``dec(38,0) / 10^18`` keeps only six places).
Every amount in this library is therefore carried as a whole number of
10^-18 units ("units18", ``decimal(38,0)``): wei already is, and a token's raw
quantity becomes one by multiplying with ``10^(18 - decimals)``. Sums and
differences stay exact in that unit, and each output column is converted to
``decimal(38,18)`` exactly once, with :func:`to_tokens`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

RAW = DecimalType(38, 0)
AMOUNT = DecimalType(38, 18)

# The all-zero address: the sender of a mint and the receiver of a burn.
ZERO_ADDRESS = "0x" + "0" * 40

# Whole token digits an 18-place amount can hold in decimal(38,18).
MAX_WHOLE_DIGITS = 20
MAX_DECIMALS = 18

_DIGITS = "0123456789"


def whole_number(text: Column) -> Column:
    """Read decimal text as ``decimal(38,0)``.

    Text of 1 to 38 ASCII digits gives that number; anything else (empty text,
    ``n/a``, signs, spaces, 39 or more digits) and NULL give NULL. Never raises.
    """
    is_digits = (F.length(text).between(1, 38)) & (F.translate(text, _DIGITS, "") == F.lit(""))
    return F.when(is_digits, text.cast(RAW))


def is_unreadable_whole_number(text: Column) -> Column:
    """True for present text that :func:`whole_number` cannot read."""
    return text.isNotNull() & whole_number(text).isNull()


def zero_raw() -> Column:
    return F.lit(0).cast(RAW)


def pow10_raw(exponent: Column) -> Column:
    """Exact ``10^exponent`` as ``decimal(38,0)`` for 0 <= exponent <= 37."""
    return F.concat(F.lit("1"), F.repeat(F.lit("0"), exponent.cast("int"))).cast(RAW)


def scale_to_units18(decimals: Column) -> Column:
    """Factor that turns a raw quantity with ``decimals`` places into units18."""
    return pow10_raw(F.lit(MAX_DECIMALS) - decimals)


def largest_raw_quantity(decimals: Column) -> Column:
    """Largest raw quantity whose token amount has at most 20 whole digits.

    That is ``10^(20 + decimals) - 1``, written as that many nines so that it
    fits ``decimal(38,0)`` even for 18 decimals.
    """
    return F.repeat(F.lit("9"), (F.lit(MAX_WHOLE_DIGITS) + decimals).cast("int")).cast(RAW)


def raw_to_units18(raw: Column, scale: Column, limit: Column) -> Column:
    """Raw quantity in units18, or NULL when unknown or wider than 20 whole digits.

    ``scale`` and ``limit`` come from :func:`scale_to_units18` and
    :func:`largest_raw_quantity` evaluated once per registry row, so no power of
    ten is rebuilt per transfer.
    """
    return F.when(raw <= limit, raw * scale).cast(RAW)


def to_tokens(units18: Column) -> Column:
    """Place the decimal point 18 digits from the right, exactly.

    Casting the text ``<digits>E-18`` to ``decimal(38,18)`` moves the point
    without any arithmetic, so no digit is rounded. Values of 10^20 or more
    cannot be held and give NULL.
    """
    return F.concat(units18.cast("string"), F.lit("E-18")).try_cast(AMOUNT)


# Running totals of a busy account can pass 38 digits. They are kept in two parts, high * 10^20 + low with 0 <= low < 10^20,
# as a struct that sorts like the number.
_PART = "100000000000000000000"


def _part() -> Column:
    return F.lit(_PART).cast("decimal(21,0)")


def negated(units: Column) -> Column:
    """``-units``. Spark's own minus sign rounds decimals to 34 digits."""
    return (zero_raw() - units).cast(RAW)


def high_part(units: Column) -> Column:
    """What is added up to give a wide total's ``high``; goes with :func:`low_part`."""
    return ((units - units % _part()) / _part()).cast(RAW)


def low_part(units: Column) -> Column:
    return (units % _part()).cast(RAW)


def wide(high: Column, low: Column) -> Column:
    """A wide number from sums of its parts."""
    rest = F.pmod(low, _part())
    return F.struct((high + (low - rest) / _part()).cast(RAW).alias("high"), rest.cast(RAW).alias("low"))


def wide_minus(a: Column, b: Column) -> Column:
    return wide((a["high"] - b["high"]).cast(RAW), (a["low"] - b["low"]).cast(RAW))


def wide_plus(a: Column, b: Column) -> Column:
    return wide((a["high"] + b["high"]).cast(RAW), (a["low"] + b["low"]).cast(RAW))


def widened(units: Column) -> Column:
    return wide(high_part(units), low_part(units))


def narrowed(number: Column) -> Column:
    """A wide number as ``decimal(38,0)``, or NULL beyond 38 digits."""
    high, low = number["high"], number["low"]
    borrowed = (high < 0) & (low > 0)
    size_high = F.when(borrowed, negated(high) - 1).when(high < 0, negated(high)).otherwise(high)
    size_low = F.when(borrowed, _part() - low).otherwise(low)
    fits = size_high < F.lit(10**18)
    size = F.when(fits, size_high).cast("decimal(18,0)") * _part() + size_low
    return F.when(high < 0, negated(size)).otherwise(size).cast(RAW)
