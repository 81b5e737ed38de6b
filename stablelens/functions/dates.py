"""UTC calendar days, independent of the session time zone.

Block times are instants. ``F.to_date`` would read them in the session's zone,
which the caller owns, so the day is computed from the epoch instead. The
lookback bound is a timestamp literal, which Parquet can use to skip row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp; NULL stays NULL."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def to_date_value(value: dt.date | str | None) -> dt.date:
    """Normalise an ``as_of`` argument; ``None`` means today in UTC."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def lookback_start(as_of: dt.date | str | None, lookback_days: int) -> dt.date:
    """First UTC date inside the window: ``as_of - lookback_days``."""
    if lookback_days < 0:
        raise ValueError("lookback_days must not be negative")
    return to_date_value(as_of) - dt.timedelta(days=lookback_days)


def start_of_day_utc(day: dt.date) -> dt.datetime:
    """Midnight UTC of ``day`` as an aware datetime (a Spark timestamp literal)."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
