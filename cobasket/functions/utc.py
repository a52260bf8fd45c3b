"""Date and time expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    trunc,
    unix_micros,
)


def to_microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, the unit of ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the bucket index of ``timestamp``, in steps of ``interval`` from the Unix epoch."""
    micros = unix_micros(timestamp)
    interval_micros = lit(to_microseconds(interval))
    return call_function("div", micros - pmod(micros, interval_micros), interval_micros)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def period_start(timestamp: Column | str, period: str) -> Column:
    """Return the first day of the UTC ``week`` (a Monday), ``month``, ``quarter`` or ``year``."""
    return trunc(utc_date(timestamp), period)
