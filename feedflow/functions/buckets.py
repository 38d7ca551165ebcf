"""Zone-independent UTC time buckets (hour, minute, day) from instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_floor(ts: Column, seconds: int) -> Column:
    """The instant floored to a multiple of ``seconds`` since the epoch (UTC buckets)."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step).cast("long") * step)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def epoch_day(seconds: Column) -> Column:
    """UTC calendar day of epoch seconds; null beyond the year 9999 or before the year 1."""
    day = F.floor(seconds / 86_400)
    return F.date_from_unix_date(F.when(day.between(-719_162, 2_932_896), day).try_cast("int"))
