"""Time rendering at the edge of the pipeline.

Inside the engine every time is a ``TimestampType`` instant.  Text is made
only where a record leaves for a topic or an index, always for an explicit
zone, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output patterns: the news index date (a slash, then a dash) and ISO-8601 without fraction.
INDEX_DATE_PATTERN = "yyyy/MM-dd HH:mm:ss"
ISO_SECONDS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"

# Epoch seconds that a timestamp can hold: 0001-01-01 to 9999-12-31 23:59:59 UTC.
_MIN_EPOCH_SECONDS = -62135596800
_MAX_EPOCH_SECONDS = 253402300799


def wall_clock(ts: Column, zone: str) -> Column:
    """The instant ``ts`` as a ``TIMESTAMP_NTZ`` wall-clock time in ``zone``."""
    # Built from the epoch: a local time of the session zone may occur twice.
    seconds = (F.unix_micros(ts) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to an instant; null when null or out of the timestamp range."""
    s = seconds.cast("bigint")
    return F.when(s.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), F.timestamp_seconds(s))


def format_epoch(seconds: Column, zone: str = "UTC", pattern: str = INDEX_DATE_PATTERN) -> Column:
    """Epoch seconds as text in ``zone`` (default ``yyyy/MM-dd HH:mm:ss``); null stays null."""
    return F.date_format(wall_clock(epoch_to_timestamp(seconds), zone), pattern)


def _fraction(ts: Column) -> Column:
    """``.ffffff`` when the microseconds are non-zero, else empty text."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))


def stamp_utc(ts: Column) -> Column:
    """ISO-8601 UTC text with no offset suffix: ``yyyy-MM-ddTHH:mm:ss[.ffffff]``.

    The fraction and its dot are left out when the microseconds are zero.
    """
    return F.concat(F.date_format(wall_clock(ts, "UTC"), ISO_SECONDS_PATTERN), _fraction(ts))


def utc_offset(ts: Column, zone: str) -> Column:
    """The offset of ``zone`` at instant ``ts`` as ``+HH:MM`` / ``-HH:MM``."""
    seconds = F.timestamp_diff("SECOND", wall_clock(ts, "UTC"), wall_clock(ts, zone))
    mag = F.abs(seconds)
    return F.concat(
        F.when(seconds < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad((mag / 3600).cast("int").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(((mag % 3600) / 60).cast("int").cast("string"), 2, "0"),
    )


def stamp_zoned(ts: Column, zone: str = "Asia/Seoul") -> Column:
    """ISO-8601 wall-clock text in ``zone`` ending in the zone's own offset.

    ``yyyy-MM-ddTHH:mm:ss[.ffffff]+HH:MM``; the offset is that of ``zone`` at
    that instant, not the session's.
    """
    return F.concat(
        F.date_format(wall_clock(ts, zone), ISO_SECONDS_PATTERN), _fraction(ts), utc_offset(ts, zone)
    )
