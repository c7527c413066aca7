"""Time helpers that give UTC results whatever the session time zone is.

Buckets are computed from epoch seconds or microseconds, so a minute, an hour
or a day always means a UTC one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_time(ts, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that contains ``ts``."""
    micros = F.unix_micros(_col(ts))
    width = F.lit(seconds * MICROS)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def floor_second(ts) -> Column:
    return floor_time(ts, 1)


def floor_minute(ts) -> Column:
    return floor_time(ts, 60)


def floor_hour(ts) -> Column:
    return floor_time(ts, 3600)


def utc_date(ts) -> Column:
    """Calendar date of ``ts`` in UTC."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(86400 * MICROS)).cast("int")
    return F.date_from_unix_date(days)


def lookback_start(ts, seconds: int) -> Column:
    return _col(ts) - F.make_dt_interval(secs=F.lit(seconds))


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds, with microsecond precision, as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS))


def utc_text(ts) -> Column:
    """``ts`` as UTC text, 'yyyy-MM-dd HH:mm:ss', computed from its epoch value.

    No local clock is involved, which would lack or repeat an hour when daylight saving changes.
    """
    second = F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS)), F.lit(86400))
    two = lambda number: F.lpad(number.cast("int").cast("string"), 2, "0")
    clock = F.concat_ws(":", two(F.floor(second / 3600)), two(F.floor(second / 60) % 60), two(second % 60))
    return F.concat(utc_date(ts).cast("string"), F.lit(" "), clock)


def parse_wire_time(text) -> Column:
    """Parse the wire format of a request time.

    Accepts 'yyyy-MM-dd HH:mm:ss' (no zone, taken as UTC) or ISO-8601 with a
    'T', optional fraction and an offset ('Z', '+07:00', '+0700' or '+07'); anything else is NULL.
    """
    text = _col(text)
    plain = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    iso = [F.try_to_timestamp(text, F.lit(f"yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]{offset}"))
           for offset in ("XXX", "XX", "X")]
    return F.coalesce(plain, *iso)


def coerce_time(text) -> Column:
    """Parse free-form time text; NULL when it cannot be read.

    Tries the wire format (UTC), ISO-8601 with an offset, then Spark's default
    timestamp parsing. Text without a zone is UTC, whatever the session's zone.
    """
    text = _col(text)
    as_utc = [F.try_to_timestamp(F.concat(text, F.lit(end))) for end in ("Z", " 00:00:00Z")]
    return F.coalesce(parse_wire_time(text), *as_utc, F.try_to_timestamp(text))
