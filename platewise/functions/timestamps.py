"""Timestamp parsing and UTC calendar parts.

Feeds carry instants; reports group them by UTC calendar fields.  Spark
evaluates ``hour``/``to_date`` in the session time zone, so these helpers first
move an instant to its UTC wall-clock (``TIMESTAMP_NTZ``) and take the parts
from that: the results do not depend on the session's time-zone setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted order-date text: seconds precision, optionally with 3 or 6 fraction digits.
ORDER_DATE_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3}|\.\d{6})?$"
_PARSE_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS] XXX"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(text, accepted: str = ORDER_DATE_TEXT) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.fff|.ffffff]`` text as a UTC instant.

    Text of any other shape, or an impossible date, gives null instead of an
    error, so dirty rows never fail a job.
    """
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit(" +00:00")), F.lit(_PARSE_PATTERN))
    return F.when(t.rlike(accepted), parsed)


def epoch_ms_to_timestamp(ms) -> Column:
    """Epoch milliseconds (integer or fractional) floored to a whole-second instant."""
    return F.timestamp_seconds(F.floor(_col(ms) / F.lit(1000)))


def utc_wall(ts) -> Column:
    """The UTC wall-clock reading of an instant, as ``TIMESTAMP_NTZ``.

    Counted from the epoch, so hours that a clock change repeats in the session's time zone stay apart.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch)


def utc_date(ts) -> Column:
    return F.to_date(utc_wall(ts))


def utc_hour(ts) -> Column:
    return F.hour(utc_wall(ts))


def utc_weekday_name(ts) -> Column:
    """English weekday name (Sunday ... Saturday) of the UTC date."""
    return F.date_format(utc_wall(ts), "EEEE")
