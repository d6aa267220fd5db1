"""Time expressions: RFC 3339 parsing, local campus time, response formats.

Every expression here is a built-in Spark expression, so it runs inside
whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Campus local time is UTC+8 with no daylight saving.
LOCAL_OFFSET_HOURS = 8

# RFC 3339 date-time: date, 'T', time with optional fraction, then 'Z' or +-HH:MM.
RFC3339_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|([+-])(\d{2}):(\d{2}))$"
)


def ntz(value: datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal built from text, so no time zone takes part."""
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def interval(delta: timedelta) -> Column:
    """A day-time interval literal for a Python ``timedelta``."""
    micros = (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.expr(f"make_dt_interval(0, 0, 0, {micros / 1_000_000:.6f})")


def _offset_len(text: Column) -> Column:
    """Characters of the offset suffix: 1 for 'Z', else 6 (+-HH:MM)."""
    return F.when(text.endswith("Z"), F.lit(1)).otherwise(F.lit(6))


def wall_time(text: Column) -> Column:
    """Wall-clock time written in an RFC 3339 text, ignoring its offset; null if invalid.

    One regular-expression test validates the shape; the parts are then cut
    at fixed positions, which keeps the generated code small.
    """
    body = F.substring(text, F.lit(1), F.length(text) - _offset_len(text))
    return F.when(text.rlike(RFC3339_PATTERN), body.try_cast("timestamp_ntz"))


def rfc3339_offset_minutes(text: Column) -> Column:
    """Signed offset of an RFC 3339 text in minutes (0 for 'Z'); null if invalid."""
    suffix = F.substring(text, -6, 6)
    hours = F.substring(suffix, 2, 2).try_cast("int")
    minutes = F.substring(suffix, 5, 2).try_cast("int")
    magnitude = hours * 60 + minutes
    signed = F.when(F.substring(suffix, 1, 1) == "-", -magnitude).otherwise(magnitude)
    return (F.when(text.endswith("Z"), F.lit(0))
            .when((hours <= 23) & (minutes <= 59), signed))


def rfc3339_to_utc(text: Column) -> Column:
    """UTC wall time of an RFC 3339 date-time text; null when the text is not valid."""
    offset = rfc3339_offset_minutes(text)
    return F.timestamp_add("MINUTE", -offset, wall_time(text))


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / 3600e6


def seconds_of_day(ts: Column) -> Column:
    """Seconds after midnight of a timestamp's wall-clock time."""
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts))).cast("int")


def to_local(ts: Column) -> Column:
    """UTC wall time shifted to campus local time."""
    return ts + F.expr(f"INTERVAL {LOCAL_OFFSET_HOURS} HOURS")


def local_date(ts: Column) -> Column:
    """Campus local calendar date of a UTC timestamp."""
    return F.to_date(to_local(ts))


def local_clock(ts: Column) -> Column:
    """Campus local time of day as ``HH:mm:ss`` (24-hour)."""
    return F.date_format(to_local(ts), "HH:mm:ss")


def minutes_between(later: Column, earlier: Column) -> Column:
    """Fractional minutes from ``earlier`` to ``later``."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / 60e6


def json_time(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.fraction]Z`` with trailing zeros of the fraction dropped."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    return F.concat(whole, F.when(fraction != "", F.concat(F.lit("."), fraction)).otherwise(F.lit("")),
                    F.lit("Z"))
