"""Timestamp arithmetic that is independent of the session time zone.

``date_trunc``, ``date_format``, ``unix_micros`` and ``timestampdiff`` first cast a ``timestamp_ntz`` to the
session time zone, which shifts timestamps that fall in a daylight-saving gap. These helpers avoid that cast.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the unit of ``to_micros``.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
# Four equal time-of-day buckets, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")
DAY_PART_HOURS = 24 // len(DAY_PARTS)

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND_SQL = "INTERVAL '0.000001' SECOND"


def timestamp_ntz_literal(time: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` would interpret a Python datetime in the system time zone."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def to_micros(time: Column) -> Column:
    """Convert a ``timestamp_ntz`` to wall-clock microseconds since 1970-01-01."""
    return F.call_function("div", time - F.expr(_EPOCH_SQL), F.expr(_MICROSECOND_SQL))


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``; the inverse of ``to_micros``."""
    return F.expr(_EPOCH_SQL) + F.expr(_MICROSECOND_SQL) * micros


def floor_to(micros: Column, unit: Column | int) -> Column:
    """Round down to a multiple of ``unit``, including for negative (pre-1970) values."""
    return micros - F.pmod(micros, F.lit(unit))


def hours(count: Column | int) -> Column:
    """Build an interval of ``count`` hours for timestamp arithmetic."""
    return F.make_dt_interval(hours=F.lit(count))


def hour_of_day(time: Column | str) -> Column:
    """Return the hour of the day, 0 to 23."""
    return F.hour(time)


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return time.cast("date").cast("timestamp_ntz") + hours(hour_of_day(time))


def day_of_week(time: Column) -> Column:
    """Return the full English name of the weekday."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(time.cast("date")))


def is_weekend(time: Column) -> Column:
    """Return true for Saturday and Sunday."""
    return F.weekday(time.cast("date")) >= WEEKDAYS.index("Saturday")


def week_part(time: Column) -> Column:
    """One of eight parts of the week, such as ``weekday morning``."""
    day_part = F.get(
        F.lit(list(DAY_PARTS)), (hour_of_day(time) / DAY_PART_HOURS).cast("int")
    )
    return F.concat_ws(
        " ", F.when(is_weekend(time), "weekend").otherwise("weekday"), day_part
    )


def event_date() -> Column:
    """Derive the ``event_date`` column from ``event_timestamp``."""
    return F.col("event_timestamp").cast("date").alias("event_date")
