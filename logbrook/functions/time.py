"""UTC calendar helpers that do not depend on the session time zone.

Days, hours and minutes are cut from epoch arithmetic, so a query gives the
same answer whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000
# Milliseconds whose microsecond count still fits a long (the range of a Spark timestamp).
_MAX_MILLIS = 9_223_372_036_854_775


def millis_to_timestamp(millis: Column) -> Column:
    """Epoch milliseconds as a timestamp; null when outside the timestamp range."""
    return F.when(millis.between(-_MAX_MILLIS, _MAX_MILLIS), F.timestamp_millis(millis))


def _floor_to(ts: Column, unit_micros: int) -> Column:
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


def utc_minute(ts: Column) -> Column:
    return _floor_to(ts, _MICROS_PER_MINUTE)


def utc_hour(ts: Column) -> Column:
    return _floor_to(ts, _MICROS_PER_HOUR)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY
    return F.date_from_unix_date(days.cast("int"))
