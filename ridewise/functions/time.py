"""Time expressions over wall-clock ``timestamp_ntz`` values.

Every expression here is independent of ``spark.sql.session.timeZone``:
ride times are wall-clock readings, so hours and days are taken from the
fields of the value, never through a time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms of a ride time: 'yyyy-MM-dd HH:mm:ss' with an optional
# '.SSS' millisecond part.
TIME_TEXT_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(text: Column | str) -> Column:
    """Parse ride time text into ``timestamp_ntz``; null when malformed.

    The text must have the exact shape of :data:`TIME_TEXT_PATTERN`; a shape
    match that is not a real date or time (``2025-01-32``) is null too.  It
    never raises, whatever the ANSI setting.
    """
    t = _col(text)
    return F.when(t.rlike(TIME_TEXT_PATTERN), t.try_cast("timestamp_ntz"))


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0-23 of a timestamp."""
    return F.hour(_col(ts))


def date_key(ts: Column | str) -> Column:
    """Sortable eight-digit day text 'yyyyMMdd' of a timestamp."""
    return F.date_format(_col(ts).cast("date"), "yyyyMMdd")


def hour_start(ts: Column | str) -> Column:
    """The timestamp cut to the start of its hour, as ``timestamp_ntz``."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds of a wall-clock timestamp since 1970-01-01 00:00:00."""
    return F.unix_timestamp(_col(ts))


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Ride length in seconds, each end first cut to whole seconds.

    From 10:00:00.900 to 10:00:01.100 is one second; from 10:00:00.100 to
    10:00:00.900 is zero.
    """
    return epoch_seconds(end) - epoch_seconds(start)


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Ride length in minutes (double), from whole-second ends."""
    return duration_seconds(start, end) / 60.0
