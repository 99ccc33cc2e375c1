"""Date and time arithmetic on timezone-naive timestamps.

Retail timestamps have no time zone. ``timestampdiff``, ``date_trunc`` and ``unix_micros`` are avoided because
they would interpret them in the session time zone and shift some values around daylight-saving transitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import extract, last_day, lit, make_dt_interval, trunc


def day_interval(days: int) -> Column:
    """Return an interval of ``days`` 24-hour periods."""
    return make_dt_interval(lit(days))


def elapsed_days(start: Column, end: Column) -> Column:
    """Count the full 24-hour periods between two timestamps: 23:00 to 01:00 the next day is 0."""
    return extract(lit("DAY"), end - start).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since 1970-01-01, without time zone conversion."""
    since_epoch = timestamp - lit("1970-01-01").cast("timestamp_ntz")
    return (since_epoch.cast("decimal(20, 6)") * 1_000_000).cast("bigint")


def month_end(timestamp: Column) -> Column:
    """Return the last day of the timestamp's calendar month."""
    return last_day(timestamp.cast("date"))


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return trunc(timestamp.cast("date"), "week")
