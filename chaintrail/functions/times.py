"""Arithmetic on UTC `timestamp_ntz` columns, independent of the session time zone.

Spark's built-in conversions interpret a `timestamp_ntz` in the session time zone, which shifts
results and breaks at daylight saving transitions. These helpers use offsets from the epoch instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    interval = end - start
    seconds = interval.cast("bigint")
    fraction = interval - seconds.cast("interval second")
    return seconds * MICROS_PER_SECOND + (fraction * MICROS_PER_SECOND).cast("bigint")


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional number of days from `start` to `end`."""
    return micros_between(start, end) / MICROS_PER_DAY


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return micros_between(F.expr(_EPOCH), timestamp)


def epoch_seconds(timestamp: Column) -> Column:
    """Return seconds since the Unix epoch, truncating any fraction."""
    return (timestamp - F.expr(_EPOCH)).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC `timestamp_ntz`; the inverse of `epoch_micros`."""
    seconds = (micros.cast("decimal(19,0)") / MICROS_PER_SECOND).cast("decimal(18,6)")
    return F.expr(_EPOCH) + seconds.cast("interval second")


def as_instant(timestamp: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to a timezone-aware timestamp."""
    return F.timestamp_micros(epoch_micros(timestamp))


def as_utc(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a UTC `timestamp_ntz`."""
    return from_epoch_micros(F.unix_micros(instant))


def hours_interval(hours: int) -> Column:
    """Return an interval of `hours` hours for timestamp arithmetic and comparisons."""
    return F.expr(f"INTERVAL {int(hours)} HOURS")


def start_of_day(date: Column) -> Column:
    """Return midnight at the start of `date` as a `timestamp_ntz`."""
    return date.cast("timestamp_ntz")


def scrape_date() -> Column:
    """Return the UTC date of the `scrape_time` column."""
    return F.col("scrape_time").cast("date").alias("scrape_date")


def dates_between(start: Column, end: Column) -> Column:
    """Return all dates from `start` to `end` inclusive, or null if `end` is before `start`."""
    offsets = F.sequence(F.lit(0), F.datediff(end, start))
    return F.when(
        start <= end, F.transform(offsets, lambda days: F.date_add(start, days))
    )
