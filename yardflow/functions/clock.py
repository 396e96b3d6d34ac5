"""Date and time arithmetic on the terminal's local timestamps.

Timestamps are `timestamp_ntz`. Spark's `date_trunc`, `date_format` and `timestampdiff` convert them through
the session time zone, which shifts values around daylight-saving transitions. These expressions avoid that.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_literal(value: date) -> Column:
    """Return a `timestamp_ntz` literal. A date is treated as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def interval_literal(seconds: int) -> Column:
    """Return an interval literal to add to a timestamp or compare with a timestamp difference."""
    return F.make_dt_interval(secs=F.lit(seconds))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, truncated toward zero; negative if `end` is before `start`."""
    return (_to_column(end) - _to_column(start)).cast("long")


def truncate_to_second(timestamp: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    origin = timestamp_literal(datetime.min)
    return origin + seconds_between(origin, timestamp).cast("interval second")


def hour_boundaries_between(start: Column | str, end: Column | str) -> Column:
    """Count the hour boundaries crossed: 10:59 to 11:01 is 1, and 10:00 to 10:59 is 0."""
    return (
        F.datediff(F.to_date(end), F.to_date(start)).cast("long") * 24
        + F.hour(end)
        - F.hour(start)
    )


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return a timestamp's bucket index, using fixed-width buckets of `bucket_seconds`."""
    return F.floor(
        seconds_between(timestamp_literal(datetime.min), timestamp) / bucket_seconds
    )


def year_and_month(timestamp: Column | str) -> list[Column]:
    """Extract `year` and `month` columns from a timestamp."""
    return [F.year(timestamp).alias("year"), F.month(timestamp).alias("month")]


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to midnight on the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month").cast("timestamp_ntz")


def months_spanned(start: Column | str, end: Column | str) -> Column:
    """Return the first day of each month from `start` to `end`, inclusive. `end` must not be before `start`."""
    first_month = F.trunc(F.to_date(start), "month")
    month_diff = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return F.transform(
        F.sequence(F.lit(0), month_diff),
        lambda offset: F.add_months(first_month, offset),
    )


def month_number(year: Column | str, month: Column | str) -> Column:
    """Return the month as a yyyyMM integer such as 202103, or 0 if the year or month is null."""
    return F.coalesce(_to_column(year) * 100 + _to_column(month), F.lit(0))


def month_number_of(timestamp: Column | str) -> Column:
    """Return the `month_number` of a timestamp."""
    return month_number(F.year(timestamp), F.month(timestamp))


def month_key(year: Column | str, month: Column | str) -> Column:
    """Return the month dimension key, a yyyyMM string such as '202103'."""
    return F.concat(
        _to_column(year).cast("string"),
        F.lpad(_to_column(month).cast("string"), 2, "0"),
    )


def month_key_of(timestamp: Column | str) -> Column:
    """Return the `month_key` of a timestamp."""
    return month_key(F.year(timestamp), F.month(timestamp))
