"""Date and time arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import datediff, floor, hour, lit

WINDOW_DAYS = 30


def window_start(today: date, days: int = WINDOW_DAYS) -> date:
    """Return the start date of the reporting window, `days` days before `today`."""
    return today - timedelta(days=days)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from `start` to `end`, including fractional seconds."""
    return (end - start).cast("decimal(18,6)")


def time_bucket(timestamp: Column, bucket_width: timedelta) -> Column:
    """Return the index of the time bucket containing `timestamp`. `bucket_width` is truncated to whole seconds."""
    return floor(
        (timestamp - timestamp_literal(datetime.min)).cast("bigint")
        / int(bucket_width.total_seconds())
    )


def clock_hours_until(start: Column, end: datetime) -> Column:
    """Return the hours from `start` to `end`, both truncated to the hour; negative if `start` is in a later hour."""
    days = datediff(lit(end.date()), start.cast("date")).cast("bigint")
    return days * 24 + end.hour - hour(start)
