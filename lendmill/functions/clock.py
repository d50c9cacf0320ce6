"""UTC time bucketing, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds


def time_bucket(timestamp: Column, interval: timedelta) -> Column:
    """Return the index of the ``interval``-sized bucket containing ``timestamp``, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / interval.total_seconds())


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))
