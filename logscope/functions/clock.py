"""Extract UTC date and time parts from request timestamps.

Parts are derived from epoch seconds because Spark's date functions use the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def time_bucket(bucket_seconds: int, column: str = "timestamp") -> Column:
    """Return the index of the epoch-aligned time bucket containing the timestamp."""
    return F.floor(F.unix_seconds(column) / bucket_seconds)


def bucket_start(bucket: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp for a bucket index from time_bucket."""
    return F.timestamp_seconds(bucket * bucket_seconds)


def utc_day(column: str = "timestamp") -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(time_bucket(SECONDS_PER_DAY, column).cast("int"))


def utc_hour() -> Column:
    """Return the request's UTC hour of day, 0 to 23."""
    return F.pmod(time_bucket(SECONDS_PER_HOUR), 24).cast("int")


def utc_weekday() -> Column:
    """Return the request's UTC weekday, 1 (Monday) to 7 (Sunday). The epoch was a Thursday."""
    return (F.pmod(time_bucket(SECONDS_PER_DAY) + 3, 7) + 1).cast("int")
