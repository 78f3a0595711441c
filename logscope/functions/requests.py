"""Column expressions for request error metrics and route normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_ERROR_STATUS = 400
NUMERIC_SEGMENT_PATTERN = r"(?<![^/])[0-9]+(?![^/])"


def is_error() -> Column:
    """Return whether the request failed. A null status code yields false, never null."""
    return F.coalesce(F.col("status_code") >= MIN_ERROR_STATUS, F.lit(False))


def error_count() -> Column:
    """Return an aggregate expression that counts failed requests."""
    return F.count_if(is_error())


def error_rate() -> Column:
    """Return an aggregate expression for the fraction of failed requests, null on empty input."""
    return F.try_divide(error_count(), F.count("*"))


def route(path: Column) -> Column:
    """Normalize a path by replacing each numeric segment with {id}."""
    return F.regexp_replace(path, NUMERIC_SEGMENT_PATTERN, "{id}")
