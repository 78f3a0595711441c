"""Input validation errors and helpers."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING_COLUMNS_MESSAGE = "missing needed column(s)"
HEADER_MISMATCH_PATTERN = re.compile(r"Expected: (.*) but found: (.*)\nCSV file: (.*)")


class InputError(ValueError):
    """A job's input data, folder or configuration is invalid."""


class MissingColumnError(InputError):
    """A table or file is missing a required column."""


class MissingClassError(InputError):
    """The training data is empty or contains only one class."""


class NoConvergenceError(InputError):
    """Model fitting did not converge within the iteration limit."""


def require_columns(df: DataFrame, *columns: str) -> None:
    """Raise MissingColumnError if the DataFrame is missing any of the given columns."""
    present = df.columns
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnError(
            f"{MISSING_COLUMNS_MESSAGE}: {', '.join(missing)}; the input has: {', '.join(present)}"
        )


def assert_rows(df: DataFrame, condition: Column, message: Column) -> DataFrame:
    """Return the same rows with a lazy assertion that fails the job if one violates the condition.

    The assertion is a filter rather than a column so that column pruning cannot remove it.
    """
    return df.filter(F.assert_true(condition, message).isNull())


@contextmanager
def plain_input_errors() -> Iterator[None]:
    """Re-raise assert_rows failures and CSV header mismatches as a concise InputError."""
    try:
        yield
    except SparkRuntimeException as exc:
        if exc.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        message = exc.getMessageParameters()["errorMessage"]
        error_cls = (
            MissingColumnError
            if message.startswith(MISSING_COLUMNS_MESSAGE)
            else InputError
        )
        raise error_cls(message) from None
    except Py4JJavaError as exc:
        mismatch = HEADER_MISMATCH_PATTERN.search(str(exc))
        if not mismatch:
            raise
        expected, found, file = mismatch.groups()
        raise MissingColumnError(
            f"{file} has '{found}' where other files have the column {expected}; "
            "read files whose columns differ in order as mixed-csv"
        ) from None
