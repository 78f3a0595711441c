"""Parse raw log strings into timestamps and integers as the first step of every analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.errors import require_columns, assert_rows
from logscope.functions.fields import (
    as_utc,
    parse_int,
    parse_lenient_timestamp,
    parse_timestamp,
)
from logscope.operators.reuse import prevent_inlining

PARSERS = {
    "timestamp": parse_timestamp,
    "status_code": parse_int,
    "response_time_ms": parse_int,
}


def parse_logs(
    raw_df: DataFrame,
    *,
    strict: bool = False,
    count_unreadable: bool = False,
    lenient_timestamps: bool = False,
) -> DataFrame:
    """Type timestamp, status_code and response_time_ms of a web or request log, batch or stream.

    Other columns, and fields that are typed already, pass through. Unreadable text becomes null,
    or with strict fails the job with the field and the text. count_unreadable adds
    unreadable_fields, the number of the row's fields that held text and became null.
    lenient_timestamps also reads the forms that other tools write.
    """
    require_columns(raw_df, *PARSERS)
    dtypes = dict(raw_df.dtypes)
    parsed_columns = {name: _parse_column(name, dtypes[name]) for name in PARSERS}
    if lenient_timestamps and dtypes["timestamp"] == "string":
        parsed_columns["timestamp"] = parse_lenient_timestamp("timestamp")
    if strict:
        for name, value in parsed_columns.items():
            message = F.format_string(f"unreadable {name}: '%s'", name)
            raw_df = assert_rows(
                raw_df, F.col(name).isNull() | value.isNotNull(), message
            )
    if not count_unreadable:
        return raw_df.withColumns(parsed_columns)
    non_null_count = F.expr(" + ".join(f"int({name} IS NOT NULL)" for name in PARSERS))
    logs = raw_df.withColumns({**parsed_columns, "_filled_as_text": non_null_count})
    parse_error_count = F.col("_filled_as_text") - non_null_count
    return logs.withColumn("unreadable_fields", parse_error_count).drop(
        "_filled_as_text"
    )


def drop_null_rows(logs: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns, without parsing any field twice."""
    require_columns(logs, *columns)
    for name in columns:
        if name in PARSERS:
            logs = prevent_inlining(logs, name)
        logs = logs.filter(f"{name} IS NOT NULL")
    return logs


def _parse_column(name: str, current_type: str) -> Column:
    if current_type == "string":
        return PARSERS[name](name)
    return as_utc(F.col(name)) if current_type == "timestamp_ntz" else F.col(name)
