"""Data quality profiling for missing and unparseable values in raw logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.errors import require_columns
from logscope.operators.small_tables import small_table
from logscope.sources.prepare import PARSERS


def profile_fields(
    raw_logs: DataFrame, log_name: str, fields: Sequence[str]
) -> DataFrame:
    """Compute null, unparseable and exact distinct counts and the max length per string field.

    A single scan counts the distinct values of every field, so each value is parsed only once.
    """
    require_columns(raw_logs, *fields)
    field = F.col("field")
    text = F.col("text")
    count = F.col("count")
    value_counts = (
        raw_logs.unpivot([], list(fields), "field", "text").groupBy(field, text).count()
    )
    # Zero-count placeholder rows keep every field in the output when the log is empty.
    zero_counts = [(name, 0) for name in fields]
    placeholders = small_table(
        raw_logs.sparkSession, zero_counts, "field string, count bigint"
    )
    parse_failures = (
        F.when(field == name, parse("text").isNull()) for name, parse in PARSERS.items()
    )
    is_unparseable = text.isNotNull() & F.coalesce(*parse_failures)
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(F.lit(log_name).alias("log_name"), field)
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(text.isNull(), count).otherwise(0)).alias("null_count"),
            F.sum(F.when(is_unparseable, count).otherwise(0)).alias("unreadable_count"),
            F.count(text).alias("distinct_count"),
            F.max(F.length(text)).alias("max_length"),
        )
    )
