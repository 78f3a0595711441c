"""Request counts, average response time and error rate."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.errors import require_columns
from logscope.functions.requests import error_rate, is_error
from logscope.operators.small_tables import small_table

SITE_SECTIONS = ("path", "status_code")
SERVICE_SECTIONS = ("method", "path", "status_code")
TOTAL = "total"
RATES = ("average_response_time", "error_rate")


def count_requests(logs: DataFrame, group_col: str) -> DataFrame:
    """Count requests by group_col, sorted by descending count. Nulls form their own group."""
    require_columns(logs, group_col)
    return sort_by_count_desc(logs.groupBy(group_col).count())


def sort_by_count_desc(counts: DataFrame) -> DataFrame:
    """Sort by descending count, breaking ties by the first column."""
    return counts.orderBy(F.desc("count"), counts.columns[0])


def compute_mean_response_time(logs: DataFrame) -> DataFrame:
    """Return a single row with the mean response time, ignoring nulls."""
    return logs.agg(F.avg("response_time_ms").alias("average_response_time_ms"))


def compute_overall_error_rate(logs: DataFrame) -> DataFrame:
    """Return a single row with the error rate across all requests."""
    return logs.agg(error_rate().alias("error_rate"))


def compute_section_metrics(logs: DataFrame, sections: Sequence[str]) -> DataFrame:
    """Compute count, average_response_time and error_rate by each section column and overall.

    Supports both batch and streaming DataFrames.
    """
    grouping_sets = {**{name: [name] for name in sections}, TOTAL: []}
    return _aggregate_grouping_sets(logs, "section", grouping_sets).select(
        "section",
        *sections,
        "count",
        F.col("avg_response_time_ms").alias("average_response_time"),
        F.try_divide("error_count", "count").alias("error_rate"),
    )


def traffic_report(
    logs: DataFrame, sections: Sequence[str] = SITE_SECTIONS
) -> DataFrame:
    """Return request counts per section, plus a total row with mean response time and error rate.

    Each section is sorted by descending count. The report uses one scan, so no caching is needed.
    """
    is_total = F.col("section") == TOTAL
    return (
        compute_section_metrics(logs, sections)
        .withColumns({name: F.when(is_total, F.col(name)) for name in RATES})
        .orderBy("section", F.desc("count"), *sections)
    )


def compute_rollup(
    logs: DataFrame, columns: Sequence[str] = SERVICE_SECTIONS
) -> DataFrame:
    """Compute subtotals by the first `level` columns at every level; level 0 is the grand total."""
    grouping_sets = {level: columns[:level] for level in range(len(columns) + 1)}
    return _aggregate_grouping_sets(logs, "level", grouping_sets)


def _aggregate_grouping_sets(
    logs: DataFrame, label_col: str, grouping_sets: Mapping[object, Sequence[str]]
) -> DataFrame:
    """Aggregate multiple grouping sets in one scan; label_col identifies each row's set."""
    keys = list(
        dict.fromkeys(
            name for group_cols in grouping_sets.values() for name in group_cols
        )
    )
    require_columns(logs, *dict.fromkeys([*keys, "status_code", "response_time_ms"]))

    def is_grouped_by(group_cols: Sequence[str]) -> Column:
        excluded_key_bits = (
            2**bit for bit, key in enumerate(reversed(keys)) if key not in group_cols
        )
        return F.col("grouping") == sum(excluded_key_bits)

    grouped = _pre_aggregate(logs, keys).groupingSets(
        [list(cols) for cols in grouping_sets.values()], *keys
    )
    label_exprs = (
        F.when(is_grouped_by(cols), name) for name, cols in grouping_sets.items()
    )
    return (
        grouped.agg(
            F.grouping_id().alias("grouping"),
            F.sum("requests").alias("count"),
            F.sum("errors").alias("error_count"),
            F.try_divide(F.sum("time_total"), F.sum("timed")).alias(
                "avg_response_time_ms"
            ),
        )
        .filter((F.col("count") > 0) | is_grouped_by([]))
        .withColumn(label_col, F.coalesce(*label_exprs))
        .select(label_col, *keys, "count", "error_count", "avg_response_time_ms")
    )


def _pre_aggregate(logs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute additive measures by key that can be rolled up to any coarser grouping."""
    latency = F.col("response_time_ms")
    measures = {
        "requests": F.lit(1),
        "errors": is_error().cast("int"),
        "time_total": latency.cast("double"),
        "timed": latency.isNotNull().cast("int"),
    }
    if logs.isStreaming:
        # Streaming queries in update mode support only one aggregation.
        return logs.withColumns(measures)
    aggregated = logs.groupBy(*keys).agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    # Grouping sets produce no grand total on empty input, so add a zero-count placeholder row.
    placeholder = small_table(
        logs.sparkSession, [(0, 0)], "requests bigint, errors bigint"
    )
    return aggregated.unionByName(placeholder, allowMissingColumns=True)
