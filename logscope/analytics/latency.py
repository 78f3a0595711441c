"""Latency analytics: ranks, moving averages, spikes and percentiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logscope.errors import require_columns
from logscope.functions.grades import STANDARD_SCALE
from logscope.functions.requests import error_count, error_rate
from logscope.operators.blocks import Blocks, OrderSpec, compute_range_blocks
from logscope.operators.reuse import materialize
from logscope.operators.windows import with_rank, with_trailing_window
from logscope.sources.prepare import drop_null_rows

MOVING_AVERAGE = "moving_avg_response_time_ms"
MOVING_AVERAGE_SPAN = 3
PERCENTILES = (50, 95, 99)


def with_latency_rank(logs: DataFrame) -> DataFrame:
    """Add each request's rank within its path, by descending response time with nulls last.

    Ties share a rank and leave gaps, as in SQL RANK.
    """
    (latency_blocks,) = compute_range_blocks(logs, _order_by_latency_desc(logs))
    return with_rank(logs, latency_blocks, "rank")


def with_moving_average(logs: DataFrame, span: int = MOVING_AVERAGE_SPAN) -> DataFrame:
    """Add the mean non-null response time over the current and span - 1 preceding requests.

    The output is ordered by timestamp and log_id.
    """
    (time_blocks,) = compute_range_blocks(logs, _order_by_timestamp(logs))
    return _with_average(logs, time_blocks, span, in_order=True)


def with_rank_and_moving_average(
    logs: DataFrame, span: int = MOVING_AVERAGE_SPAN
) -> DataFrame:
    """Add the latency rank and moving average, using one shuffle for each and no self-join."""
    latency_blocks, time_blocks = compute_range_blocks(
        logs, _order_by_latency_desc(logs), _order_by_timestamp(logs)
    )
    return _with_average(with_rank(logs, latency_blocks, "rank"), time_blocks, span)


def rank_by_latency(logs: DataFrame) -> DataFrame:
    """Return each request's path, response time and rank, ordered by path and rank."""
    ordered = with_latency_rank(logs).orderBy("path", "rank", "log_id")
    return ordered.select("path", "response_time_ms", "rank")


def compute_moving_average_series(
    logs: DataFrame, span: int = MOVING_AVERAGE_SPAN
) -> DataFrame:
    """Return each request's timestamp, path, response time and moving average, in time order.

    The range blocks are already in consecutive partitions, so no extra shuffle or sort is needed.
    """
    ordered = with_moving_average(logs, span)
    return ordered.select("timestamp", "path", "response_time_ms", MOVING_AVERAGE)


def find_slowest_requests(logs: DataFrame, top: int = 10) -> DataFrame:
    """Return the `top` slowest requests per path, including ties."""
    (latency_blocks,) = compute_range_blocks(logs, _order_by_latency_desc(logs))
    ranked = with_rank(
        drop_null_rows(logs, "response_time_ms"), latency_blocks, "rank", top
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def find_latency_spikes(
    logs: DataFrame,
    span: int = MOVING_AVERAGE_SPAN,
    factor: int = 3,
    min_latency_ms: int = STANDARD_SCALE.normal_up_to_ms,
) -> DataFrame:
    """Return requests whose response time exceeds both min_latency_ms and factor * baseline_ms.

    The baseline is the mean response time of the preceding `span` requests on the same path.
    """
    columns = ("log_id", "timestamp", "path", "response_time_ms")

    def select_valid_rows(df: DataFrame) -> DataFrame:
        return drop_null_rows(df, *columns).select(*columns)

    (time_blocks,) = compute_range_blocks(
        logs, _order_by_timestamp(logs, "path"), among=select_valid_rows
    )
    latency = F.col("response_time_ms").cast("long")
    preceding_sum = F.col("earlier_total")
    # With fewer than `span` preceding rows, the sum is null and the request is filtered out.
    windowed = with_trailing_window(
        select_valid_rows(logs),
        time_blocks,
        span,
        lambda window: {
            "earlier_total": sum(
                F.lag(latency, offset + 1).over(window) for offset in range(span)
            )
        },
    )
    spikes = windowed.filter(
        (latency > min_latency_ms) & (latency * span > preceding_sum * factor)
    )
    return spikes.select(*columns, (preceding_sum / span).alias("baseline_ms"))


def compute_latency_percentiles(
    logs: DataFrame, percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact response time percentiles per path using the nearest-rank method.

    The window processes one row per distinct millisecond value, regardless of request volume.
    """
    latency = F.col("response_time_ms")
    path_window = Window.partitionBy("path")
    cumulative_window = path_window.orderBy(latency).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    histogram = (
        drop_null_rows(logs, "response_time_ms").groupBy("path", latency).count()
    )
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("count").over(cumulative_window),
            "total": F.sum("count").over(path_window),
        }
    )
    return cumulative.groupBy("path").agg(
        F.sum("count").alias("count"),
        *(
            F.min(F.when(F.col("reached") * 100 >= F.col("total") * p, latency)).alias(
                f"p{p}_ms"
            )
            for p in percents
        ),
    )


def compute_path_metrics(logs: DataFrame) -> DataFrame:
    """Compute traffic, error and latency metrics per path, ranked by descending mean latency."""
    path_metrics = materialize(
        logs.groupBy("path").agg(
            F.count("*").alias("count"),
            error_count().alias("error_count"),
            error_rate().alias("error_rate"),
            F.avg("response_time_ms").alias("avg_response_time_ms"),
            F.max("response_time_ms").alias("max_response_time_ms"),
            F.min("response_time_ms").alias("min_response_time_ms"),
        )
    )
    avg_latency = F.col("avg_response_time_ms")
    slowest_first = OrderSpec(
        [avg_latency.isNull(), -avg_latency], spread_ties_by=[F.xxhash64("path")]
    )
    (latency_blocks,) = compute_range_blocks(path_metrics, slowest_first)
    ranked = with_rank(path_metrics, latency_blocks, "slowness_rank")
    return ranked.withColumn(
        "slowness_rank", F.when(avg_latency.isNotNull(), F.col("slowness_rank"))
    )


def _order_by_latency_desc(logs: DataFrame) -> OrderSpec:
    require_columns(logs, "log_id", "path", "response_time_ms")
    nulls_last_sentinel = F.lit(2**32)
    sort_key = F.coalesce(-F.col("response_time_ms").cast("long"), nulls_last_sentinel)
    return OrderSpec(
        [sort_key], partition_by=["path"], spread_ties_by=[F.col("log_id")]
    )


def _order_by_timestamp(logs: DataFrame, *partition_by: str) -> OrderSpec:
    require_columns(logs, "log_id", "timestamp", "response_time_ms")
    return OrderSpec([F.unix_micros("timestamp"), F.col("log_id")], partition_by)


def _with_average(
    logs: DataFrame, time_blocks: Blocks, span: int, in_order: bool = False
) -> DataFrame:
    def build_average_column(window: WindowSpec) -> dict[str, Column]:
        return {
            MOVING_AVERAGE: F.avg("response_time_ms").over(
                window.rowsBetween(1 - span, 0)
            )
        }

    return with_trailing_window(
        logs, time_blocks, span - 1, build_average_column, in_order
    )
