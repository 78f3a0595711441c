"""Hourly and daily traffic trends, in UTC."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions.clock import utc_day, utc_hour, utc_weekday
from logscope.functions.requests import error_rate
from logscope.operators.joins import with_join_hint
from logscope.operators.reuse import materialize
from logscope.sources.prepare import drop_null_rows

# Size of one (day, count, rank, share) row in a broadcast hash table.
LEVEL_BYTES = 96


def compute_weekly_profile(logs: DataFrame) -> DataFrame:
    """Compute request count, error rate and mean response time per weekday and hour.

    Requests with null timestamps are grouped into a single row.
    """
    return (
        logs.withColumns({"weekday": utc_weekday(), "hour": utc_hour()})
        .groupBy("weekday", "hour")
        .agg(
            F.count("*").alias("count"),
            error_rate().alias("error_rate"),
            F.avg("response_time_ms").alias("avg_response_time_ms"),
        )
    )


def compute_daily_trend(logs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Compute request count, its day-over-day change, error rate and latency per log and day.

    The three-day mean is over all requests in those calendar days, not a mean of daily means.
    """
    log_dfs = (
        drop_null_rows(logs, "timestamp").select(
            F.lit(name).alias("log_name"),
            utc_day().alias("day"),
            "status_code",
            "response_time_ms",
        )
        for name, logs in logs_by_name.items()
    )
    daily_metrics = (
        reduce(DataFrame.unionByName, log_dfs)
        .groupBy("log_name", "day")
        .agg(
            F.count("*").alias("count"),
            error_rate().alias("error_rate"),
            F.sum(F.col("response_time_ms").cast("double")).alias("time_total"),
            F.count("response_time_ms").alias("timed"),
        )
    )
    date_window = Window.partitionBy("log_name").orderBy(F.unix_date("day"))
    previous_day_window = date_window.rangeBetween(-1, -1)
    three_day_window = date_window.rangeBetween(-2, 0)
    moving_avg = F.try_divide(
        F.sum("time_total").over(three_day_window),
        F.sum("timed").over(three_day_window),
    )
    return daily_metrics.select(
        "log_name",
        "day",
        "count",
        "error_rate",
        (F.col("count") - F.sum("count").over(previous_day_window)).alias(
            "count_change"
        ),
        F.try_divide("time_total", "timed").alias("avg_response_time_ms"),
        moving_avg.alias("three_day_avg_response_time_ms"),
    )


def find_top_paths_per_day(logs: DataFrame, top: int = 10) -> DataFrame:
    """Return each day's most requested paths with rank and share of daily traffic, including ties.

    Ranks are computed over each day's distinct request counts. A day with n requests has fewer
    than sqrt(2n) distinct counts, regardless of path cardinality. The top counts are broadcast
    because the join key is skewed: most paths have a daily count of 1.
    """
    valid_logs = drop_null_rows(logs, "path", "timestamp")
    path_counts = materialize(
        valid_logs.groupBy(utc_day().alias("day"), "path").count()
    )
    count, num_paths = F.col("count"), F.col("paths")
    day_window = Window.partitionBy("day")
    histogram = path_counts.groupBy("day", "count").agg(F.count("*").alias("paths"))
    ranked_counts = histogram.select(
        "day",
        "count",
        (F.sum(num_paths).over(day_window.orderBy(count.desc())) - num_paths + 1).alias(
            "rank"
        ),
        (count / F.sum(count * num_paths).over(day_window)).alias("share"),
    )
    top_counts = materialize(ranked_counts.filter(F.col("rank") <= top))
    top_paths = path_counts.join(
        with_join_hint(top_counts, top_counts.count() * LEVEL_BYTES), ["day", "count"]
    )
    return top_paths.select(*path_counts.columns, F.col("rank").cast("int"), "share")
