"""Detect incidents: periods with a high error rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.functions.clock import bucket_start, time_bucket
from logscope.functions.requests import is_error
from logscope.operators.numbering import with_row_index
from logscope.sources.prepare import drop_null_rows


def find_incidents(
    logs: DataFrame,
    window_seconds: int = 300,
    min_requests: int = 5,
    min_error_rate: float = 0.5,
) -> DataFrame:
    """Merge consecutive unhealthy windows into incidents, with counts and the top error path.

    A window is unhealthy if its request count is at least min_requests and its error rate is at
    least min_error_rate.
    """
    bucket = time_bucket(window_seconds).alias("slot")
    count = F.col("count")
    errors = F.col("error_count")
    unhealthy_windows = (
        drop_null_rows(logs, "timestamp")
        .groupBy(bucket)
        .agg(F.count("*").alias("count"), F.count_if(is_error()).alias("error_count"))
        .filter((count >= min_requests) & (errors >= count * min_error_rate))
    )
    # Gaps and islands: slot - position is constant across consecutive windows.
    incident_windows = with_row_index(
        unhealthy_windows, "position", ["slot"]
    ).withColumn("incident", F.col("slot") - F.col("position"))
    incidents = incident_windows.groupBy("incident").agg(
        bucket_start(F.min("slot"), window_seconds).alias("started_at"),
        bucket_start(F.max("slot") + 1, window_seconds).alias("ended_at"),
        F.sum(count).alias("count"),
        F.sum(errors).alias("error_count"),
    )
    top_error_paths = (
        drop_null_rows(logs.filter(is_error()), "path", "timestamp")
        .select(bucket, "path")
        .join(incident_windows.select("slot", "incident"), "slot")
        .groupBy("incident", "path")
        .count()
        .groupBy("incident")
        .agg(F.min(F.struct(-count, "path"))["path"].alias("worst_path"))
    )
    return incidents.join(top_error_paths, "incident", "left").drop("incident")
