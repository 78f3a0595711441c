"""Live reports, five-minute health metrics and error alerts.

Each job is a streaming aggregation that upserts changed rows into a KeyedTable. Partial
aggregation runs before the shuffle, so a hot path costs one state update per task and batch.

By default, all late requests are counted and the state holds one entry per result row.
Setting max_lateness, such as "7 days", bounds the state but drops requests behind the watermark.
Filter out far-future timestamps first, since a single one would advance the watermark that far.
"""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logscope.analytics.traffic import SERVICE_SECTIONS, compute_section_metrics
from logscope.functions.grades import STANDARD_SCALE
from logscope.functions.requests import error_count, error_rate
from logscope.sources.batches import KeyedTable
from logscope.sources.prepare import drop_null_rows
from logscope.streaming.running import start_upserts

WINDOW_KEYS = ["window_start", "path"]
WINDOW_SCHEMA = "window_start timestamp, path string, count bigint, error_count bigint"
ALERT_MIN_REQUESTS = 5
ALERT_MIN_ERROR_RATE = 0.5


def live_report_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of start_live_report."""
    schema = (
        "section string, method string, path string, status_code int, "
        "count bigint, average_response_time double, error_rate double"
    )
    return KeyedTable(spark, folder, schema, ["section", *SERVICE_SECTIONS])


def start_live_report(
    calls: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain request count, mean response time and error rate by method, path and status."""
    table = live_report_table(calls.sparkSession, folder)
    return start_upserts(
        compute_section_metrics(calls, SERVICE_SECTIONS), table, interval
    )


def window_health_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of start_window_health."""
    schema = f"{WINDOW_SCHEMA}, slow_count bigint, avg_response_time_ms double"
    return KeyedTable(spark, folder, schema, WINDOW_KEYS)


def start_window_health(
    logs: DataFrame,
    folder: str,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Maintain total, error and slow counts and mean latency per path and five-minute window."""
    is_slow = F.col("response_time_ms") > STANDARD_SCALE.normal_up_to_ms
    metrics_df = _group_by_window_and_path(logs, "5 minutes", max_lateness).agg(
        F.count("*").alias("count"),
        error_count().alias("error_count"),
        F.count_if(is_slow).alias("slow_count"),
        F.avg("response_time_ms").alias("avg_response_time_ms"),
    )
    table = window_health_table(logs.sparkSession, folder)
    return start_upserts(_with_window_start(metrics_df), table, interval)


def alerts_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of active alerts maintained by start_error_alerts."""
    return KeyedTable(spark, folder, f"{WINDOW_SCHEMA}, error_rate double", WINDOW_KEYS)


def start_error_alerts(
    calls: DataFrame,
    folder: str,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Alert on high error rates per path over ten-minute windows sliding every five minutes.

    An alert is cleared when later requests bring its window's error rate below the threshold.
    """
    table = alerts_table(calls.sparkSession, folder)
    should_alert = (F.col("count") >= ALERT_MIN_REQUESTS) & (
        F.col("error_rate") >= ALERT_MIN_ERROR_RATE
    )

    def update_alerts(batch_df: DataFrame) -> None:
        active_alerts = table.read().select(*WINDOW_KEYS, F.lit(True).alias("standing"))
        updates_df = batch_df.join(active_alerts, WINDOW_KEYS, "left").filter(
            should_alert | F.col("standing")
        )
        table.upsert(updates_df.withColumn("removed", ~should_alert).drop("standing"))

    metrics_df = _group_by_window_and_path(
        drop_null_rows(calls, "path"), "10 minutes", max_lateness
    ).agg(
        F.count("*").alias("count"),
        error_count().alias("error_count"),
        error_rate().alias("error_rate"),
    )
    return start_upserts(_with_window_start(metrics_df), table, interval, update_alerts)


def _group_by_window_and_path(
    logs: DataFrame, duration: str, max_lateness: str | None
) -> GroupedData:
    timestamped_df = drop_null_rows(logs, "timestamp")
    if max_lateness is not None:
        timestamped_df = timestamped_df.withWatermark("timestamp", max_lateness)
    return timestamped_df.groupBy(F.window("timestamp", duration, "5 minutes"), "path")


def _with_window_start(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.withColumn("window_start", F.col("window.start")).drop("window")
