"""Streaming jobs. Each query streams a table into a new work folder and returns the final table.

jobs.streams runs the same streams against a persistent folder, so they can resume after a restart.
"""

from pyspark.sql import DataFrame, SparkSession

from logscope.folders import create_work_folder
from logscope.ingest.status_store import read_store
from logscope.ml.error_model import MODEL_CONFIGS
from logscope.ml.scoring import read_scores
from logscope.plans.shared_sql import (
    DELIVERED_LOGS,
    ERROR_COUNT,
    ERROR_RATE,
    FIVE_MINUTE_BUCKET,
    IS_ERROR,
    REQUEST_LOG_LINES,
    REQUEST_LOGS,
    WEB_LOGS,
    closing_times,
)
from logscope.sources.tables import read_logs, read_table, stream_logs, stream_table
from logscope.streaming import feeds, monitors, moving_average
from logscope.streaming.capture import RequestCapture
from logscope.streaming.daily_close import DailyClose


def request_log_capture_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each of the service's incoming CSV files exactly once into a single typed table."""
    capture = RequestCapture(spark, create_work_folder(spark, "capture"))
    capture.start_from_rows(
        stream_table(spark, data_dir, "request_log_files")
    ).awaitTermination()
    return capture.calls()


REQUEST_LOG_CAPTURE_STREAM_SQL = (
    f"SELECT * EXCLUDE (unreadable_fields) FROM {REQUEST_LOG_LINES}"
)


def stream_request_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the service report by method, path and status as requests arrive."""
    folder = create_work_folder(spark, "live-report")
    request_stream = stream_logs(spark, data_dir, "request_logs")
    monitors.start_live_report(request_stream, folder).awaitTermination()
    return monitors.live_report_table(spark, folder).read()


STREAM_REQUEST_LOG_REPORT_SQL = f"""
    SELECT CASE WHEN grouping(method) = 0 THEN 'method' WHEN grouping(path) = 0 THEN 'path'
                WHEN grouping(status_code) = 0 THEN 'status_code' ELSE 'total' END AS section,
           method, path, status_code, count(*) AS count,
           avg(response_time_ms) AS average_response_time, {ERROR_RATE} AS error_rate
    FROM {REQUEST_LOGS} GROUP BY GROUPING SETS (method, path, status_code, ())
    HAVING count(*) > 0"""


def stream_daily_report_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the service's files in arrival order, finalizing each day an hour after it ends."""
    daily_close = DailyClose(spark, create_work_folder(spark, "daily-close"))
    daily_close.replay(read_table(spark, data_dir, "request_log_files"))
    return daily_close.report()


STREAM_DAILY_REPORT_CLOSE_SQL = f"""
    WITH files AS {closing_times("request_log_files")}
    SELECT day, count(*) FILTER (in_time) AS count, count(*) FILTER (NOT in_time) AS late_count,
           avg({IS_ERROR}::INT) FILTER (in_time) AS error_rate,
           avg(response_time_ms) FILTER (in_time) AS average_response_time,
           (SELECT max(closed_at) FROM files) >= day + INTERVAL 25 HOUR AS is_final
    FROM (SELECT *, timestamp::DATE AS day, closed_at < day + INTERVAL 25 HOUR AS in_time
          FROM {REQUEST_LOG_LINES} JOIN files USING (file_id) WHERE timestamp IS NOT NULL)
    GROUP BY day"""


def stream_window_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, errors, slow requests and mean latency per path and 5-minute window."""
    folder = create_work_folder(spark, "window-health")
    monitors.start_window_health(
        stream_logs(spark, data_dir), folder
    ).awaitTermination()
    return monitors.window_health_table(spark, folder).read()


STREAM_WINDOW_HEALTH_SQL = f"""
    SELECT {FIVE_MINUTE_BUCKET} AS window_start, path, count(*) AS count, {ERROR_COUNT} AS error_count,
           count(*) FILTER (response_time_ms > 150) AS slow_count,
           avg(response_time_ms) AS avg_response_time_ms
    FROM {WEB_LOGS} WHERE timestamp IS NOT NULL GROUP BY ALL"""


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the endpoints and 10-minute sliding windows with an error rate of at least 50%."""
    folder = create_work_folder(spark, "alerts")
    request_stream = stream_logs(spark, data_dir, "request_logs")
    monitors.start_error_alerts(request_stream, folder).awaitTermination()
    return monitors.alerts_table(spark, folder).read()


STREAM_ERROR_ALERTS_SQL = f"""
    SELECT window_start, path, count(*) AS count, {ERROR_COUNT} AS error_count,
           {ERROR_RATE} AS error_rate
    FROM (SELECT *, unnest([{FIVE_MINUTE_BUCKET}, {FIVE_MINUTE_BUCKET} - INTERVAL 5 MINUTE]) AS window_start
          FROM {REQUEST_LOGS} WHERE timestamp IS NOT NULL AND path IS NOT NULL)
    GROUP BY ALL HAVING count(*) >= 5 AND 2 * {ERROR_COUNT} >= count(*)"""


def stream_path_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each path's moving average response time over its three latest requests."""
    folder = create_work_folder(spark, "moving-averages")
    moving_average.start_moving_averages(
        stream_logs(spark, data_dir), folder
    ).awaitTermination()
    return moving_average.read_moving_averages(spark, folder)


STREAM_PATH_MOVING_AVERAGE_SQL = f"""
    SELECT path, count(*) AS count, arg_min(log_id, recency) AS last_log_id,
           max(timestamp) AS last_timestamp,
           avg(response_time_ms) FILTER (recency <= 3) AS moving_avg_response_time_ms
    FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY timestamp DESC, log_id DESC)
                    AS recency
          FROM {WEB_LOGS} WHERE timestamp IS NOT NULL)
    GROUP BY path"""


def stream_status_partition_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once stream of new requests and store it partitioned by status."""
    folder = create_work_folder(spark, "status-store")
    log_stream = stream_logs(spark, data_dir, "new_web_logs")
    feeds.start_status_store(log_stream, folder).awaitTermination()
    return read_store(spark, folder).select(
        "log_id", "timestamp", "user_id", "path", "response_time_ms", "status_code"
    )


STREAM_STATUS_PARTITION_STORE_SQL = f"""
    SELECT log_id, timestamp, user_id, path, response_time_ms, status_code FROM {DELIVERED_LOGS}"""


def stream_error_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the hour-aware error model, then flag likely failures in the new requests."""
    model_folder = create_work_folder(spark, "model")
    scores_folder = create_work_folder(spark, "scores")
    MODEL_CONFIGS["hour"].train(read_logs(spark, data_dir)).save(model_folder)
    log_stream = stream_logs(spark, data_dir, "new_web_logs")
    feeds.start_scoring(log_stream, model_folder, scores_folder).awaitTermination()
    return read_scores(spark, scores_folder).drop("path_index")
