"""Streaming jobs that watch a landing folder and incrementally update an output table.

With a trigger interval such as "30 seconds", a job runs until it is stopped. Without one, it
processes the files that arrived since its last run, terminates, and returns the table.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from logscope.ingest.status_store import read_store
from logscope.jobs import Report
from logscope.ml.scoring import read_scores
from logscope.sources.prepare import parse_logs
from logscope.sources.tables import stream_parquet
from logscope.streaming import feeds, monitors, moving_average
from logscope.streaming.capture import RequestCapture
from logscope.streaming.daily_close import DailyClose


def capture_calls(
    spark: SparkSession, landing: str, folder: str, interval: str | None = None
) -> Report:
    """Ingest request log CSV files into a typed table, processing each file exactly once."""
    capture = RequestCapture(spark, folder)
    capture.start_from_folder(landing, interval).awaitTermination()
    return {"calls": capture.calls(), "set_aside": capture.set_aside()}


def finalize_daily_reports(
    spark: SparkSession,
    landing: str,
    folder: str,
    interval: str | None = None,
    wait_minutes: int = 60,
) -> Report:
    """Publish final daily service reports from a Parquet stream of delivered files."""
    daily_close = DailyClose(spark, folder, timedelta(minutes=wait_minutes))
    daily_close.start(stream_parquet(spark, landing), interval).awaitTermination()
    return {
        "days": daily_close.report().orderBy("day"),
        "late_lines": daily_close.late_lines(),
    }


def live_report(
    spark: SparkSession, landing: str, folder: str, interval: str | None = None
) -> Report:
    """Update the service report by method, path and status from a Parquet stream."""
    monitors.start_live_report(
        _read_landing_stream(spark, landing), folder, interval
    ).awaitTermination()
    return {"report": monitors.live_report_table(spark, folder).read()}


def window_health(
    spark: SparkSession,
    landing: str,
    folder: str,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> Report:
    """Update per-path metrics over five-minute windows from a Parquet stream."""
    logs = _read_landing_stream(spark, landing)
    monitors.start_window_health(
        logs, folder, interval, max_lateness
    ).awaitTermination()
    return {"windows": monitors.window_health_table(spark, folder).read()}


def error_alerts(
    spark: SparkSession,
    landing: str,
    folder: str,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> Report:
    """Record alerts from a Parquet stream for endpoints and windows in which most calls fail."""
    calls = _read_landing_stream(spark, landing)
    monitors.start_error_alerts(
        calls, folder, interval, max_lateness
    ).awaitTermination()
    return {"alerts": monitors.alerts_table(spark, folder).read()}


def moving_averages(
    spark: SparkSession, landing: str, folder: str, interval: str | None = None
) -> Report:
    """Update each path's moving average over its three latest requests from a Parquet stream."""
    logs = _read_landing_stream(spark, landing)
    moving_average.start_moving_averages(logs, folder, interval).awaitTermination()
    return {"paths": moving_average.read_moving_averages(spark, folder)}


def store_requests(
    spark: SparkSession, landing: str, folder: str, interval: str | None = None
) -> Report:
    """Deduplicate an at-least-once Parquet feed and store its requests, partitioned by status."""
    feeds.start_status_store(
        _read_landing_stream(spark, landing), folder, interval
    ).awaitTermination()
    return {"stored_requests": read_store(spark, folder).count()}


def score_requests(
    spark: SparkSession,
    landing: str,
    model_folder: str,
    folder: str,
    interval: str | None = None,
) -> Report:
    """Deduplicate an at-least-once Parquet feed and score its requests with a saved error model."""
    logs = _read_landing_stream(spark, landing)
    feeds.start_scoring(logs, model_folder, folder, interval).awaitTermination()
    return {"scores": read_scores(spark, folder)}


def _read_landing_stream(spark: SparkSession, landing: str) -> DataFrame:
    return parse_logs(stream_parquet(spark, landing))
