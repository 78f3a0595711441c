"""Jobs that validate incoming files and keep the stored logs up to date."""

from pyspark.sql import SparkSession

from logscope.errors import plain_input_errors
from logscope.ingest import compaction, csv_load, status_store
from logscope.ingest.daily_summary import DailySummary
from logscope.ingest.status_store import PARTITION_COLUMN
from logscope.jobs import Report
from logscope.schemas import REQUEST_LOG_FIELDS, WEB_LOG_FIELDS
from logscope.sources.log_files import LogFiles
from logscope.sources.request_log import RequestLog
from logscope.sources.synthetic import generate_web_logs, write_csv_log


def check_files(log: LogFiles) -> Report:
    """Validate each web log CSV file for strict loading."""
    return {"files": csv_load.check_csv_files(log.csv_files(), log.lenient_timestamps)}


def load_files(log: LogFiles, folder: str) -> Report:
    """Load web log CSVs into a new folder, quarantining bad records and skipping invalid files."""
    load = csv_load.load_csv_files(log.csv_files(), folder, log.lenient_timestamps)
    return {
        "accepted_lines": load.accepted().count(),
        "quarantined": load.quarantined(),
        "skipped_files": load.skipped_files(),
    }


def replay_corrections(corrections: LogFiles, folder: str) -> Report:
    """Apply corrections to the quarantined records of a previous load. Idempotent."""
    id_columns = ("correction_id", *csv_load.LINE_KEYS)
    raw_df = corrections.untyped((*id_columns, *WEB_LOG_FIELDS))
    corrections_df = raw_df.withColumns(
        {name: raw_df[name].try_cast("long") for name in id_columns}
    )
    load = csv_load.CsvLoad(corrections.spark, folder)
    load.replay(corrections_df, corrections.lenient_timestamps)
    return {
        "accepted_lines": load.accepted().count(),
        "quarantined": load.quarantined(),
    }


@plain_input_errors()
def publish_requests(
    log: LogFiles, folder: str, column: str = PARTITION_COLUMN
) -> Report:
    """Publish the web log as a standard partitioned Parquet dataset."""
    return {"partitions": status_store.publish(log.web_logs(), folder, column)}


@plain_input_errors()
def merge_requests(log: LogFiles, folder: str) -> Report:
    """Append a batch's new requests to the web log partitioned by status code. Idempotent."""
    status_store.merge_delivery(log.identified_web_logs(), folder)
    return {"stored_requests": status_store.read_store(log.spark, folder).count()}


@plain_input_errors()
def create_summary(log: LogFiles, folder: str) -> Report:
    """Initialize the summary by day and path from a web log with unique log_id values."""
    summary = DailySummary(log.spark, folder)
    summary.create(log.identified_web_logs())
    return {"summary": summary.read()}


@plain_input_errors()
def update_summary(log: LogFiles, folder: str) -> Report:
    """Merge a batch's new requests into the summary by day and path. Idempotent."""
    summary = DailySummary(log.spark, folder)
    summary.apply(log.identified_web_logs())
    return {"summary": summary.read()}


@plain_input_errors()
def append_calls(log: LogFiles, folder: str) -> Report:
    """Append raw service call records to the CSV request log in the folder."""
    RequestLog(log.spark, folder).append(log.untyped(REQUEST_LOG_FIELDS))
    return {"request_log": folder}


def compact_calls(log: LogFiles, folder: str) -> Report:
    """Compact request log CSV files into Parquet partitioned by day. Idempotent."""
    compaction.compact_request_logs(log.csv_files(), folder, log.lenient_timestamps)
    return {
        "days": compaction.summarize_compacted_days(log.spark, folder).orderBy("day")
    }


def generate_log(
    spark: SparkSession, folder: str, requests: int = 100_000, seed: int = 42
) -> Report:
    """Write a synthetic CSV web log to a new folder as sample input for the other jobs."""
    write_csv_log(generate_web_logs(spark, requests, seed), folder)
    return {"web_log": folder, "requests": requests}
