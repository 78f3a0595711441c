"""Compact small request log CSV files into a Parquet dataset partitioned by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.functions.clock import utc_day
from logscope.functions.requests import error_count
from logscope.schemas import REQUEST_LOG_FIELDS, REQUEST_LOG_SCHEMA
from logscope.sources.csv_files import CsvFiles
from logscope.sources.partitioned import (
    append_partitioned_dataset,
    read_dataset,
    read_if_present,
)
from logscope.sources.prepare import parse_logs

SCHEMA = f"file_id bigint, {REQUEST_LOG_SCHEMA}, day date"


def compact_request_logs(
    files: CsvFiles, folder: str, lenient_timestamps: bool = False
) -> None:
    """Append the CSV records to the dataset, partitioned by each record's UTC date.

    Files missing a required column are skipped. Records already stored for the same file are
    excluded, so reruns are idempotent and an interrupted run can be resumed.
    """
    parsed_df = parse_logs(
        files.records(REQUEST_LOG_FIELDS), lenient_timestamps=lenient_timestamps
    )
    incoming_df = parsed_df.select(
        "file_id", *REQUEST_LOG_FIELDS, utc_day().alias("day")
    )
    existing_df = read_if_present(files.spark, folder, SCHEMA)
    if existing_df is not None:
        incoming_df = incoming_df.exceptAll(
            existing_df.join(files.ids(), "file_id", "left_semi")
        )
    # Rebalance to coalesce small partitions into one file and split large ones across tasks.
    append_partitioned_dataset(incoming_df.hint("rebalance", "day"), folder, "day")


def summarize_compacted_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return row, source file and error counts and the total response time for each day."""
    return (
        read_dataset(spark, folder, SCHEMA)
        .groupBy("day")
        .agg(
            F.count("*").alias("count"),
            F.count_distinct("file_id").alias("source_files"),
            error_count().alias("error_count"),
            F.sum("response_time_ms").alias("total_response_time_ms"),
        )
    )
