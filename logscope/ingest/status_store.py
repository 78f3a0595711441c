"""Storage for parsed web logs, partitioned by status code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.errors import require_columns
from logscope.operators.reuse import materialize
from logscope.operators.small_tables import small_table
from logscope.schemas import WEB_LOG_FIELDS, WEB_LOG_SCHEMA
from logscope.sources.partitioned import (
    append_partitioned_dataset,
    read_dataset,
    read_partition,
    overwrite_partitioned_dataset,
)
from logscope.sources.seen_ids import requests_to_append
from logscope.timing import Stopwatch

PARTITION_COLUMN = "status_code"


def merge_delivery(batch_df: DataFrame, folder: str, has_repeats: bool = True) -> None:
    """Deduplicate parsed requests by log_id and append those not already stored.

    Existing files are never rewritten. The merge is idempotent and can be retried after a partial
    failure. Pass has_repeats=False to avoid a shuffle when the batch's IDs are known to be
    unique, such as in an initial bulk load.
    """
    require_columns(batch_df, "log_id", *WEB_LOG_FIELDS)
    with requests_to_append(batch_df, folder, has_repeats) as new_df:
        append_partitioned_dataset(new_df, folder, PARTITION_COLUMN)


def read_store(
    spark: SparkSession, folder: str, schema: str = WEB_LOG_SCHEMA
) -> DataFrame:
    """Read all stored requests. Pass a wider schema to include extra ingested columns."""
    return read_dataset(spark, folder, schema)


def publish(
    logs_df: DataFrame, folder: str, column: str = PARTITION_COLUMN
) -> DataFrame:
    """Overwrite the dataset, then read it back and return per-partition statistics.

    The statistics are materialized so they remain valid after the next overwrite.
    """
    overwrite_partitioned_dataset(logs_df, folder, column)
    partitions = read_dataset(logs_df.sparkSession, folder, logs_df.schema).groupBy(
        column
    )
    return materialize(
        partitions.agg(
            F.count("*").alias("count"),
            F.count_distinct("path").alias("distinct_paths"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            F.sum("response_time_ms").alias("total_response_time_ms"),
        )
    )


def benchmark_partition_pruning(
    logs_df: DataFrame, folder: str, column: str = PARTITION_COLUMN, value: object = 200
) -> DataFrame:
    """Overwrite the dataset with the logs, then time a count with and without partition pruning.

    Returns two rows with read_kind, the partition column, count and elapsed_ms.
    """
    spark = logs_df.sparkSession
    overwrite_partitioned_dataset(logs_df, folder, column)
    with Stopwatch() as full_timer:
        full_count = read_dataset(spark, folder, logs_df.schema).count()
    with Stopwatch() as pruned_timer:
        pruned_count = read_partition(
            spark, folder, column, value, logs_df.schema
        ).count()
    timings_df = small_table(
        spark,
        [
            ("full_read", full_count, full_timer.elapsed_ms),
            ("partition_read", pruned_count, pruned_timer.elapsed_ms),
        ],
        "read_kind string, count bigint, elapsed_ms bigint",
    )
    partition_value = F.when(F.col("read_kind") == "partition_read", value).cast(
        logs_df.schema[column].dataType
    )
    return timings_df.select(
        "read_kind", partition_value.alias(column), "count", "elapsed_ms"
    )
