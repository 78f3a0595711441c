"""Generate synthetic web logs of any size for demos and load tests."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.functions.fields import format_timestamp
from logscope.schemas import CSV_DIALECT

# Demo shop settings: start time, pages, users, status code weights and inclusive response time
# ranges in milliseconds.
START_TIMESTAMP = datetime(2026, 1, 1, tzinfo=UTC)
PAGES = (
    "/",
    "/products",
    "/products/1",
    "/products/2",
    "/products/3",
    "/cart",
    "/checkout",
)
USER_COUNT = 1000
STATUS_WEIGHTS = {200: 5, 404: 1, 500: 1}
SUCCESS_LATENCY_RANGE_MS = (5, 300)
FAILURE_LATENCY_RANGE_MS = (100, 500)


def generate_web_logs(
    spark: SparkSession,
    num_rows: int = 100_000,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """Generate typed web logs with one request per second and higher average latency on failures.

    Random values are hashed from the seed and row number, so output is independent of partitioning.
    """

    def random_int(salt: str, low: int, high: int) -> Column:
        hash_value = F.xxhash64(F.lit(seed), F.lit(salt), "id")
        return (F.pmod(hash_value, high - low + 1) + low).cast("int")

    def random_choice(salt: str, choices: Sequence) -> Column:
        return F.element_at(F.lit(list(choices)), random_int(salt, 1, len(choices)))

    status = random_choice(
        "status", [code for code, n in STATUS_WEIGHTS.items() for _ in range(n)]
    )
    success_latency = random_int("time", *SUCCESS_LATENCY_RANGE_MS)
    failure_latency = random_int("time", *FAILURE_LATENCY_RANGE_MS)
    return spark.range(num_rows, numPartitions=partitions).select(
        F.col("id").alias("log_id"),
        F.timestamp_seconds(F.col("id") + int(START_TIMESTAMP.timestamp())).alias(
            "timestamp"
        ),
        F.format_string("u%04d", random_int("user", 1, USER_COUNT)).alias("user_id"),
        random_choice("page", PAGES).alias("path"),
        status.alias("status_code"),
        F.when(status == 200, success_latency)
        .otherwise(failure_latency)
        .alias("response_time_ms"),
    )


def write_csv_log(logs: DataFrame, folder: str) -> None:
    """Write a typed log to a new folder as CSV files with headers."""
    formatted_df = logs.withColumn("timestamp", format_timestamp(F.col("timestamp")))
    formatted_df.write.csv(folder, **CSV_DIALECT)
