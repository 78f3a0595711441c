"""Maintain a moving average over each path's latest requests, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logscope.analytics.latency import MOVING_AVERAGE, MOVING_AVERAGE_SPAN
from logscope.operators.joins import join_null_safe
from logscope.operators.reuse import cached
from logscope.sources.batches import KeyedTable
from logscope.sources.prepare import drop_null_rows
from logscope.streaming.running import start_upserts

REQUEST_FIELDS = ("timestamp", "log_id", "response_time_ms")
SCHEMA = (
    "path string, count bigint, last_log_id bigint, last_timestamp timestamp, "
    f"{MOVING_AVERAGE} double, "
    "latest array<struct<timestamp: timestamp, log_id: bigint, response_time_ms: int>>"
)


def read_moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current metrics for each path."""
    return _table(spark, folder).read().drop("latest")


def start_moving_averages(
    logs: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the count, latest request and moving average for the paths in each batch.

    The output table also serves as state, storing the three latest requests per path. Each batch
    is reduced to that many rows per path before the shuffle, whereas a stateful operator would
    send all requests for a hot path to a single task.
    """
    table = _table(logs.sparkSession, folder)

    def upsert_batch(batch_df: DataFrame) -> None:
        if table.batches.committed():
            _merge_into(table, _aggregate_by_path(batch_df))
        else:
            table.upsert(_with_moving_average(_aggregate_by_path(batch_df)))

    timestamped_df = drop_null_rows(logs, "timestamp").select("path", *REQUEST_FIELDS)
    return start_upserts(timestamped_df, table, interval, upsert_batch)


def _table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, SCHEMA, ["path"])


def _merge_into(table: KeyedTable, updates_df: DataFrame) -> None:
    with cached(updates_df):
        # Materialize the cache so Spark has size statistics when it plans the join.
        updates_df.count()
        existing_df = table.read().select(updates_df.columns)
        matched_df = join_null_safe(
            existing_df, updates_df.select("path"), ["path"], "left_semi"
        )
        table.upsert(
            _with_moving_average(
                _merge_partial_aggregates(matched_df.unionByName(updates_df))
            )
        )


def _aggregate_by_path(batch_df: DataFrame) -> DataFrame:
    # Lead with a hash, not a string: sorting is faster when the first key resolves comparisons.
    path_window = Window.partitionBy(F.xxhash64("path"), "path")
    recency_rank = F.row_number().over(
        path_window.orderBy(F.desc("timestamp"), F.desc("log_id"))
    )
    latest_df = (
        batch_df.withColumn("recency", recency_rank)
        .filter(F.col("recency") <= MOVING_AVERAGE_SPAN)
        .select("path", F.array(F.struct(*REQUEST_FIELDS)).alias("latest"))
    )
    return _merge_partial_aggregates(
        latest_df.unionByName(
            batch_df.groupBy("path").count(), allowMissingColumns=True
        )
    )


def _merge_partial_aggregates(partials_df: DataFrame) -> DataFrame:
    """Sum the partial counts and keep the latest requests for each path."""
    candidates = F.sort_array(F.flatten(F.collect_list("latest")), asc=False)
    return partials_df.groupBy("path").agg(
        F.sum("count").alias("count"),
        F.slice(candidates, 1, MOVING_AVERAGE_SPAN).alias("latest"),
    )


def _with_moving_average(aggregates_df: DataFrame) -> DataFrame:
    response_times = F.array_compact("latest.response_time_ms")
    total_response_time = F.aggregate(
        response_times, F.lit(0.0), lambda acc, x: acc + x
    )
    latest_request = F.get("latest", 0)
    return aggregates_df.select(
        "path",
        "count",
        latest_request["log_id"].alias("last_log_id"),
        latest_request["timestamp"].alias("last_timestamp"),
        F.try_divide(total_response_time, F.size(response_times)).alias(MOVING_AVERAGE),
        "latest",
    )
