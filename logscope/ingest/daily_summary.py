"""An incrementally updated summary table keyed by day and path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.errors import InputError, require_columns
from logscope.functions.clock import utc_day
from logscope.functions.requests import error_count
from logscope.operators.joins import build_value_filter, join_null_safe, unseen
from logscope.operators.reuse import materialized
from logscope.sources.batches import KeyedTable

KEYS = ("day", "path")
ADDITIVE_METRICS = ("count", "error_count", "time_total", "timed", "delivered")
SCHEMA = (
    "day date, path string, count bigint, error_count bigint, "
    "time_total double, timed bigint, delivered bigint"
)
COLUMNS = ("log_id", "timestamp", "path", "status_code", "response_time_ms")


class DailySummary:
    """Request count, error count and mean response time per day and path.

    Stores sums rather than means so late-arriving requests can be merged exactly. Processed
    request IDs are committed together with the sums to prevent double counting.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, SCHEMA, KEYS)
        self._batches = self._table.batches

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._batches.committed())

    def create(self, logs_df: DataFrame) -> None:
        """Initialize the summary from parsed logs. The log_id values must be unique."""
        if self.exists():
            raise InputError(f"there is a summary in {self._batches.root} already")
        requests_df = _select_with_day(logs_df)
        self._commit(
            _summarize(requests_df).withColumn("delivered", F.lit(0).cast("long")),
            requests_df,
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Aggregate the batch's new requests and upsert only the affected groups."""
        with self._batches.listed_once():
            seen_ids_df = self._batches.read_all("ids", "log_id bigint")
            with materialized(
                unseen(_select_with_day(batch_df), seen_ids_df, "log_id")
            ) as new_df:
                if not new_df.isEmpty():
                    self._add(new_df)

    def _add(self, new_df: DataFrame) -> None:
        increments_df = _summarize(new_df).withColumn("delivered", F.col("count"))
        existing_df = self._table.read().filter(build_value_filter(new_df, "day"))
        affected_df = join_null_safe(
            existing_df, increments_df.select(*KEYS), KEYS, "left_semi"
        )
        totals = (F.sum(name).alias(name) for name in ADDITIVE_METRICS)
        self._commit(
            affected_df.unionByName(increments_df).groupBy(*KEYS).agg(*totals), new_df
        )

    def read(self) -> DataFrame:
        """Return the summary. The change column is relative to the initial load."""
        delivered = F.col("delivered")
        change = (
            F.when(delivered == 0, "unchanged")
            .when(delivered == F.col("count"), "inserted")
            .otherwise("updated")
        )
        avg_response_time = F.try_divide("time_total", "timed").alias(
            "avg_response_time_ms"
        )
        metrics = ["count", "error_count", avg_response_time, change.alias("change")]
        return self._table.read().select(*KEYS, *metrics)

    def _commit(self, changes_df: DataFrame, requests_df: DataFrame) -> None:
        ids_df = requests_df.select("log_id").sortWithinPartitions("log_id")
        self._table.upsert(changes_df.sortWithinPartitions("day"), ids=ids_df)


def _select_with_day(logs_df: DataFrame) -> DataFrame:
    require_columns(logs_df, *COLUMNS)
    return logs_df.select(*COLUMNS, utc_day().alias("day")).drop("timestamp")


def _summarize(requests_df: DataFrame) -> DataFrame:
    return requests_df.groupBy(*KEYS).agg(
        F.count("*").alias("count"),
        error_count().alias("error_count"),
        F.sum(F.col("response_time_ms").cast("double")).alias("time_total"),
        F.count("response_time_ms").alias("timed"),
    )
