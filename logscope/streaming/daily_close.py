"""Finalize each day's service report exactly once and store late records separately.

The files' closed_at drives the watermark. A day is finalized once a file closed at or after its
deadline arrives. After that, its records count as late, even those from a delayed older file.
"""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logscope.functions.clock import SECONDS_PER_DAY, utc_day
from logscope.functions.requests import is_error
from logscope.operators.joins import unseen
from logscope.operators.reuse import cached
from logscope.operators.small_tables import small_table
from logscope.schemas import REQUEST_LOG_FIELDS, REQUEST_LOG_SCHEMA
from logscope.sources.batches import KeyedTable
from logscope.sources.csv_files import CsvFiles
from logscope.sources.prepare import drop_null_rows, parse_logs
from logscope.streaming.running import start_stream

METRIC_COLUMNS = (
    "count",
    "late_count",
    "error_count",
    "timed_count",
    "total_response_time_ms",
)
DAILY_TOTALS_SCHEMA = (
    f"day date, {', '.join(f'{name} bigint' for name in METRIC_COLUMNS)}"
)
FILE_SCHEMA = "file_id bigint, file_name string, closed_at timestamp"
LATE_RECORDS_SCHEMA = f"{FILE_SCHEMA}, {REQUEST_LOG_SCHEMA}, day date"
WATERMARK_SCHEMA = "last_final_day bigint"
NO_DAY_SENTINEL = -(2**31)


class DailyClose:
    """Daily totals, late records, processed file ids and the watermark, committed together.

    Files processed by an earlier batch are skipped, so retrying a batch is idempotent.
    """

    def __init__(
        self, spark: SparkSession, folder: str, wait: timedelta = timedelta(hours=1)
    ):
        self._days = KeyedTable(spark, folder, DAILY_TOTALS_SCHEMA, ["day"])
        self._batches = self._days.batches
        self._wait_seconds = int(wait.total_seconds())

    def report(self) -> DataFrame:
        """Return each day's on-time count, error rate and mean latency, plus its late count."""
        avg_response_time = F.try_divide("total_response_time_ms", "timed_count")
        with self._batches.listed_once():
            return self._days.read().select(
                "day",
                "count",
                "late_count",
                F.try_divide("error_count", "count").alias("error_rate"),
                avg_response_time.alias("average_response_time"),
                (F.unix_date("day") <= self._last_final_day()).alias("is_final"),
            )

    def late_lines(self) -> DataFrame:
        """Return records that arrived after their day was finalized, with their source file."""
        return self._batches.read_all("late", LATE_RECORDS_SCHEMA)

    def start(self, files: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start processing a stream of file_id, file_name, closed_at and content."""
        return start_stream(
            files, lambda batch_df, _: self.take(batch_df), self._batches.root, interval
        )

    def replay(self, files: DataFrame, batches: int = 4) -> None:
        """Replay a stored table of files in closed_at order, in batches of similar size."""
        epoch_seconds = F.unix_seconds("closed_at")
        probabilities = [i / batches for i in range(batches + 1)]
        quantiles = files.select(epoch_seconds.alias("second")).approxQuantile(
            "second", probabilities, 0.001
        )
        if quantiles:
            bounds = sorted({*map(int, quantiles[:-1]), int(quantiles[-1]) + 1})
            for start, stop in pairwise(
                F.timestamp_seconds(F.lit(bound)) for bound in bounds
            ):
                self.take(
                    files.filter(
                        (F.col("closed_at") >= start) & (F.col("closed_at") < stop)
                    )
                )

    def take(self, files: DataFrame) -> None:
        """Aggregate one batch of files and finalize the days whose deadline it reaches."""
        with self._batches.listed_once():
            processed_ids = None
            if self._batches.committed():
                processed_ids = self._batches.read_all("files", "file_id bigint")
            with cached(unseen(files, processed_ids, "file_id")) as new_files:
                (batch_final_day,) = new_files.agg(
                    F.max(self._day_closed_by_file())
                ).first()
                if batch_final_day is not None:
                    self._commit(new_files, self._last_final_day(), batch_final_day)

    def _commit(
        self, files: DataFrame, last_final_day: int, batch_final_day: int
    ) -> None:
        raw_df = CsvFiles(files, carried=["closed_at"]).records(REQUEST_LOG_FIELDS)
        requests = drop_null_rows(parse_logs(raw_df), "timestamp").withColumn(
            "day", utc_day()
        )
        watermark_day = F.greatest(self._day_closed_by_file(), F.lit(last_final_day))
        is_late = F.unix_date("day") <= watermark_day
        response_time = F.when(~is_late, F.col("response_time_ms"))
        batch_totals = requests.groupBy("day").agg(
            F.count_if(~is_late).alias("count"),
            F.count_if(is_late).alias("late_count"),
            F.count_if(~is_late & is_error()).alias("error_count"),
            F.count(response_time).alias("timed_count"),
            F.sum(response_time).alias("total_response_time_ms"),
        )
        sums = (F.sum(name).alias(name) for name in METRIC_COLUMNS)
        watermark_df = small_table(
            files.sparkSession,
            [(max(last_final_day, batch_final_day),)],
            WATERMARK_SCHEMA,
        )
        self._days.upsert(
            batch_totals.unionByName(self._days.read()).groupBy("day").agg(*sums),
            late=requests.filter(is_late),
            files=files.select("file_id"),
            closed=watermark_df,
        )

    def _day_closed_by_file(self) -> Column:
        """Return the latest epoch day whose deadline is at or before the file's closed_at."""
        return (
            F.floor(
                (F.unix_seconds("closed_at") - self._wait_seconds) / SECONDS_PER_DAY
            )
            - 1
        )

    def _last_final_day(self) -> int:
        if latest := self._batches.latest():
            return (
                self._batches.read("closed", WATERMARK_SCHEMA, [latest])
                .groupBy()
                .max()
                .first()[0]
            )
        return NO_DAY_SENTINEL
