"""Log delivery analytics: arrival delays and timestamp formats."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.analytics.latency import PERCENTILES
from logscope.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, utc_day
from logscope.functions.fields import parse_lenient_timestamp, parse_timestamp
from logscope.operators.blocks import OrderSpec, compute_range_blocks
from logscope.operators.reuse import materialize
from logscope.operators.windows import running_sums
from logscope.sources.csv_files import CsvFiles
from logscope.sources.prepare import drop_null_rows

ARRIVAL_KEYS = ["log_name", "arrival_day"]


def compute_arrival_delay_stats(
    files_by_log: Mapping[str, DataFrame], percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute arrival delay statistics per log and arrival day.

    The delay is the number of seconds from a record's timestamp to its file's closed_at.
    Percentiles are exact. Clock skew can produce an unbounded number of distinct delays per day,
    so cumulative counts are computed in range blocks.
    """
    delay_dfs = (
        _compute_delays(files).withColumn("log_name", F.lit(name))
        for name, files in files_by_log.items()
    )
    histogram = materialize(
        reduce(DataFrame.union, delay_dfs).groupBy(*ARRIVAL_KEYS, "delay").count()
    )
    delay = F.col("delay")
    scaled_running_count = F.col("running_count") * 100
    (delay_blocks,) = compute_range_blocks(histogram, OrderSpec([delay], ARRIVAL_KEYS))

    def count_records_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        running_sums(histogram, delay_blocks, "delay", ["count"])
        .groupBy(*ARRIVAL_KEYS)
        .agg(
            F.sum("count").alias("count"),
            count_records_where(delay < 0).alias("early_count"),
            count_records_where(delay > SECONDS_PER_HOUR).alias("over_hour_count"),
            count_records_where(delay > SECONDS_PER_DAY).alias("over_day_count"),
            *(
                F.min(
                    F.when(scaled_running_count >= F.col("total_count") * p, delay)
                ).alias(f"p{p}_seconds")
                for p in percents
            ),
        )
    )


def with_timestamp_format(raw_logs: DataFrame) -> DataFrame:
    """Parse timestamps leniently and add a form column: missing, unreadable, standard or other."""
    parsed = raw_logs.withColumn("_instant", parse_lenient_timestamp("timestamp"))
    timestamp_format = (
        F.when(F.col("timestamp").isNull(), "missing")
        .when(F.col("_instant").isNull(), "unreadable")
        .when(parse_timestamp("timestamp").isNotNull(), "standard")
        .otherwise("other")
    )
    return parsed.withColumns(
        {"timestamp": F.col("_instant"), "form": timestamp_format}
    ).drop("_instant")


def _compute_delays(files: DataFrame) -> DataFrame:
    records = CsvFiles(files, carried=["closed_at"]).records(["timestamp"])
    valid_records = drop_null_rows(
        records.withColumn("timestamp", parse_timestamp("timestamp")), "timestamp"
    )
    delay = F.unix_seconds("closed_at") - F.unix_seconds("timestamp")
    return valid_records.select(
        utc_day("closed_at").alias("arrival_day"), delay.alias("delay")
    )
