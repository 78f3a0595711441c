"""Response time rankings, moving averages and percentiles.

jobs.reports.latency_windows computes the sorted ranking and moving average from CSV files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.analytics import latency, sketches
from logscope.plans.shared_sql import ERROR_COUNT, ERROR_RATE, WEB_LOGS
from logscope.schemas import WEB_LOG_FIELDS
from logscope.sources.tables import read_logs

RANK = "rank() OVER (PARTITION BY path ORDER BY response_time_ms DESC NULLS LAST)"
MOVING_AVERAGE = """avg(response_time_ms) OVER (
    ORDER BY timestamp NULLS FIRST, log_id ROWS 2 PRECEDING) AS moving_avg_response_time_ms"""


def web_log_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its per-path latency rank and the global moving average."""
    windowed_df = latency.with_rank_and_moving_average(read_logs(spark, data_dir))
    rank = F.col("rank").cast("int")
    return windowed_df.select(
        "log_id", "timestamp", "path", "response_time_ms", rank, latency.MOVING_AVERAGE
    )


WEB_LOG_WINDOW_REPORT_SQL = f"""
    SELECT log_id, timestamp, path, response_time_ms, ({RANK})::INT AS rank, {MOVING_AVERAGE}
    FROM {WEB_LOGS}"""


def rank_by_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all requests by response time within each path, ordered by path and rank."""
    return latency.rank_by_latency(read_logs(spark, data_dir))


RANK_BY_RESPONSE_TIME_SQL = (
    f"SELECT path, response_time_ms, {RANK} AS rank FROM {WEB_LOGS}"
)


def moving_average_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-request moving average over the whole log, ordered by time."""
    return latency.compute_moving_average_series(read_logs(spark, data_dir))


MOVING_AVERAGE_RESPONSE_TIME_SQL = f"""
    SELECT timestamp, path, response_time_ms, {MOVING_AVERAGE} FROM {WEB_LOGS}"""


def slowest_requests_per_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest requests per path, with user, timestamp and status."""
    slowest_df = latency.find_slowest_requests(read_logs(spark, data_dir))
    return slowest_df.select("log_id", *WEB_LOG_FIELDS, "rank")


SLOWEST_REQUESTS_PER_PATH_SQL = f"""
    SELECT log_id, timestamp, user_id, path, status_code, response_time_ms, ({RANK})::INT AS rank
    FROM {WEB_LOGS} WHERE response_time_ms IS NOT NULL QUALIFY rank <= 10"""


def path_latency_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return slow requests that exceed three times their path's trailing average latency."""
    return latency.find_latency_spikes(read_logs(spark, data_dir))


PATH_LATENCY_SPIKES_SQL = f"""
    SELECT log_id, timestamp, path, response_time_ms,
           avg(response_time_ms) OVER earlier AS baseline_ms
    FROM {WEB_LOGS}
    WHERE timestamp IS NOT NULL AND path IS NOT NULL AND response_time_ms IS NOT NULL
    WINDOW earlier AS (PARTITION BY path ORDER BY timestamp, log_id
                       ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 3
        AND response_time_ms > greatest(150, sum(response_time_ms) OVER earlier)"""


def path_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic, error and latency metrics per path, ranked from slowest to fastest."""
    metrics_df = latency.compute_path_metrics(read_logs(spark, data_dir))
    return metrics_df.withColumn("slowness_rank", F.col("slowness_rank").cast("int"))


PATH_HEALTH_SQL = f"""
    SELECT path, count(*) AS count, {ERROR_COUNT} AS error_count, {ERROR_RATE} AS error_rate,
           avg(response_time_ms) AS avg_response_time_ms,
           max(response_time_ms) AS max_response_time_ms,
           min(response_time_ms) AS min_response_time_ms,
           CASE WHEN count(response_time_ms) > 0
                THEN rank() OVER (ORDER BY avg(response_time_ms) DESC NULLS LAST)
           END::INT AS slowness_rank
    FROM {WEB_LOGS} GROUP BY path"""


def latency_percentiles_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact p50, p95 and p99 response times per path."""
    return latency.compute_latency_percentiles(read_logs(spark, data_dir))


LATENCY_PERCENTILES_BY_PATH_SQL = f"""
    SELECT path, len(times) AS count, times[(len(times) * 50 + 99) // 100] AS p50_ms,
           times[(len(times) * 95 + 99) // 100] AS p95_ms,
           times[(len(times) * 99 + 99) // 100] AS p99_ms
    FROM (SELECT path, list_sort(list(response_time_ms)) AS times
          FROM {WEB_LOGS} WHERE response_time_ms IS NOT NULL GROUP BY path)"""


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate response time percentiles per day and overall."""
    return sketches.estimate_latency_percentiles(read_logs(spark, data_dir))
