"""Queries for traffic trends, top paths and incidents."""

from pyspark.sql import DataFrame, SparkSession

from logscope.analytics import incidents, sketches, trends
from logscope.plans.shared_sql import (
    ERROR_COUNT,
    ERROR_RATE,
    FIVE_MINUTE_BUCKET,
    IS_ERROR,
    REQUEST_LOGS,
    WEB_LOGS,
)
from logscope.sources.tables import read_logs


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request count, error rate and mean response time by weekday and hour."""
    return trends.compute_weekly_profile(read_logs(spark, data_dir))


HOUR_OF_DAY_PROFILE_SQL = f"""
    SELECT isodow(timestamp)::INT AS weekday, hour(timestamp)::INT AS hour, count(*) AS count,
           {ERROR_RATE} AS error_rate, avg(response_time_ms) AS avg_response_time_ms
    FROM {WEB_LOGS} GROUP BY ALL"""


def daily_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily traffic, error rate and moving average response time for site and service."""
    log_names = ("web_logs", "request_logs")
    return trends.compute_daily_trend(
        {name: read_logs(spark, data_dir, name) for name in log_names}
    )


DAILY_TRAFFIC_TREND_SQL = f"""
    WITH logs AS (
        SELECT 'web_logs' AS log_name, timestamp::DATE AS day, status_code, response_time_ms
        FROM {WEB_LOGS}
        UNION ALL
        SELECT 'request_logs', timestamp::DATE, status_code, response_time_ms FROM {REQUEST_LOGS})
    SELECT log_name, day, count(*) AS count, {ERROR_RATE} AS error_rate,
           count(*) - (SELECT nullif(count(*), 0) FROM logs other
                       WHERE other.log_name = logs.log_name AND other.day = logs.day - 1
                      ) AS count_change,
           avg(response_time_ms) AS avg_response_time_ms,
           (SELECT avg(response_time_ms) FROM logs other
            WHERE other.log_name = logs.log_name AND other.day BETWEEN logs.day - 2 AND logs.day
           ) AS three_day_avg_response_time_ms
    FROM logs WHERE day IS NOT NULL GROUP BY log_name, day"""


def daily_top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested paths per day with their share of that day's traffic."""
    return trends.find_top_paths_per_day(read_logs(spark, data_dir))


DAILY_TOP_PATHS_SQL = f"""
    SELECT day, path, count, (rank() OVER (PARTITION BY day ORDER BY count DESC))::INT AS rank,
           count / sum(count) OVER (PARTITION BY day) AS share
    FROM (SELECT timestamp::DATE AS day, path, count(*) AS count FROM {WEB_LOGS}
          WHERE timestamp IS NOT NULL AND path IS NOT NULL GROUP BY ALL)
    QUALIFY rank <= 10"""


def approx_heavy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy-hitter paths (at least 0.5% of traffic) without counting every path."""
    return sketches.estimate_heavy_paths(read_logs(spark, data_dir))


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with a site error rate of at least 50%, with counts and most affected path."""
    return incidents.find_incidents(read_logs(spark, data_dir))


ERROR_INCIDENTS_SQL = f"""
    WITH logs AS (SELECT *, {FIVE_MINUTE_BUCKET} AS slot FROM {WEB_LOGS} WHERE timestamp IS NOT NULL),
    bad AS (
        SELECT slot, slot - row_number() OVER (ORDER BY slot) * INTERVAL 5 MINUTE AS incident
        FROM logs GROUP BY slot HAVING count(*) >= 5 AND 2 * {ERROR_COUNT} >= count(*)),
    worst AS (
        SELECT incident, path AS worst_path FROM logs JOIN bad USING (slot)
        WHERE {IS_ERROR} AND path IS NOT NULL GROUP BY incident, path
        QUALIFY row_number() OVER (PARTITION BY incident ORDER BY count(*) DESC, path) = 1)
    SELECT min(slot) AS started_at, max(slot) + INTERVAL 5 MINUTE AS ended_at,
           count(*) AS count, {ERROR_COUNT} AS error_count, worst_path
    FROM logs JOIN bad USING (slot) LEFT JOIN worst USING (incident)
    GROUP BY incident, worst_path"""
