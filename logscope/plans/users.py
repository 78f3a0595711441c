"""Queries for user activity, sessions and the purchase funnel."""

from pyspark.sql import DataFrame, SparkSession

from logscope.analytics import sketches, users
from logscope.plans.shared_sql import (
    ERROR_COUNT,
    ERROR_RATE,
    IS_ERROR,
    WEB_LOGS,
    as_route,
)
from logscope.sources.tables import read_logs


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic, error rate and response time per user."""
    return users.summarize_user_activity(read_logs(spark, data_dir))


USER_ACTIVITY_SQL = f"""
    SELECT user_id, count(*) AS count, {ERROR_RATE} AS error_rate,
           count(DISTINCT path) AS distinct_paths, count(DISTINCT timestamp::DATE) AS active_days,
           avg(response_time_ms) AS avg_response_time_ms,
           min(timestamp) AS first_seen, max(timestamp) AS last_seen
    FROM {WEB_LOGS} WHERE user_id IS NOT NULL GROUP BY user_id"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's requests, counting errors and flagging sessions that ended in one."""
    return users.sessionize(read_logs(spark, data_dir))


USER_SESSIONS_SQL = f"""
    WITH gaps AS (
        SELECT *, epoch(timestamp)
                  - lag(epoch(timestamp)) OVER (PARTITION BY user_id ORDER BY timestamp, log_id) gap
        FROM {WEB_LOGS} WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
    visits AS (
        SELECT *, count(*) FILTER (gap > 1800)
                  OVER (PARTITION BY user_id ORDER BY timestamp, log_id) AS visit
        FROM gaps)
    SELECT user_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
           first(path ORDER BY timestamp, log_id) AS entry_path,
           last(path ORDER BY timestamp, log_id) AS exit_path,
           count(*) AS count, {ERROR_COUNT} AS error_count,
           last({IS_ERROR} ORDER BY timestamp, log_id) AS ended_in_error
    FROM visits GROUP BY user_id, visit"""


def route_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between routes, including retries and exits after an error."""
    return users.compute_route_transitions(read_logs(spark, data_dir))


ROUTE_TRANSITIONS_SQL = f"""
    WITH moves AS (
        SELECT path, {IS_ERROR} AS failed,
               CASE WHEN lead(timestamp) OVER in_order <= timestamp + INTERVAL 30 MINUTE
                    THEN lead(path) OVER in_order END AS next_path
        FROM {WEB_LOGS} WHERE user_id IS NOT NULL AND timestamp IS NOT NULL AND path IS NOT NULL
        WINDOW in_order AS (PARTITION BY user_id ORDER BY timestamp, log_id))
    SELECT *, count / sum(count) OVER (PARTITION BY route, failed) AS share
    FROM (SELECT {as_route("path")} AS route, failed, {as_route("next_path")} AS next_route,
                 count(*) AS count, count(*) FILTER (next_path = path) AS same_path_count
          FROM moves GROUP BY ALL)"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users at each funnel stage (catalog, basket, payment) and with payment errors."""
    return users.compute_daily_funnel(read_logs(spark, data_dir))


PURCHASE_FUNNEL_SQL = f"""
    WITH browsed AS (
        SELECT *, timestamp::DATE AS day,
               bool_or(path = '/catalog' OR starts_with(path, '/catalog/'))
               OVER (PARTITION BY user_id, timestamp::DATE ORDER BY timestamp, log_id) AS browsing
        FROM {WEB_LOGS} WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
    filled AS (
        SELECT *, bool_or(path = '/basket')
                  OVER (PARTITION BY user_id, day ORDER BY timestamp, log_id) AS has_basket
        FROM browsed WHERE browsing)
    SELECT day, count(DISTINCT user_id) AS browse_users,
           count(DISTINCT user_id) FILTER (has_basket) AS basket_users,
           count(DISTINCT user_id) FILTER (has_basket AND path = '/pay') AS pay_users,
           count(DISTINCT user_id) FILTER (has_basket AND path = '/pay' AND {IS_ERROR})
               AS pay_error_users
    FROM filled GROUP BY day"""


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and distinct users with an error, per day and overall."""
    return sketches.estimate_distinct_users(read_logs(spark, data_dir))
