"""User analytics: activity, sessions and the payment funnel.

Crawlers can heavily skew the log, so no step shuffles all of a user's requests to a single task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions.clock import time_bucket, utc_day
from logscope.functions.requests import error_count, error_rate, is_error, route
from logscope.operators.blocks import OrderSpec, compute_range_blocks
from logscope.operators.hot_keys import has_hot_key
from logscope.operators.lookup import Lookup
from logscope.operators.reuse import materialize
from logscope.operators.windows import with_trailing_window
from logscope.sources.prepare import drop_null_rows

FUNNEL_SALT_BUCKETS = 256
# Above this duplicate ratio, a task's distinct values use less memory than its input rows.
MAX_REPEATED_SHARE = 1 / 3
REQUEST_SAMPLE_SIZE = 50_000


def summarize_user_activity(logs: DataFrame) -> DataFrame:
    """Compute activity metrics per non-null user_id.

    Returns request count, error rate, distinct paths, active days, mean response time, and first
    and last seen timestamps.

    Counting distinct paths and days with collect_set takes one shuffle, with one row per user from
    each task. A crawler's set could exceed task memory, so hot keys use count_distinct instead,
    which takes two shuffles with one row per value. Logs with a high duplicate ratio also use
    count_distinct, because a task sorts all its input rows to build the sets.
    """

    def aggregate_activity(
        requests: DataFrame, count_distinct: Callable[[Column], Column]
    ) -> DataFrame:
        return requests.groupBy("user_id").agg(
            F.count("*").alias("count"),
            error_rate().alias("error_rate"),
            count_distinct(F.col("path")).alias("distinct_paths"),
            count_distinct(utc_day()).alias("active_days"),
            F.avg("response_time_ms").alias("avg_response_time_ms"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )

    def count_distinct_via_set(values: Column) -> Column:
        return F.size(F.collect_set(values)).cast("long")

    user_logs = drop_null_rows(logs, "user_id")
    is_hot_key = has_hot_key(user_logs, "user_id")
    regular_logs = user_logs.filter(~is_hot_key)
    hot_key_logs = user_logs.filter(is_hot_key)
    if _estimate_duplicate_ratio(regular_logs) > MAX_REPEATED_SHARE:
        return aggregate_activity(user_logs, F.count_distinct)
    return aggregate_activity(regular_logs, count_distinct_via_set).unionByName(
        aggregate_activity(hot_key_logs, F.count_distinct)
    )


def sessionize(logs: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """Split each user's requests into sessions at inactivity gaps longer than max_gap_seconds.

    A time bucket of max_gap_seconds cannot span two of a user's sessions. Requests are therefore
    pre-aggregated per user and bucket before the shuffle, and buckets are merged into sessions.
    """
    request = F.struct("timestamp", "log_id", "path", is_error().alias("failed"))
    buckets = (
        drop_null_rows(logs, "user_id", "timestamp")
        .groupBy("user_id", time_bucket(max_gap_seconds).alias("slot"))
        .agg(
            F.min(request).alias("first"),
            F.max(request).alias("last"),
            F.count("*").alias("count"),
            error_count().alias("error_count"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    previous_end = F.lag("last.timestamp").over(user_window)
    gap = F.unix_seconds("first.timestamp") - F.unix_seconds(previous_end)
    first_request = F.min("first")
    last_request = F.max("last")
    return (
        buckets.withColumn("after_gap", gap > max_gap_seconds)
        .withColumn("session", F.count_if("after_gap").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            first_request["timestamp"].alias("started_at"),
            last_request["timestamp"].alias("ended_at"),
            first_request["path"].alias("entry_path"),
            last_request["path"].alias("exit_path"),
            F.sum("count").alias("count"),
            F.sum("error_count").alias("error_count"),
            last_request["failed"].alias("ended_in_error"),
        )
        .drop("session")
    )


def compute_route_transitions(
    logs: DataFrame, max_gap_seconds: int = 1800
) -> DataFrame:
    """Count transitions between routes, split by whether the source request failed.

    next_route is null if the user makes no further request within max_gap_seconds.
    same_path_count counts retries of the same path, and share is the fraction of the source
    route's requests with the same outcome that made the transition.
    """

    def select_valid_rows(df: DataFrame) -> DataFrame:
        valid_logs = drop_null_rows(df, "user_id", "timestamp", "path")
        return valid_logs.select(
            "log_id", "user_id", "timestamp", "path", is_error().alias("failed")
        )

    # Sort newest first so that lag() returns the user's next request.
    newest_first = OrderSpec(
        [-F.unix_seconds("timestamp"), F.bitwise_not("log_id")], ["user_id"]
    )
    (time_blocks,) = compute_range_blocks(logs, newest_first, among=select_valid_rows)
    next_request = F.lag(F.struct("timestamp", "path"))
    with_next = with_trailing_window(
        select_valid_rows(logs),
        time_blocks,
        1,
        lambda window: {"next": next_request.over(window)},
    )
    gap = F.unix_seconds("next.timestamp") - F.unix_seconds("timestamp")
    path = F.col("path")
    next_path = F.when(gap <= max_gap_seconds, F.col("next.path"))
    transitions = materialize(
        with_next.groupBy(
            route(path).alias("route"), "failed", route(next_path).alias("next_route")
        )
        .agg(
            F.count("*").alias("count"),
            F.count_if(next_path == path).alias("same_path_count"),
        )
        .withColumn("origin", F.concat_ws(" ", "failed", "route"))
    )
    request_count = F.sum("count")
    totals = transitions.groupBy("origin").agg(
        request_count.alias("count"), request_count.alias("total")
    )
    with_totals = Lookup(totals, "origin", "total").attach(transitions)
    return with_totals.withColumn("share", F.col("count") / F.col("total")).drop(
        "origin", "total"
    )


def compute_daily_funnel(
    logs: DataFrame,
    catalog_path: str = "/catalog",
    basket_path: str = "/basket",
    pay_path: str = "/pay",
) -> DataFrame:
    """Count daily users at each funnel stage: browse, basket, payment attempt and payment error.

    A user reaches payment in order if and only if a basket request falls between their first
    browse and last payment attempt of the day. These aggregated bounds are matched to basket
    requests with a salted join, and replicated only to salts that hold the user's basket requests.
    """
    path, event_order = F.col("path"), F.col("at")
    is_browse = (path == catalog_path) | path.startswith(f"{catalog_path}/")
    events = drop_null_rows(
        logs.filter(is_browse | path.isin(basket_path, pay_path)),
        "user_id",
        "timestamp",
    )
    events = events.withColumns(
        {
            "day": utc_day(),
            "at": F.struct("timestamp", "log_id"),
            "salt": F.pmod(F.hash("log_id"), FUNNEL_SALT_BUCKETS),
        }
    )
    bounds = (
        events.groupBy("user_id", "day")
        .agg(
            F.min(F.when(is_browse, event_order)).alias("first_browse"),
            F.max(F.when(path == pay_path, event_order)).alias("last_pay"),
            F.max(F.when((path == pay_path) & is_error(), event_order)).alias(
                "last_pay_error"
            ),
            F.collect_set(F.when(path == basket_path, F.col("salt"))).alias("salt"),
        )
        .filter(F.col("first_browse").isNotNull())
        .withColumn("salt", F.explode_outer("salt"))
    )
    basket_events = events.filter(path == basket_path).select(
        "user_id", "day", "salt", "at"
    )
    is_after_browse = event_order > F.col("first_browse")
    stages = {
        "basket_users": is_after_browse,
        "pay_users": is_after_browse & (event_order < F.col("last_pay")),
        "pay_error_users": is_after_browse & (event_order < F.col("last_pay_error")),
    }
    return (
        bounds.join(basket_events, ["user_id", "day", "salt"], "left")
        .groupBy("user_id", "day")
        .agg(*(F.bool_or(condition).alias(name) for name, condition in stages.items()))
        .groupBy("day")
        .agg(
            F.count("*").alias("browse_users"),
            *(F.count_if(name).alias(name) for name in stages),
        )
    )


def _estimate_duplicate_ratio(requests: DataFrame) -> float:
    """Estimate the fraction of duplicate (user_id, path) pairs from the first rows of the input."""
    hashes = requests.select(F.xxhash64("user_id", "path")).take(REQUEST_SAMPLE_SIZE)
    return (len(hashes) - len(set(hashes))) / max(len(hashes), 1)
