"""Single-pass estimates from fixed-size sketches, for when exact aggregation is too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.analytics.latency import PERCENTILES
from logscope.functions.clock import utc_day
from logscope.functions.requests import is_error
from logscope.operators.shards import group_in_shards
from logscope.sources.prepare import drop_null_rows

# A KLL sketch of this size has a rank error of about 0.04%.
QUANTILE_SKETCH_SIZE = 8000
# A theta sketch of 2^15 hashes is exact up to that many users, with 0.6% standard error beyond.
USER_SKETCH_BITS = 15
# At this size, a frequent-items sketch's count error is at most PATH_SKETCH_ERROR * total requests.
TRACKED_PATHS = 10_000
PATH_SKETCH_ERROR = 0.00022


def estimate_latency_percentiles(
    logs: DataFrame, percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate latency percentiles per day and overall. Each is a value observed in its group."""
    sketch = F.kll_sketch_agg_bigint("response_time_ms", QUANTILE_SKETCH_SIZE).alias(
        "times"
    )
    merged_sketch = F.kll_merge_agg_bigint("times", QUANTILE_SKETCH_SIZE).alias("times")
    quantiles = {
        f"p{p}_ms": F.kll_sketch_get_quantile_bigint("times", F.lit(p / 100)).cast(
            "int"
        )
        for p in percents
    }
    aggregated = _aggregate_daily_and_overall(
        drop_null_rows(logs, "response_time_ms"), [sketch], [merged_sketch]
    )
    return aggregated.withColumns(quantiles).drop("times")


def estimate_distinct_users(logs: DataFrame) -> DataFrame:
    """Estimate distinct users and users affected by errors, per day and overall.

    A theta sketch keeps the smallest hashes, so row order and duplicates do not affect the result.
    """
    user_hash = F.xxhash64("user_id")
    ids_by_metric = {
        "users": user_hash,
        "affected_users": F.when(is_error(), user_hash),
    }
    return _aggregate_daily_and_overall(
        drop_null_rows(logs, "user_id"),
        [
            F.theta_sketch_agg(ids, USER_SKETCH_BITS).alias(name)
            for name, ids in ids_by_metric.items()
        ],
        [
            F.theta_sketch_estimate(F.theta_union_agg(name, USER_SKETCH_BITS)).alias(
                name
            )
            for name in ids_by_metric
        ],
    )


def estimate_heavy_paths(logs: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return all paths with at least min_share of requests; may include some just below it."""
    count, total = F.col("count"), F.col("total")
    sketch = F.expr(f"approx_top_k_accumulate(path, {TRACKED_PATHS})")
    top_paths = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(paths, {TRACKED_PATHS}), {TRACKED_PATHS})"
    )
    return (
        group_in_shards(drop_null_rows(logs, "path"))
        .agg(sketch.alias("paths"), F.count("*").alias("count"))
        .groupBy(F.lit("all").alias("scope"))
        .agg(top_paths.alias("leaders"), F.sum(count).alias("total"))
        .select(F.inline("leaders"), total)
        .filter(count >= total * (min_share - PATH_SKETCH_ERROR))
        .select(F.col("item").alias("path"), count.alias("estimated_count"), total)
    )


def _aggregate_daily_and_overall(
    logs: DataFrame, sketch_exprs: Sequence[Column], merge_exprs: Sequence[Column]
) -> DataFrame:
    scope = F.when(F.grouping("day") == 1, "all").otherwise("day")
    aggregated = (
        group_in_shards(drop_null_rows(logs, "timestamp"), utc_day().alias("day"))
        .agg(F.count("*").alias("count"), *sketch_exprs)
        .rollup("day")
        .agg(scope.alias("scope"), F.sum("count").alias("count"), *merge_exprs)
    )
    return aggregated.select("scope", *aggregated.drop("scope").columns)
