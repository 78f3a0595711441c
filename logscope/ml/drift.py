"""Feature drift detection between new requests and the models' training data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.errors import require_columns
from logscope.functions.clock import utc_hour

# Additive smoothing for bin counts, so the PSI stays defined when a bin is empty on one side.
PSEUDO_COUNT = 0.5
# Conventional population stability index (PSI) thresholds.
SLIGHT_SHIFT, STRONG_SHIFT = 0.1, 0.25


def feature_drift(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return each feature's population stability index (PSI) and drift level against a baseline.

    The PSI compares proportions across a few dozen bins: hours, status classes and log2 response
    times. Unknown values get their own bin. The result is empty if either input is empty.
    """
    bins = _feature_bins()

    def count_by_bin(logs: DataFrame, count_col: str) -> DataFrame:
        require_columns(logs, "timestamp", "status_code", "response_time_ms")
        return logs.withColumns(bins).groupBy(*bins).agg(F.count("*").alias(count_col))

    def bin_proportion(count_col: str) -> Column:
        smoothed = F.zeroifnull(count_col) + PSEUDO_COUNT
        return smoothed / F.sum(smoothed).over(Window.partitionBy("feature"))

    row_counts = [F.sum(name).alias(name) for name in ("history_rows", "delivery_rows")]
    expected = bin_proportion("history_rows")
    actual = bin_proportion("delivery_rows")
    psi = F.sum("contribution")
    severity = F.when(psi < SLIGHT_SHIFT, "stable").when(psi < STRONG_SHIFT, "slight")
    return (
        count_by_bin(baseline_df, "history_rows")
        .unionByName(
            count_by_bin(current_df, "delivery_rows"), allowMissingColumns=True
        )
        .unpivot(["history_rows", "delivery_rows"], list(bins), "feature", "band")
        .groupBy("feature", "band")
        .agg(*row_counts)
        .withColumn("contribution", (actual - expected) * F.ln(actual / expected))
        .groupBy("feature")
        .agg(
            *row_counts,
            psi.alias("stability_index"),
            severity.otherwise("strong").alias("shift")
        )
        .dropna()
    )


def _feature_bins() -> dict[str, Column]:
    latency = F.col("response_time_ms")
    status = F.col("status_code")
    return {
        "hour": utc_hour(),
        "status_code": F.when(status.between(100, 599), F.floor(status / 100)),
        "response_time_ms": F.when(latency > 0, F.length(F.bin(latency))).when(
            latency <= 0, 0
        ),
    }
