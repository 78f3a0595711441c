"""Choose randomness thresholds that control the false discovery rate among reported tokens.

Random tokens have uniform p-values, while non-random tokens have small ones. The count of large
p-values therefore estimates the number of random tokens (Storey, "A direct approach to false
discovery rates", 2002), and hence the false positives above any threshold. Short tokens are harder
to classify than long ones, so thresholds are stratified by encoding and length bucket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# P-values are bucketed on a log scale: each level lowers the p-value by a factor of 2^(1/4).
LEVELS_PER_HALVING = 4
ALWAYS_RANDOM_LEVEL = 8
MAX_LEVEL = 32
BANDS_PER_DOUBLING = 3


def p_value_level(p_value: Column) -> Column:
    """Return the p-value's log-scale level. Higher levels indicate less random tokens."""
    return F.ceil(-LEVELS_PER_HALVING * F.log2(p_value))


def stratum_key(encoding: Column, length: Column) -> Column:
    """Return the grouping key for tokens that share a threshold (at most a few hundred keys)."""
    return F.concat_ws("/", encoding, F.floor(BANDS_PER_DOUBLING * F.log2(length)))


def accepted_levels(tokens: DataFrame, false_discovery_rate: float) -> dict[str, int]:
    """Return the highest level to report per stratum, given (stratum, level) rows.

    Strata in which no level meets the target false discovery rate are omitted.
    """
    counts = (
        tokens.groupBy("stratum", "level").count().filter(F.col("level") <= MAX_LEVEL)
    )
    stratum_window = Window.partitionBy("stratum")
    high_p_count = F.sum(
        F.when(F.col("level") <= ALWAYS_RANDOM_LEVEL, F.col("count")).otherwise(0)
    )
    estimated_random_count = (high_p_count.over(stratum_window) + 1) / _level_cdf(
        F.lit(ALWAYS_RANDOM_LEVEL)
    )
    reported_count = F.sum("count").over(stratum_window.orderBy("level"))
    rates = counts.withColumn(
        "rate", 1 - estimated_random_count * _level_cdf(F.col("level")) / reported_count
    )
    accepted = (
        rates.filter(F.col("rate") <= false_discovery_rate)
        .groupBy("stratum")
        .max("level")
    )
    return dict(accepted.collect())


def _level_cdf(level: Column) -> Column:
    return 1 - F.pow(2, -level / LEVELS_PER_HALVING)
