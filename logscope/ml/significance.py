"""Test AUC differences between scorers with the paired test of DeLong et al. (1988).

An error's placement value is the fraction of normal requests that score lower; a normal request's
is the fraction of errors that score higher. Ties count as half. ROC AUC is the mean placement
value, and the variance of an AUC difference is derived from the differences in placement values.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions.requests import is_error
from logscope.ml.evaluation import CLASSES, drop_missing_scores
from logscope.operators.blocks import OrderSpec, compute_range_blocks
from logscope.operators.hot_keys import has_hot_key
from logscope.operators.reuse import materialize
from logscope.operators.small_tables import cross_join_settings
from logscope.operators.windows import running_sums
from logscope.sources.prepare import drop_null_rows

PAIR = ["scorer_a", "scorer_b"]
CRITICAL_Z = 1.96
UNBOUNDED_FRAME = Window.unboundedPreceding, Window.unboundedFollowing


def compare_scorers(scored_df: DataFrame, critical_z: float = CRITICAL_Z) -> DataFrame:
    """Compute each scorer pair's AUCs on shared requests and test for a significant difference.

    Uses each scorer's highest score per request. A request is an error if any scorer recorded one.
    """
    positives, negatives = map(F.sum, CLASSES)

    def compute_auc(side: str) -> Column:
        u_statistic = F.sum(F.col("positives") * F.col(f"negatives_below_{side}"))
        return F.try_divide(u_statistic, positives.cast("double") * negatives).alias(
            f"auc_{side}"
        )

    def variance_of_mean(this_class: str, other_class: str) -> Column:
        diff = F.col(f"{other_class}_below_a") - F.col(f"{other_class}_below_b")
        n = F.sum(this_class)
        sum_squares = (
            F.sum(F.col(this_class) * diff * diff)
            - F.sum(F.col(this_class) * diff) ** 2 / n
        )
        return (
            F.greatest(sum_squares, F.lit(0.0)) / (n - 1) / n / F.sum(other_class) ** 2
        )

    variance = variance_of_mean(*CLASSES) + variance_of_mean(*reversed(CLASSES))
    std_error = F.when(F.least(positives, negatives) >= 2, F.sqrt(variance)).alias(
        "standard_error"
    )
    is_significant = F.abs(F.col("auc_a") - F.col("auc_b")) > critical_z * F.col(
        "standard_error"
    )
    class_counts = positives.alias("positives"), negatives.alias("negatives")
    return (
        _with_counts_below(materialize(_score_pairs(scored_df)))
        .groupBy(*PAIR)
        .agg(*class_counts, compute_auc("a"), compute_auc("b"), std_error)
        .withColumn("significant", is_significant)
    )


def _score_pairs(scored_df: DataFrame) -> DataFrame:
    """Count errors and normal requests for each scorer pair and score pair (a, b)."""
    request_window = Window.partitionBy("log_id").orderBy("scorer")
    failed = F.bool_or("failed").over(request_window.rowsBetween(*UNBOUNDED_FRAME))
    preceding_window = request_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_scores = F.collect_list(F.struct("scorer", "score")).over(
        preceding_window
    )
    class_counts = F.count_if("failed"), F.count_if(~F.col("failed"))
    return (
        _max_scores_per_request(scored_df)
        .withColumns({"failed": failed, "earlier": preceding_scores})
        .select("failed", F.inline("earlier"), "scorer", "score")
        .toDF("failed", "scorer_a", "a", "scorer_b", "b")
        .groupBy(*PAIR, F.struct("a", "b").alias("scores"))
        .agg(*(count.alias(name) for name, count in zip(CLASSES, class_counts)))
    )


def _max_scores_per_request(scored_df: DataFrame) -> DataFrame:
    """Return the highest score and an error flag per request and scorer, partitioned by log_id.

    Duplicates are rare, so only hot keys are pre-aggregated before the shuffle.
    """
    valid_df = drop_null_rows(drop_missing_scores(scored_df), "log_id")
    labelled_df = valid_df.select(
        "log_id", "scorer", "score", is_error().alias("failed")
    )
    is_hot = has_hot_key(drop_null_rows(scored_df, "log_id"), "log_id")
    preaggregated_df = (
        labelled_df.filter(is_hot)
        .groupBy("log_id", "scorer")
        .agg(F.max("score").alias("score"), F.bool_or("failed").alias("failed"))
    )
    dedup_window = Window.partitionBy("log_id", "scorer").orderBy(F.desc("score"))
    failed = F.bool_or("failed").over(dedup_window.rowsBetween(*UNBOUNDED_FRAME))
    return (
        labelled_df.filter(~is_hot)
        .unionByName(preaggregated_df)
        .repartition("log_id")
        .withColumns({"failed": failed, "place": F.row_number().over(dedup_window)})
        .filter("place = 1")
        .drop("place")
    )


def _with_counts_below(counts_df: DataFrame) -> DataFrame:
    """Add the number of lower-scoring requests per class and side, counting ties as half.

    Joining back to a histogram would skew on frequent scores. Instead, the rows are sorted once
    per side, with the other side's score as a tiebreaker that distributes ties across blocks.
    """
    sides = [("a",), ("b",)]
    expanded_df = cross_join_settings(counts_df, sides, "side string")
    is_a = F.col("side") == "a"
    a = F.col("scores.a")
    b = F.col("scores.b")
    side_score = F.when(is_a, a).otherwise(b)
    other_score = F.when(is_a, b).otherwise(a)
    order = OrderSpec([side_score], [*PAIR, "side"], spread_ties_by=[other_score])
    (blocks,) = compute_range_blocks(
        expanded_df, order, row_count=len(sides) * counts_df.count()
    )

    def count_below(name: str, side: str) -> Column:
        side_count = F.when(F.col("side") == side, F.col(f"below_{name}"))
        return F.max(side_count).alias(f"{name}_below_{side}")

    return (
        running_sums(expanded_df, blocks, "scores", CLASSES, has_repeats=False)
        .groupBy(*PAIR, "scores", *CLASSES)
        .agg(*(count_below(name, side) for name in CLASSES for side in "ab"))
    )
