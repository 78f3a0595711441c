"""Binary classification metrics for how well scores separate errors from normal requests.

Metrics take an `outcomes` DataFrame with score, positives and negatives, where each row counts the
errors and normal requests with that score. Results are grouped by the `by` columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.errors import require_columns
from logscope.functions.constants import array_literal
from logscope.functions.requests import is_error
from logscope.operators.blocks import BLOCK, Blocks, OrderSpec, compute_range_blocks
from logscope.operators.buckets import with_bucket_from_array
from logscope.operators.joins import with_join_hint
from logscope.operators.reuse import materialize
from logscope.operators.shards import group_in_shards
from logscope.operators.windows import block_sums, running_sums

BY_SCORER = ("scorer",)
CLASSES = ("positives", "negatives")
CURVE_QUANTILES = 1000
# A KLL sketch of this size has a rank error of about 0.02%.
CURVE_SKETCH_SIZE = 16_000


def scorer_outcomes(scored_df: DataFrame) -> DataFrame:
    """Convert rows with scorer, status_code and score to outcomes, dropping null and NaN scores."""
    label = is_error().cast("int")
    return drop_missing_scores(scored_df).select(
        "scorer", "score", label.alias("positives"), (1 - label).alias("negatives")
    )


def confusion_matrix(
    outcomes: DataFrame, by: Sequence[str] = BY_SCORER, threshold: float | Column = 0.5
) -> DataFrame:
    """Compute the confusion matrix and accuracy. A score above the threshold predicts an error."""
    is_flagged = F.col("score") > threshold

    def sum_if(count_col: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(count_col)).otherwise(0))

    matrix_df = outcomes.groupBy(*by).agg(
        F.sum(F.col("positives") + F.col("negatives")).alias("total"),
        sum_if("positives", is_flagged).alias("true_positives"),
        sum_if("negatives", is_flagged).alias("false_positives"),
        sum_if("negatives", ~is_flagged).alias("true_negatives"),
        sum_if("positives", ~is_flagged).alias("false_negatives"),
    )
    correct = F.col("true_positives") + F.col("true_negatives")
    return matrix_df.withColumn("accuracy", F.try_divide(correct, "total"))


def roc_curve(outcomes: DataFrame, by: Sequence[str] = BY_SCORER) -> DataFrame:
    """Compute true and false positive counts and rates at or above each distinct score."""
    cumulative_df = running_sums(
        outcomes, _descending_score_blocks(outcomes, by), "score", CLASSES
    )
    return cumulative_df.select(
        *by,
        "score",
        F.col("running_positives").alias("true_positives"),
        F.col("running_negatives").alias("false_positives"),
        F.try_divide("running_positives", "total_positives").alias(
            "true_positive_rate"
        ),
        F.try_divide("running_negatives", "total_negatives").alias(
            "false_positive_rate"
        ),
    )


def area_under_roc(
    outcomes: DataFrame,
    by: Sequence[str] = BY_SCORER,
    row_count: int | None = None,
    **summed: Column,
) -> DataFrame:
    """Compute the exact AUC: the probability that a positive outranks a negative (ties count half).

    Concordant pairs are counted within each score block, then across blocks from the block totals.
    Extra `summed` expressions over each score's class counts are summed over the same histogram.
    """
    blocks_df = (
        block_sums(
            outcomes,
            _descending_score_blocks(outcomes, by, row_count),
            "score",
            CLASSES,
        )
        .withColumns(summed)
        .groupBy(*by, BLOCK)
        .agg(*_class_sums(*summed), _concordant_pairs().alias("won"))
    )
    pos_above = F.sum("positives").over(Window.partitionBy(*by).orderBy(BLOCK)) - F.col(
        "positives"
    )
    return (
        blocks_df.withColumn(
            "won", F.col("won") + pos_above.cast("double") * F.col("negatives")
        )
        .groupBy(*by)
        .agg(*_class_sums(*summed), _pair_fraction(F.sum("won")).alias("auc"))
    )


def approx_roc_curve(outcomes: DataFrame, by: Sequence[str] = BY_SCORER) -> DataFrame:
    """Return one row per group with an approximate ROC curve (at most 2000 points) and its AUC.

    Each row of outcomes must be one request. The curve has a point on either side of each of 999
    score quantiles, so even heavy ties are represented exactly and the AUC error is within 0.002.
    """
    quantiles_df = materialize(_score_quantiles(outcomes, by))
    row_bytes = F.octet_length(F.concat_ws("", *by)) + 8 * CURVE_QUANTILES
    (size_in_bytes,) = quantiles_df.agg(F.sum(row_bytes)).first()
    joined_df = outcomes.join(
        with_join_hint(quantiles_df, size_in_bytes or 0), list(by)
    )

    bucket = F.col("bucket")
    is_on_boundary = F.get("cuts", bucket - 1).eqNullSafe(F.col("score"))
    step_window = Window.partitionBy(*by).orderBy(F.desc("step"))
    steps_df = (
        with_bucket_from_array(joined_df, "bucket", "score", "cuts", CURVE_QUANTILES)
        .groupBy(*by, (2 * bucket - is_on_boundary.cast("int")).alias("step"))
        .agg(*_class_sums())
        .withColumns(
            {f"running_{name}": F.sum(name).over(step_window) for name in CLASSES}
        )
    )
    curves_df = steps_df.groupBy(*by).agg(
        *_class_sums(),
        _pair_fraction(_concordant_pairs()).alias("auc"),
        *(
            F.sort_array(F.collect_list(f"running_{name}")).alias(f"all_{name}")
            for name in CLASSES
        ),
    )

    def cumulative_rates(name: str) -> Column:
        counts = F.array_prepend(f"all_{name}", 0)
        return F.when(
            F.col("auc").isNotNull(), F.transform(counts, lambda n: n / F.col(name))
        )

    return curves_df.select(
        *by,
        *CLASSES,
        "auc",
        cumulative_rates("negatives").alias("false_positive_rates"),
        cumulative_rates("positives").alias("true_positive_rates"),
    )


def threshold_sweep(outcomes: DataFrame, by: Sequence[str] = BY_SCORER) -> DataFrame:
    """Compute false negatives, false positives, accuracy and F1 at thresholds from 1% to 99%.

    is_best marks the top F1. Each score is counted once, at the lowest threshold it doesn't exceed.
    """
    score = F.least(F.greatest("score", F.lit(0.01)), F.lit(1.0))
    rounded_percent = F.rint(score * 100)
    ceil_percent = rounded_percent.cast("int") + (score > rounded_percent / 100).cast(
        "int"
    )
    percent = F.col("threshold_percent")
    histogram_df = (
        outcomes.groupBy(*by, ceil_percent.alias("percent"))
        .agg(F.struct(*_class_sums()).alias("counts"))
        .groupBy(*by)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("percent", "counts"))).alias(
                "counts"
            )
        )
        .withColumn("threshold_percent", F.explode(F.sequence(F.lit(1), F.lit(100))))
        .withColumn("counts", F.try_element_at("counts", percent))
        .select(*by, percent, "counts.*")
        .fillna(0, list(CLASSES))
    )
    group_window = Window.partitionBy(*by)
    unflagged = {
        name: F.sum(name).over(group_window.orderBy(percent)) for name in CLASSES
    }
    flagged = {
        name: F.sum(name).over(group_window) - unflagged[name] for name in CLASSES
    }
    correct = flagged["positives"] + unflagged["negatives"]
    incorrect = unflagged["positives"] + flagged["negatives"]
    f1 = F.try_divide(2 * flagged["positives"], 2 * flagged["positives"] + incorrect)
    sweep_df = histogram_df.select(
        *by,
        percent,
        unflagged["positives"].alias("false_negatives"),
        flagged["negatives"].alias("false_positives"),
        (correct / (correct + incorrect)).alias("accuracy"),
        F.coalesce(f1, F.lit(0.0)).alias("f1"),
    ).filter(percent < 100)
    rank_window = group_window.orderBy(F.desc("f1"), percent)
    return sweep_df.withColumn("is_best", F.row_number().over(rank_window) == 1)


def calibration(
    outcomes: DataFrame, by: Sequence[str] = BY_SCORER, bands: int = 10
) -> DataFrame:
    """Compute the mean score and observed error rate for each score bin between 0 and 1.

    Scores can be interpreted as probabilities only where the two agree.
    """
    request_count = F.col("positives") + F.col("negatives")
    bin_index = F.floor(
        F.least(F.greatest("score", F.lit(0)) * bands, F.lit(bands - 1))
    )
    return outcomes.groupBy(*by, (bin_index / bands).alias("band_start")).agg(
        F.sum(request_count).alias("count"),
        (F.sum(F.col("score") * request_count) / F.sum(request_count)).alias(
            "mean_score"
        ),
        (F.sum("positives") / F.sum(request_count)).alias("error_rate"),
    )


def missed_errors(
    scored_df: DataFrame,
    logs: DataFrame,
    threshold: float = 0.5,
    lower_threshold: float = 0.3,
) -> DataFrame:
    """Count errors, and false negatives at both thresholds, per scorer and path.

    Scores are aggregated per request before the join, so null or hot join keys cause no skew.
    """
    require_columns(scored_df, "log_id")
    score = F.col("score")
    missed = F.col("missed")
    latency = F.col("response_time_ms")
    count_exprs = {
        "error_count": F.count("*"),
        "missed": F.count_if(score <= threshold),
        "missed_at_lower": F.count_if(score <= lower_threshold),
    }
    missed_latency_sum = F.sum(latency.cast("double") * missed)
    missed_latency_count = F.sum(F.when(latency.isNotNull(), missed))
    return (
        drop_missing_scores(scored_df)
        .filter(is_error())
        .groupBy("scorer", "log_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .join(logs.select("log_id", "path", "response_time_ms"), "log_id", "left")
        .groupBy("scorer", "path")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.try_divide(missed_latency_sum, missed_latency_count).alias(
                "avg_missed_response_time_ms"
            ),
        )
    )


def drop_missing_scores(scored_df: DataFrame) -> DataFrame:
    """Drop rows whose score is null or NaN."""
    require_columns(scored_df, "scorer", "status_code", "score")
    return scored_df.filter(F.col("score").isNotNull() & ~F.isnan("score"))


def _descending_score_blocks(
    outcomes: DataFrame, by: Sequence[str], row_count: int | None = None
) -> Blocks:
    (blocks,) = compute_range_blocks(
        outcomes, OrderSpec([-F.col("score")], by), row_count=row_count
    )
    return blocks


def _score_quantiles(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's distinct approximate score quantiles as an ascending `cuts` array."""
    ranks = [i / CURVE_QUANTILES for i in range(1, CURVE_QUANTILES)]
    sketch = F.kll_merge_agg_double("scores", CURVE_SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_double(
        sketch, array_literal(ranks, "array<double>")
    )
    return (
        group_in_shards(outcomes, *by)
        .agg(F.kll_sketch_agg_double("score", CURVE_SKETCH_SIZE).alias("scores"))
        .groupBy(*by)
        .agg(F.array_distinct(quantiles).alias("cuts"))
    )


def _class_sums(*extra_cols: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in (*CLASSES, *extra_cols)]


def _concordant_pairs() -> Column:
    """Count pairs where a positive outranks a negative, over all ROC steps (ties count half)."""
    return F.sum(
        F.col("negatives") * (F.col("running_positives") - F.col("positives") / 2)
    )


def _pair_fraction(pair_count: Column) -> Column:
    return F.try_divide(
        pair_count, F.sum("positives").cast("double") * F.sum("negatives")
    )
