"""Evaluation queries for external error scorers."""

from pyspark.sql import DataFrame, SparkSession

from logscope.ml import evaluation, significance
from logscope.plans.shared_sql import SCORES, WEB_LOGS
from logscope.sources.tables import read_logs, read_table


def score_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's confusion matrix and accuracy at a threshold of 0.5."""
    return evaluation.confusion_matrix(_read_outcomes(spark, data_dir))


SCORE_CONFUSION_SQL = f"""
    SELECT scorer, count(*) AS total,
           count(*) FILTER (failed AND score > 0.5) AS true_positives,
           count(*) FILTER (NOT failed AND score > 0.5) AS false_positives,
           count(*) FILTER (NOT failed AND score <= 0.5) AS true_negatives,
           count(*) FILTER (failed AND score <= 0.5) AS false_negatives,
           (true_positives + true_negatives) / total AS accuracy
    FROM {SCORES} GROUP BY scorer"""


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's exact area under the ROC curve (AUC)."""
    return evaluation.area_under_roc(_read_outcomes(spark, data_dir))


SCORE_AUC_SQL = f"""
    SELECT scorer, count(*) FILTER (failed) AS positives, count(*) FILTER (NOT failed) AS negatives,
           (sum(mid_rank) FILTER (failed) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
          FROM {SCORES} WINDOW by_score AS (PARTITION BY scorer ORDER BY score))
    GROUP BY scorer"""


def scorer_pair_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of scorers for a significant AUC difference on the requests both scored."""
    return significance.compare_scorers(read_table(spark, data_dir, "scored_requests"))


SCORER_PAIR_SIGNIFICANCE_SQL = f"""
    WITH best AS (
        SELECT scorer, log_id, max(score) AS score,
               bool_or(bool_or(failed)) OVER (PARTITION BY log_id) AS failed
        FROM {SCORES} WHERE log_id IS NOT NULL GROUP BY scorer, log_id),
    sides AS (
        SELECT a.scorer AS scorer_a, b.scorer AS scorer_b, log_id, a.failed,
               unnest(['a', 'b']) AS side, unnest([a.score, b.score]) AS score
        FROM best a JOIN best b USING (log_id) WHERE a.scorer < b.scorer),
    placed AS (
        SELECT *, if(failed,
            (count(*) FILTER (NOT failed) OVER up - count(*) FILTER (NOT failed) OVER tied / 2)
                / nullif(count(*) FILTER (NOT failed) OVER whole, 0),
            (count(*) FILTER (failed) OVER down - count(*) FILTER (failed) OVER tied / 2)
                / nullif(count(*) FILTER (failed) OVER whole, 0)) AS placement
        FROM sides
        WINDOW whole AS (PARTITION BY scorer_a, scorer_b, side),
               tied AS (PARTITION BY scorer_a, scorer_b, side, score),
               up AS (PARTITION BY scorer_a, scorer_b, side ORDER BY score),
               down AS (PARTITION BY scorer_a, scorer_b, side ORDER BY score DESC))
    SELECT scorer_a, scorer_b,
           count(*) FILTER (failed) AS positives, count(*) FILTER (NOT failed) AS negatives,
           avg(a) FILTER (failed) AS auc_a, avg(b) FILTER (failed) AS auc_b,
           sqrt(var_samp(a - b) FILTER (failed) / positives
                + var_samp(a - b) FILTER (NOT failed) / negatives) AS standard_error,
           abs(auc_a - auc_b) > 1.96 * standard_error AS significant
    FROM (SELECT scorer_a, scorer_b, log_id, failed, max(placement) FILTER (side = 'a') AS a,
                 max(placement) FILTER (side = 'b') AS b
          FROM placed GROUP BY ALL)
    GROUP BY scorer_a, scorer_b"""


def score_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's full ROC curve, with one point per distinct score."""
    return evaluation.roc_curve(_read_outcomes(spark, data_dir))


SCORE_ROC_CURVE_SQL = f"""
    SELECT DISTINCT scorer, score,
           count(*) FILTER (failed) OVER from_the_top AS true_positives,
           count(*) FILTER (NOT failed) OVER from_the_top AS false_positives,
           true_positives / nullif(count(*) FILTER (failed) OVER own, 0) AS true_positive_rate,
           false_positives / nullif(count(*) FILTER (NOT failed) OVER own, 0) AS false_positive_rate
    FROM {SCORES}
    WINDOW own AS (PARTITION BY scorer),
           from_the_top AS (PARTITION BY scorer ORDER BY score DESC)"""


def approx_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's ROC curve, downsampled for plotting, and its approximate AUC."""
    return evaluation.approx_roc_curve(_read_outcomes(spark, data_dir))


def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each scorer's false negatives and false positives at thresholds from 1% to 99%."""
    return evaluation.threshold_sweep(_read_outcomes(spark, data_dir))


SCORE_THRESHOLD_SWEEP_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY scorer ORDER BY f1 DESC, threshold_percent) = 1
              AS is_best
    FROM (
        SELECT scorer, threshold_percent,
               count(*) FILTER (failed AND NOT flagged) AS false_negatives,
               count(*) FILTER (flagged AND NOT failed) AS false_positives,
               count(*) FILTER (flagged = failed) / count(*) AS accuracy,
               coalesce(2 * count(*) FILTER (flagged AND failed)
                        / nullif(count(*) FILTER (flagged) + count(*) FILTER (failed), 0), 0) AS f1
        FROM (SELECT *, score > threshold_percent / 100 AS flagged
              FROM (SELECT *, unnest(range(1, 100))::INT AS threshold_percent FROM {SCORES}))
        GROUP BY scorer, threshold_percent)"""


def missed_errors_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count false negatives per scorer and path at thresholds of 0.5 and 0.3."""
    scored_requests = read_table(spark, data_dir, "scored_requests")
    return evaluation.missed_errors(scored_requests, read_logs(spark, data_dir))


MISSED_ERRORS_BY_PATH_SQL = f"""
    SELECT scorer, path, count(*) AS error_count, count(*) FILTER (score <= 0.5) AS missed,
           count(*) FILTER (score <= 0.3) AS missed_at_lower,
           avg(response_time_ms) FILTER (score <= 0.5) AS avg_missed_response_time_ms
    FROM {SCORES} LEFT JOIN {WEB_LOGS} USING (log_id) WHERE failed GROUP BY ALL"""


def _read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.scorer_outcomes(read_table(spark, data_dir, "scored_requests"))
