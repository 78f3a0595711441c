"""Queries that train and evaluate request error classifiers.

jobs.reports produces each model's metrics and sample rows from CSV files; jobs.models trains, tunes
and scores in separate runs, using caller-supplied directories.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.folders import create_work_folder
from logscope.ml import selection
from logscope.ml.error_model import MODEL_CONFIGS, ErrorModel, coefficient_table
from logscope.ml.holdout import (
    backtest,
    held_out_calibration,
    metrics_table,
    train_and_test,
)
from logscope.ml.scoring import read_scores, store_scores
from logscope.sources.tables import read_logs

REQUEST_COLUMNS = ("log_id", "path", "status_code", "response_time_ms")
PREDICTION_COLUMNS = ("probability", "prediction")
METRIC_COLUMNS = ("auc", "accuracy", "false_negatives")


def error_logistic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on path and response time; return predictions and holdout ROC AUC."""
    (report,) = train_and_test(read_logs(spark, data_dir), MODEL_CONFIGS["plain"])
    return report.predictions().select(
        *REQUEST_COLUMNS, "label", "split", *PREDICTION_COLUMNS, "auc"
    )


def error_logistic_weighted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model with balanced class weights to cut false negatives on rare errors."""
    (report,) = train_and_test(read_logs(spark, data_dir), MODEL_CONFIGS["weighted"])
    return report.predictions().select(
        *REQUEST_COLUMNS,
        "label",
        "weight",
        "split",
        *PREDICTION_COLUMNS,
        *METRIC_COLUMNS,
    )


def error_boosted_trees_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on path and response time; return predictions and holdout metrics."""
    (report,) = train_and_test(read_logs(spark, data_dir), MODEL_CONFIGS["trees"])
    return report.predictions().select(
        *REQUEST_COLUMNS, "label", "split", *PREDICTION_COLUMNS, *METRIC_COLUMNS
    )


def error_logistic_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline model with one that adds hour of day and lowers the threshold to 0.3."""
    baseline, candidate = train_and_test(
        read_logs(spark, data_dir), MODEL_CONFIGS["plain"], MODEL_CONFIGS["hour"]
    )
    comparison_df = candidate.add_results(
        baseline.add_results(baseline.requests, "before_"), "after_"
    )
    prediction_cols = (
        f"{prefix}_{name}"
        for prefix in ("before", "after")
        for name in PREDICTION_COLUMNS
    )
    metric_cols = ("before_auc", *(f"after_{name}" for name in METRIC_COLUMNS))
    return comparison_df.select(
        *REQUEST_COLUMNS, "hour", "label", "split", *prediction_cols, *metric_cols
    )


def error_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout metrics for all four error models on the same train/test split."""
    reports = train_and_test(read_logs(spark, data_dir), *MODEL_CONFIGS.values())
    return metrics_table(
        spark, {name: report.metrics for name, report in zip(MODEL_CONFIGS, reports)}
    )


def error_model_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from all four error models for the same ten holdout requests."""
    reports = train_and_test(read_logs(spark, data_dir), *MODEL_CONFIGS.values())
    sample_dfs = (
        report.samples().select(F.lit(name).alias("model"), "*")
        for name, report in zip(MODEL_CONFIGS, reports)
    )
    return reduce(DataFrame.unionByName, sample_dfs)


def error_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with observed error rates on the holdout set."""
    return held_out_calibration(read_logs(spark, data_dir))


def error_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all four error models on requests that arrived after their training data."""
    return backtest(
        read_logs(spark, data_dir), read_logs(spark, data_dir, "new_web_logs")
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effects of path, response time and hour on the odds of an error."""
    return coefficient_table(MODEL_CONFIGS["hour"].train(read_logs(spark, data_dir)))


def logistic_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the logistic model's hour feature and regularization over five folds."""
    return selection.cross_validate_logistic(read_logs(spark, data_dir)).settings


def boosted_trees_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout metrics for each tree depth and tree count, and save the selected model."""
    return selection.tune_boosted_trees(
        read_logs(spark, data_dir), create_work_folder(spark, "model")
    )


def boosted_trees_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted model's feature importances for path and response time."""
    return selection.tree_feature_importance(read_logs(spark, data_dir))


def new_log_error_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the class-weighted model, then load it and score the new batch."""
    model_dir = create_work_folder(spark, "model")
    scores_dir = create_work_folder(spark, "scores")
    MODEL_CONFIGS["weighted"].train(read_logs(spark, data_dir)).save(model_dir)

    model = ErrorModel.load(spark, model_dir)
    store_scores(model, read_logs(spark, data_dir, "new_web_logs"), scores_dir)
    return read_scores(spark, scores_dir)
