"""Hyperparameter tuning and feature importance for the error models."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.ml.error_model import (
    BASE_FEATURES,
    HOUR_FEATURES,
    MODEL_CONFIGS,
    ErrorModel,
    Recipe,
)
from logscope.ml.evaluation import area_under_roc
from logscope.ml.features import Points, filter_complete_rows
from logscope.ml.holdout import Holdout, Metrics, train_and_test, with_outcome_counts
from logscope.ml.labels import SEED, with_fold, with_label
from logscope.ml.logistic import LogisticFit, LogisticProblem, fit_logistic
from logscope.ml.trees import BoostedTrees, Cells
from logscope.ml.trials import argmax_score, run_fits_concurrently
from logscope.operators.blocks import ROWS_PER_BLOCK
from logscope.operators.small_tables import small_table


class Trial(NamedTuple):
    """Hyperparameters of a logistic model and the fold held out from its training."""

    with_hour: bool
    penalty: float
    fold: int | None = None

    def problem(self) -> LogisticProblem:
        """Build the optimization problem for this trial."""
        features = HOUR_FEATURES if self.with_hour else BASE_FEATURES
        return LogisticProblem(features, self.penalty, held_out_fold=self.fold)


@dataclass(frozen=True)
class CrossValidation:
    """Cross-validation results: mean and per-fold ROC AUC for each hyperparameter combination."""

    settings: DataFrame
    folds: DataFrame


def cross_validate_logistic(
    logs: DataFrame,
    penalties: Sequence[float] = (0.0, 0.01, 0.1),
    folds: int = 5,
    seed: int = SEED,
) -> CrossValidation:
    """Cross-validate each penalty with and without the hour feature, using the same folds."""
    spark = logs.sparkSession
    labelled_df = with_fold(
        with_label(filter_complete_rows(logs, HOUR_FEATURES)), folds, seed
    )
    points = Points.of(labelled_df, HOUR_FEATURES, ["label", "fold"])
    class_counts = points.classes()
    for fold in range(folds):
        points.having("fold", *set(range(folds)) - {fold}).classes().require_both()

    param_grid = list(product((False, True), penalties))
    trials = [Trial(*params, fold) for params in param_grid for fold in range(folds)]
    # Warm-start from the cheaper full-data fit, which is a step or two from each fold's optimum.
    full_fits = fit_logistic(
        points, [Trial(*params).problem() for params in param_grid]
    )
    warm_starts = [fit for fit in full_fits for _ in range(folds)]
    fits = fit_logistic(points, [trial.problem() for trial in trials], warm_starts)
    aucs = _compute_held_out_aucs(points, dict(zip(trials, fits)))
    points.close()

    mean_aucs = [
        _mean_ignoring_none(aucs[*params, fold] for fold in range(folds))
        for params in param_grid
    ]
    best_index = argmax_score(mean_aucs)
    summary = [
        (*params, class_counts.total, class_counts.errors, mean_auc, i == best_index)
        for i, (params, mean_auc) in enumerate(zip(param_grid, mean_aucs))
    ]
    return CrossValidation(
        settings=small_table(
            spark,
            summary,
            "with_hour boolean, penalty double, row_count bigint, error_count bigint, "
            "mean_auc double, chosen boolean",
        ),
        folds=small_table(
            spark,
            [(*trial, auc) for trial, auc in aucs.items()],
            "with_hour boolean, penalty double, fold int, auc double",
        ),
    )


def tune_boosted_trees(
    logs: DataFrame,
    model_folder: str,
    depths: Sequence[int] = (3, 5, 7),
    tree_counts: Sequence[int] = (5, 10, 20, 30),
) -> DataFrame:
    """Grid-search depth and tree count on a holdout set and save the model with the best AUC."""
    spark = logs.sparkSession
    holdout = Holdout(logs, BASE_FEATURES)
    training = holdout.training
    histogram = Cells(training, BASE_FEATURES)
    estimators = [BoostedTrees(size=max(tree_counts), depth=depth) for depth in depths]
    stages_by_depth = run_fits_concurrently(
        spark, [partial(gbt.fit_in_stages, histogram) for gbt in estimators]
    )
    fits = [
        stages[num_trees - 1] for stages in stages_by_depth for num_trees in tree_counts
    ]
    reports = holdout.test(
        [
            ErrorModel(training.paths, BASE_FEATURES, training.scaling, fit)
            for fit in fits
        ]
    )
    histogram.close()
    holdout.close()
    best_index = argmax_score([report.metrics.auc for report in reports])
    reports[best_index].model.save(model_folder)
    rows = [
        (*params, *astuple(report.metrics), i == best_index)
        for i, (params, report) in enumerate(zip(product(depths, tree_counts), reports))
    ]
    schema = f"depth int, trees int, {Metrics.SCHEMA}, chosen boolean"
    return small_table(spark, rows, schema)


def tree_feature_importance(
    logs: DataFrame, recipe: Recipe = MODEL_CONFIGS["trees"]
) -> DataFrame:
    """Compute gain-based and drop-column feature importance for the boosted model.

    importance is the feature's share of the total split gain. It overstates features the trees
    overfit on, so auc_without reports the holdout AUC of a model trained without the feature.
    """
    ablation_configs = (
        replace(
            recipe, features=tuple(other for other in recipe.features if other != name)
        )
        for name in recipe.features
    )
    baseline, *ablation_reports = train_and_test(logs, recipe, *ablation_configs)
    rows = [
        (
            name,
            baseline.model.fit.importances[name],
            baseline.metrics.auc,
            report.metrics.auc,
        )
        for name, report in zip(recipe.features, ablation_reports)
    ]
    schema = "feature string, importance double, auc double, auc_without double"
    return small_table(logs.sparkSession, rows, schema)


def _compute_held_out_aucs(
    points: Points, fits: Mapping[Trial, LogisticFit]
) -> dict[Trial, float | None]:
    """Compute each fit's AUC on its held-out fold, evaluating all fits together."""
    rows = [
        (i, trial.fold, [fit.coefficients.get(name, 0.0) for name in HOUR_FEATURES])
        for i, (trial, fit) in enumerate(fits.items())
    ]
    schema = "trial int, fold int, coefficients array<double>"
    coefficients_df = F.broadcast(small_table(points.table.sparkSession, rows, schema))
    # AUC depends only on the ranking of the scores, so the intercept is omitted.
    score = sum(
        points.scaling.scaled(name) * F.col("coefficients")[i]
        for i, name in enumerate(HOUR_FEATURES)
    )
    row_count = sum(points.having("fold", trial.fold).size() for trial in fits)
    # Stored points are very compact, so repartition or a task would buffer many blocks of scores.
    repartitioned_df = points.table.repartition(
        row_count // ROWS_PER_BLOCK + 1, *HOUR_FEATURES
    )
    outcomes_df = with_outcome_counts(repartitioned_df).join(coefficients_df, "fold")
    auc_df = area_under_roc(
        outcomes_df.withColumn("score", score), ["trial"], row_count
    )
    aucs = dict(auc_df.select("trial", "auc").collect())
    return {trial: aucs.get(i) for i, trial in enumerate(fits)}


def _mean_ignoring_none(values: Iterable[float | None]) -> float | None:
    non_null = [value for value in values if value is not None]
    return fmean(non_null) if non_null else None
