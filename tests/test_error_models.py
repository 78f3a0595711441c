"""Tests for the error models and their metrics against brute-force reference implementations."""

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from logscope.errors import InputError, MissingClassError
from logscope.ml import selection
from logscope.ml.error_model import (
    BASE_FEATURES,
    HOUR_FEATURES,
    MODEL_CONFIGS,
    ErrorModel,
    Recipe,
)
from logscope.ml.features import Points
from logscope.ml.holdout import backtest, train_and_test
from logscope.ml.labels import with_fold, with_split
from logscope.ml.trees import BinGrid, BoostedTrees
from logscope.plans import error_models, streams
from logscope.plans.shared_sql import DELIVERED_LOGS, MERGED_LOGS
from logscope.sources.tables import read_logs
from tests import brute_force
from tests.brute_force import (
    auc,
    balanced_class_weights,
    index_by_log_id,
    logistic_scores,
    load_typed_log,
)
from tests.builders import stopped_before_commit, web_log
from tests.compare import assert_same_rows, assert_same_table, to_pandas, rows

REQUIRED_FIELDS = ["path", "response_time_ms"]
REQUIRED_FIELDS_WITH_TIMESTAMP = ["timestamp", *REQUIRED_FIELDS]


def assert_close(actual, expected, tolerance=1e-3):
    np.testing.assert_allclose(actual, expected, atol=tolerance, rtol=1e-9)


def metrics(labels, scores, threshold=0.5):
    predicted_error = np.asarray(scores) > threshold
    is_error = np.asarray(labels) == 1
    return {
        "auc": auc(labels, scores),
        "accuracy": (predicted_error == is_error).mean(),
        "false_negatives": (is_error & ~predicted_error).sum(),
    }


def assert_consistent(result, prefix="", threshold=0.5):
    """Assert that predictions match thresholded probabilities and metrics match the test set."""
    probability_col = f"{prefix}probability"
    test_set = result.query("split == 'test'")
    assert (
        result[f"{prefix}prediction"] == (result[probability_col] > threshold)
    ).all()
    for name, value in metrics(
        test_set["label"], test_set[probability_col], threshold
    ).items():
        if name == "auc" or prefix + name in result:
            assert_close(result[prefix + name], value, 0.000051)


def load_result_and_training_data(result, data_dir, required_fields):
    result = index_by_log_id(result)
    log = load_typed_log(data_dir, required_fields)
    assert list(result.index) == list(log.index)
    assert list(result["label"]) == list(log["label"])
    assert (result["split"] == "test").mean() == pytest.approx(0.2, abs=0.05)
    return result, log, log[result["split"] == "train"]


def test_logistic_report_matches_reference(spark, data_dir):
    report = error_models.error_logistic_report(spark, data_dir)
    result, log, train_set = load_result_and_training_data(
        report, data_dir, REQUIRED_FIELDS
    )
    assert_close(result["probability"], logistic_scores(log, train_set, BASE_FEATURES))
    assert_consistent(result)


def test_weighted_report_matches_reference(spark, data_dir):
    report = error_models.error_logistic_weighted_report(spark, data_dir)
    result, log, train_set = load_result_and_training_data(
        report, data_dir, REQUIRED_FIELDS
    )
    weights = balanced_class_weights(log["label"])
    assert_close(result["weight"], weights, 1e-12)
    expected = logistic_scores(log, train_set, BASE_FEATURES, weights[train_set.index])
    assert_close(result["probability"], expected)
    assert_consistent(result)


def test_scores_with_and_without_hour_feature_match_reference(spark, data_dir):
    report = error_models.error_logistic_before_after(spark, data_dir)
    result, log, train_set = load_result_and_training_data(
        report, data_dir, REQUIRED_FIELDS_WITH_TIMESTAMP
    )
    assert list(result["hour"]) == list(log["hour"])
    assert_close(
        result["before_probability"], logistic_scores(log, train_set, BASE_FEATURES)
    )
    assert_close(
        result["after_probability"], logistic_scores(log, train_set, HOUR_FEATURES)
    )
    assert_consistent(result, "before_")
    assert_consistent(result, "after_", threshold=0.3)


def test_boosted_trees_outperform_linear_model(spark, data_dir):
    report = error_models.error_boosted_trees_report(spark, data_dir)
    result, _, train_set = load_result_and_training_data(
        report, data_dir, REQUIRED_FIELDS
    )
    assert_consistent(result)
    assert (result.groupby(REQUIRED_FIELDS)["probability"].nunique() == 1).all()

    labels = train_set["label"]
    test_set = result.query("split == 'test'")
    linear_loss = brute_force.log_loss(
        labels, logistic_scores(train_set, train_set, BASE_FEATURES)
    )
    assert (
        brute_force.log_loss(labels, result["probability"][train_set.index])
        < linear_loss
    )
    baseline_auc = auc(test_set["label"], test_set["response_time_ms"])
    assert test_set["auc"].min() >= baseline_auc - 1 / math.sqrt(
        test_set["label"].sum()
    )


def test_decision_stump_splits_response_time_at_single_threshold(spark):
    alternating_requests = [
        {"response_time_ms": ms, "status_code": 399 + ms % 2} for ms in range(10)
    ]
    logs = web_log(spark, alternating_requests * 5)
    stump = Recipe(trees=BoostedTrees(size=1, depth=1)).train(logs)
    scores_by_time = index_by_log_id(stump.score(logs))["probability"][:10]
    assert np.count_nonzero(np.diff(scores_by_time)) == 1


def test_bin_edges_use_exact_quantiles_of_full_dataset(spark):
    uniform = F.pmod(F.xxhash64("id"), 10**6) / 10**6
    response_time = (
        F.when(F.col("id") % 3 == 0, 80).otherwise(uniform**2 * 50_000).cast("int")
    )
    path = F.floor(F.pmod(F.hash("id"), 1000) ** 3 / 10**6).cast("string")
    logs = spark.range(250_000).select(
        path.alias("path"), response_time.alias("response_time_ms")
    )
    grid = BinGrid.at_quantiles(Points.of(logs, BASE_FEATURES), BASE_FEATURES, 32)
    log = to_pandas(logs)
    for name, values in zip(
        BASE_FEATURES, brute_force.features(log, log, BASE_FEATURES).T
    ):
        quantiles = np.quantile(values, np.arange(1, 32) / 32, method="inverted_cdf")
        assert grid.cuts[name] == list(np.unique(quantiles) + 0.5)


def test_training_retains_only_path_index_checkpoint(spark, small_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_checkpoints = set(checkpoint_dir.iterdir())
    configs = MODEL_CONFIGS["plain"], Recipe(trees=BoostedTrees(size=1))
    _, report = train_and_test(read_logs(spark, small_dir), *configs)
    assert len(set(checkpoint_dir.iterdir()) - initial_checkpoints) == 1
    assert report.predictions().where("probability IS NULL").count() == 0


def test_comparison_and_samples_cover_all_models(spark, small_dir):
    comparison = to_pandas(
        error_models.error_model_comparison(spark, small_dir)
    ).set_index("model")
    assert list(comparison.index) == list(MODEL_CONFIGS)
    assert comparison["test_rows"].nunique() == 1 and (comparison["auc"] > 0.6).all()
    false_negatives = comparison["false_negatives"]
    assert (
        false_negatives["weighted"] < false_negatives["plain"]
        and false_negatives["hour"] < false_negatives["plain"]
    )

    log = load_typed_log(small_dir, REQUIRED_FIELDS_WITH_TIMESTAMP)
    is_test = (
        index_by_log_id(with_split(read_logs(spark, small_dir)))["split"][log.index]
        == "test"
    )
    test_sample = log[is_test][:10]
    train_set = log[~is_test]
    samples = to_pandas(error_models.error_model_samples(spark, small_dir))
    predictions = samples.pivot(index="log_id", columns="model", values="prediction")
    assert list(predictions.index) == list(test_sample.index)
    balanced_weights = balanced_class_weights(log["label"])[train_set.index]
    for name, weights in {
        "plain": 1.0,
        "hour": 1.0,
        "weighted": balanced_weights,
    }.items():
        scores = logistic_scores(
            test_sample, train_set, MODEL_CONFIGS[name].features, weights
        )
        assert list(predictions[name]) == list(scores > MODEL_CONFIGS[name].threshold)
    (tree_report,) = train_and_test(
        read_logs(spark, small_dir).dropna(subset=REQUIRED_FIELDS_WITH_TIMESTAMP),
        MODEL_CONFIGS["trees"],
    )
    tree_predictions = index_by_log_id(tree_report.predictions())["prediction"]
    assert list(predictions["trees"]) == list(tree_predictions[predictions.index])


def test_calibration_shows_that_class_weights_inflate_probabilities(spark, small_dir):
    result = error_models.error_model_calibration(spark, small_dir)
    log = load_typed_log(small_dir, REQUIRED_FIELDS_WITH_TIMESTAMP)
    is_test = (
        index_by_log_id(with_split(read_logs(spark, small_dir)))["split"][log.index]
        == "test"
    )
    test_set = log[is_test].assign(
        score=logistic_scores(log[is_test], log[~is_test], BASE_FEATURES)
    )
    expected = [
        (
            "plain",
            bin_index / 10,
            len(group),
            group["score"].mean(),
            group["label"].mean(),
        )
        for bin_index, group in test_set.groupby(
            (test_set["score"] * 10).astype(int).clip(upper=9)
        )
    ]
    assert_same_rows(rows(result.where("model = 'plain'")), expected, tolerance=1e-5)
    weighted_bins = to_pandas(result.where("model = 'weighted' AND count > 30"))
    assert (
        len(weighted_bins)
        and (weighted_bins["mean_score"] > weighted_bins["error_rate"]).all()
    )


def test_backtest_matches_reference(spark, data_dir):
    result = to_pandas(error_models.error_model_backtest(spark, data_dir)).set_index(
        "model"
    )
    history = load_typed_log(data_dir, REQUIRED_FIELDS_WITH_TIMESTAMP)
    test_set = load_typed_log(
        data_dir, REQUIRED_FIELDS_WITH_TIMESTAMP, MERGED_LOGS
    ).query("origin == 'new'")
    error_count = test_set["label"].sum()
    assert (
        result[["test_rows", "test_errors"]].values.tolist()
        == [[len(test_set), error_count]] * 4
    )
    assert result["auc"]["trees"] >= result["auc"]["plain"] - 1 / math.sqrt(error_count)

    for name, features, weights, threshold in [
        ("plain", BASE_FEATURES, 1.0, 0.5),
        ("hour", HOUR_FEATURES, 1.0, 0.3),
        ("weighted", BASE_FEATURES, balanced_class_weights(history["label"]), 0.5),
    ]:
        scores = logistic_scores(test_set, history, features, weights)
        for metric, value in metrics(test_set["label"], scores, threshold).items():
            tolerance = 0.002 * (len(test_set) if metric == "false_negatives" else 1)
            assert_close(result[metric][name], value, tolerance)


def test_coefficients_match_reference(spark, data_dir):
    result = to_pandas(error_models.logistic_coefficients(spark, data_dir)).set_index(
        "term"
    )
    log = load_typed_log(data_dir, REQUIRED_FIELDS_WITH_TIMESTAMP)
    scaled = brute_force.scaled_features(log, log, HOUR_FEATURES)
    raw = brute_force.features(log, log, HOUR_FEATURES)
    terms = ["intercept", *HOUR_FEATURES]
    assert_close(
        result["coefficient"][terms],
        brute_force.fit_logistic_regression(scaled, log["label"]),
    )
    assert_close(result["feature_mean"][terms], [math.nan, *raw.mean(axis=0)], 0)
    assert_close(
        result["feature_deviation"][terms], [math.nan, *raw.std(axis=0, ddof=1)], 0
    )


@pytest.mark.parametrize(
    "query, needed, features, balanced, threshold",
    [
        (error_models.new_log_error_scoring, REQUIRED_FIELDS, BASE_FEATURES, True, 0.5),
        (
            streams.stream_error_scoring,
            REQUIRED_FIELDS_WITH_TIMESTAMP,
            HOUR_FEATURES,
            False,
            0.3,
        ),
    ],
)
def test_new_log_scores_match_reference(
    spark, data_dir, query, needed, features, balanced, threshold
):
    result = index_by_log_id(query(spark, data_dir))
    history = load_typed_log(data_dir, needed)
    batch = load_typed_log(data_dir, source=DELIVERED_LOGS)
    assert result["label"].to_dict() == batch["label"].to_dict()

    valid_rows = batch.dropna(subset=needed)
    scored = result.loc[valid_rows.index]
    weights = balanced_class_weights(history["label"])
    expected = logistic_scores(
        valid_rows, history, features, weights if balanced else 1.0
    )
    assert_close(scored["probability"], expected)
    assert (scored["prediction"] == (scored["probability"] > threshold)).all()
    assert (
        result.drop(valid_rows.index)[["probability", "prediction"]]
        .isna()
        .all(axis=None)
    )
    if "path_index" in result:
        path_indices = brute_force.features(batch, history, ["path_index"])[:, 0]
        assert_close(
            result["path_index"],
            np.where(batch["path"].isna(), math.nan, path_indices),
            0,
        )


def test_cross_validation_evaluates_each_held_out_fold(spark, data_dir):
    logs = read_logs(spark, data_dir)
    log = load_typed_log(data_dir, REQUIRED_FIELDS_WITH_TIMESTAMP)
    result = selection.cross_validate_logistic(logs)
    folds = index_by_log_id(with_fold(logs, 5))["fold"][log.index].to_numpy()
    labels = log["label"]
    scaled = brute_force.scaled_features(log, log, HOUR_FEATURES)
    assert result.folds.count() == 30
    for with_hour, penalty, fold, fold_auc in rows(result.folds):
        x = scaled[:, : 2 + with_hour]
        held_out = folds == fold
        coefficients = brute_force.fit_logistic_regression(
            x[~held_out], labels[~held_out], penalty=penalty
        )
        assert_close(fold_auc, auc(labels[held_out], x[held_out] @ coefficients[1:]))

    query = error_models.logistic_cross_validation(spark, data_dir)
    cv_results = to_pandas(query).set_index(["with_hour", "penalty"]).sort_index()
    mean_aucs = to_pandas(result.folds).groupby(["with_hour", "penalty"])["auc"].mean()
    assert_close(cv_results["mean_auc"], mean_aucs, 1e-12)
    assert list(cv_results.query("chosen")["mean_auc"]) == [
        cv_results["mean_auc"].max()
    ]
    assert (
        cv_results[["row_count", "error_count"]].values.tolist()
        == [[len(log), labels.sum()]] * 6
    )


def test_cross_validation_limits_scored_rows_per_partition(
    spark, small_dir, monkeypatch
):
    partition_sizes = []
    original_area_under_roc = selection.area_under_roc

    def record_partition_sizes(outcomes, *args):
        partition_sizes.extend(rows(outcomes.groupBy(F.spark_partition_id()).count()))
        return original_area_under_roc(outcomes, *args)

    monkeypatch.setattr(selection, "ROWS_PER_BLOCK", 2000)
    monkeypatch.setattr(selection, "area_under_roc", record_partition_sizes)
    selection.cross_validate_logistic(read_logs(spark, small_dir))
    assert max(size for _, size in partition_sizes) < 3000


def test_tuning_matches_independent_fits_and_saves_best_model(
    spark, small_dir, tmp_path
):
    logs = read_logs(spark, small_dir)
    trials = to_pandas(
        selection.tune_boosted_trees(logs, str(tmp_path), (1, 3), (2, 4))
    )
    configs = [
        Recipe(trees=BoostedTrees(row.trees, row.depth)) for row in trials.itertuples()
    ]
    reference_reports = train_and_test(logs, *configs)
    assert_close(
        trials["auc"], [report.metrics.auc for report in reference_reports], 1e-9
    )

    (best_index,) = trials.query("chosen").index
    assert best_index == trials["auc"].idxmax()
    saved_model = ErrorModel.load(spark, str(tmp_path))
    assert_close(
        saved_model.fit.probabilities,
        reference_reports[best_index].model.fit.probabilities,
        1e-9,
    )


def test_tuning_and_importance_queries_match_default_model(spark, small_dir):
    test_set = to_pandas(
        error_models.error_boosted_trees_report(spark, small_dir).where(
            "split = 'test'"
        )
    )
    expected = metrics(test_set["label"], test_set["probability"])

    trials = to_pandas(error_models.boosted_trees_tuning(spark, small_dir))
    trials = trials.set_index(["depth", "trees"])
    assert list(trials.index) == [
        (depth, num_trees) for depth in (3, 5, 7) for num_trees in (5, 10, 20, 30)
    ]
    assert trials.loc[(5, 20), list(expected)].to_dict() == pytest.approx(expected)
    assert list(trials.query("chosen").index) == [trials["auc"].idxmax()]

    importance = to_pandas(
        error_models.boosted_trees_feature_importance(spark, small_dir)
    )
    path_stats, time_stats = importance.sort_values("feature").itertuples()
    assert (
        path_stats.auc,
        path_stats.importance + time_stats.importance,
    ) == pytest.approx((expected["auc"], 1))
    assert (
        time_stats.importance > path_stats.importance
        and time_stats.auc_without < path_stats.auc_without
    )


def test_feature_importance_identifies_predictive_feature(spark):
    requests = [
        {"path": f"/{i % 7}", "response_time_ms": i % 20, "status_code": 392 + i % 20}
        for i in range(700)
    ]
    config = Recipe(trees=BoostedTrees(size=3, depth=1))
    result = selection.tree_feature_importance(web_log(spark, requests), config)
    path_stats, time_stats = (stats for _, *stats in sorted(rows(result)))
    assert path_stats == pytest.approx([0, 1, 1])
    assert time_stats == pytest.approx([1, 1, 0.5], abs=0.15)


@pytest.mark.parametrize(
    "recipe", [MODEL_CONFIGS["hour"], Recipe(trees=BoostedTrees(size=2))]
)
def test_load_returns_latest_committed_model(spark, odd_dir, tmp_path, recipe):
    model_dir = str(tmp_path)
    batch = read_logs(spark, odd_dir, "new_web_logs")
    with pytest.raises(InputError, match="no saved error_model"):
        ErrorModel.load(spark, model_dir)
    model = recipe.train(read_logs(spark, odd_dir))
    other_model = MODEL_CONFIGS["plain"].train(batch)
    other_model.save(model_dir)
    model.save(model_dir)
    with stopped_before_commit():
        other_model.save(model_dir)
    assert_same_table(
        ErrorModel.load(spark, model_dir).score(batch), model.score(batch)
    )


@pytest.mark.parametrize(
    "job, statuses",
    [
        (MODEL_CONFIGS["weighted"].train, []),
        (MODEL_CONFIGS["trees"].train, [400, 500]),
        (lambda logs: train_and_test(logs, MODEL_CONFIGS["plain"]), [399, None]),
        (lambda logs: backtest(logs, logs), [200]),
        (selection.cross_validate_logistic, [200]),
    ],
)
def test_training_raises_on_missing_class(spark, job, statuses):
    with pytest.raises(MissingClassError, match="a class is missing"):
        job(web_log(spark, [{"status_code": status} for status in statuses * 10]))
