"""Tests for the logistic solver: parity with MLlib and edge cases for Newton's method."""

import random
from unittest import mock

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from logscope.errors import NoConvergenceError
from logscope.ml import logistic
from logscope.ml.error_model import BASE_FEATURES, HOUR_FEATURES, MODEL_CONFIGS
from logscope.ml.features import Points, scaled_name, filter_complete_rows
from logscope.ml.labels import with_fold, with_label
from logscope.ml.logistic import LogisticFit, LogisticProblem, fit_logistic
from logscope.sources.tables import read_logs
from tests import brute_force
from tests.brute_force import index_by_log_id
from tests.builders import web_log

PROBLEMS = [
    LogisticProblem(BASE_FEATURES),
    LogisticProblem(HOUR_FEATURES, penalty=0.1),
    LogisticProblem(("hour", "response_time_ms"), error_weight=8.0, held_out_fold=2),
]


@pytest.fixture(scope="module")
def points(spark, small_dir):
    requests = with_fold(
        with_label(filter_complete_rows(read_logs(spark, small_dir), HOUR_FEATURES)), 3
    )
    return Points.of(requests, HOUR_FEATURES, ["label", "fold"])


def terms(fit):
    return [fit.intercept, *fit.coefficients.values()]


def fit_and_score(spark, samples):
    requests = [
        {"response_time_ms": ms, "status_code": 200 + 300 * label}
        for ms, label in samples
    ]
    logs = with_label(web_log(spark, requests))
    model = MODEL_CONFIGS["hour"].train(logs)
    return model, index_by_log_id(model.score(logs))


def test_batched_fits_match_mllib_coefficients(points):
    for problem, fit in zip(PROBLEMS, fit_logistic(points, PROBLEMS), strict=True):
        is_held_out = F.col("fold").eqNullSafe(problem.held_out_fold)
        weight = F.col("count") * F.when(
            F.col("label") == 1, problem.error_weight
        ).otherwise(1)
        vector = array_to_vector(F.array(*map(scaled_name, problem.features)))
        train_df = (
            points.scaled()
            .filter(~is_held_out)
            .withColumns({"features": vector, "w": weight})
        )
        estimator = LogisticRegression(weightCol="w", standardization=False, tol=1e-12)
        expected = estimator.setRegParam(problem.penalty).fit(train_df)
        assert terms(fit) == pytest.approx(
            [expected.intercept, *expected.coefficients], abs=1e-4
        )


def test_poor_initialization_converges_to_same_fit(points):
    initial_fit = LogisticFit(6.0, {"path_index": 4.0, "response_time_ms": -9.0})
    (expected,) = fit_logistic(points, PROBLEMS[:1])
    (actual,) = fit_logistic(points, PROBLEMS[:1], [initial_fit])
    assert terms(actual) == pytest.approx(terms(expected), abs=1e-4)


def test_fits_separable_classes_with_zero_coefficients_for_constant_features(spark):
    model, scored = fit_and_score(spark, [(ms, ms > 10) for ms in range(20)])
    assert list(scored["probability"]) == pytest.approx(list(scored["label"]), abs=1e-6)
    assert model.fit.coefficients["path_index"] == model.fit.coefficients["hour"] == 0


def test_raises_when_fit_does_not_converge(points, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_STEPS", 2)
    with pytest.raises(NoConvergenceError):
        fit_logistic(points, PROBLEMS[:1])


@pytest.mark.filterwarnings("error::UserWarning", "error::RuntimeWarning")
def test_latency_outlier_with_error_status_does_not_distort_fit(spark):
    rng = random.Random(1)
    samples = [(ms, rng.random() < ms / 300) for ms in range(300)]
    with mock.patch.object(logistic, "_slopes", wraps=logistic._slopes) as slopes_spy:
        _, scored = fit_and_score(spark, [*samples, (2**31 - 1, True)])
    assert slopes_spy.call_count <= 20
    inliers = scored.iloc[:-1]
    expected = brute_force.logistic_scores(inliers, inliers, BASE_FEATURES)
    assert list(scored["probability"]) == pytest.approx([*expected, 1], abs=1e-3)


def test_fits_latency_outlier_with_success_status(spark):
    rng = random.Random(1)
    samples = [(ms, rng.random() < ms / 300) for ms in range(300)]
    _, scored = fit_and_score(spark, [*samples, (2**31 - 1, False)])
    expected = [scored["label"][:-1].mean()] * 300 + [0]
    assert list(scored["probability"]) == pytest.approx(expected, abs=1e-3)
