"""Tests for classification metrics, using hand-written scores and MLlib as a reference."""

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from logscope.ml import evaluation
from logscope.operators.small_tables import small_table
from logscope.sources.tables import read_table
from tests.compare import assert_same_rows, rows


def make_labeled_scores(spark, **scorers):
    """Build a labeled score DataFrame from an (error scores, non-error scores) pair per scorer."""
    records = [
        (scorer, status, score)
        for scorer, scores_by_class in scorers.items()
        for status, scores in zip((400, None), scores_by_class)
        for score in scores
    ]
    schema = "scorer string, status_code int, score double"
    return evaluation.scorer_outcomes(small_table(spark, records, schema))


def test_auc_edge_cases(spark):
    labeled_scores = make_labeled_scores(
        spark,
        perfect=([0.9, math.inf, math.nan], [-1.0, 0.2, None]),
        reversed=([0.1], [0.2, 0.3]),
        flat=([0.0, 0.0], [-0.0]),
        one_tie=([0.5, 0.9], [0.1, 0.5]),
        one_class=([], [0.3]),
    )
    aucs = dict(rows(evaluation.area_under_roc(labeled_scores).select("scorer", "auc")))
    assert aucs == {
        "perfect": 1,
        "reversed": 0,
        "flat": 0.5,
        "one_tie": 0.875,
        "one_class": None,
    }


def test_auc_matches_mllib_without_binning(spark, small_dir):
    labeled_scores = evaluation.scorer_outcomes(
        read_table(spark, small_dir, "scored_requests")
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="positives", numBins=0
    )
    (overall,) = evaluation.area_under_roc(labeled_scores, by=[]).collect()
    assert overall.auc == pytest.approx(evaluator.evaluate(labeled_scores))


def test_score_equal_to_threshold_predicts_negative(spark):
    labeled_scores = make_labeled_scores(
        spark, one=([0.29, math.nextafter(0.29, 1), 0.5], [0.07])
    )
    assert rows(evaluation.confusion_matrix(labeled_scores)) == [
        ("one", 4, 0, 0, 1, 3, 0.25)
    ]
    sweep = {
        row.threshold_percent: row
        for row in evaluation.threshold_sweep(labeled_scores).collect()
    }
    assert [sweep[percent].false_negatives for percent in (28, 29, 30, 50)] == [
        0,
        1,
        2,
        3,
    ]
    assert [percent for percent, row in sweep.items() if row.is_best] == [7]


def test_score_of_one_falls_in_last_calibration_bin(spark):
    bins = evaluation.calibration(
        make_labeled_scores(spark, one=([1.0, 0.5], [0.0, 0.6])), bands=2
    )
    assert_same_rows(
        rows(bins), [("one", 0.0, 1, 0.0, 0.0), ("one", 0.5, 3, 0.7, 2 / 3)]
    )
