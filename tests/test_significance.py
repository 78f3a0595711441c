"""Tests for scorer comparison: results on edge-case scores and shuffle volume."""

import math

import pytest

from logscope.ml import significance
from tests.compare import assert_same_rows, physical_plan, rows, count_shuffled_rows

SCHEMA = "scorer string, log_id bigint, status_code int, score double"


def make_scores(spark, num_rows: int, log_id: str = "id div 2"):
    """Generate rows with distinct scores, alternating between two scorers."""
    return spark.range(num_rows, numPartitions=4).selectExpr(
        "string(id % 2) AS scorer",
        f"{log_id} AS log_id",
        "if(id % 7 = 0, 500, 200) AS status_code",
        "sin(id) AS score",
    )


@pytest.mark.parametrize("hot_rows", [20, 20_000])
def test_handles_duplicate_and_incomplete_scores(spark, monkeypatch, hot_rows):
    monkeypatch.setattr("logscope.operators.hot_keys.HOT_ROWS", hot_rows)
    duplicates = [("a", 1, 200, 0.9), ("a", 1, 500, 0.1), ("b", 1, None, 0.0)] * 10
    valid = [
        ("a", 2, 200, 0.6),
        ("a", 3, 200, 0.6),
        ("a", 4, None, 0.2),
        ("a", 5, 500, 0.3),
    ]
    valid += [("b", 2, 400, math.inf), ("b", 3, 399, -0.0), ("b", 4, 200, 0.5)]
    invalid = [("a", None, 500, 0.5), ("b", None, 500, 0.5)]
    invalid += [("a", 3, 500, math.nan), ("b", 4, 500, None), ("c", 1, 200, None)]
    null_scorer = [(None, 5, 200, 0.7), (None, 5, 200, 0.8)]
    scores_df = spark.createDataFrame(
        duplicates + valid + invalid + null_scorer, SCHEMA
    )
    expected = [
        ("a", "b", 2, 2, 0.875, 0.625, math.sqrt(0.3125), False),
        (None, "a", 1, 0, None, None, None, None),
    ]
    assert_same_rows(rows(significance.compare_scorers(scores_df)), expected)


@pytest.mark.parametrize("size", [0, 10])
def test_scorers_without_shared_requests_are_not_compared(spark, size):
    assert (
        rows(significance.compare_scorers(make_scores(spark, size, log_id="id"))) == []
    )


def test_score_pairing_shuffles_and_sorts_once(spark):
    pairs_df = significance._score_pairs(make_scores(spark, 2000))
    assert count_shuffled_rows(pairs_df, by="log_id") == 2000
    assert physical_plan(pairs_df).count("Sort [") == 1


def test_hot_key_is_pre_aggregated_before_shuffle_by_log_id(spark):
    scores_df = make_scores(spark, 100_000, log_id="if(id < 2000, id div 2, -1)")
    assert count_shuffled_rows(significance._score_pairs(scores_df), by="log_id") < 2100


def test_score_pairs_are_sorted_once_per_scorer(spark):
    num_pairs = 1000
    comparison = significance.compare_scorers(make_scores(spark, 2 * num_pairs))
    round_trip_shuffle_rows = 2 * 2 * num_pairs
    assert count_shuffled_rows(comparison) < 1.25 * round_trip_shuffle_rows
