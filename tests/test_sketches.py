"""Tests that estimates stay within their error bounds, even when input exceeds sketch capacity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logscope.analytics import sketches
from logscope.ml.evaluation import area_under_roc, approx_roc_curve, scorer_outcomes
from logscope.operators import shards
from logscope.plans import latency, scorers, trends, users
from logscope.sources.synthetic import generate_web_logs
from tests.brute_force import load_typed_log
from tests.compare import to_pandas, rows


@pytest.fixture
def large_log(spark, monkeypatch):
    """Generate a few days of logs with user, path and latency cardinality far above sketch size."""
    monkeypatch.setattr(shards, "TASKS_PER_SHARD", 2)
    log_id = F.col("log_id")
    noise = F.pmod(F.xxhash64("log_id"), 1_000_000)
    path = F.when(log_id % 3 == 0, F.col("path")).when(
        log_id % 3 == 1, noise.cast("string")
    )
    return generate_web_logs(spark, 250_000, partitions=7).withColumns(
        {
            "path": path.otherwise(
                F.format_string("/tail/%d", F.floor(F.sqrt(noise) / 10))
            ),
            "user_id": noise.cast("string"),
            "response_time_ms": (noise * noise / 1e6).cast("int"),
        }
    )


def group_by_scope(log):
    daily_groups = log.groupby([timestamp.date() for timestamp in log["timestamp"]])
    return {("all", None): log} | {("day", day): group for day, group in daily_groups}


def check_percentiles(result, log):
    groups = group_by_scope(log.dropna(subset=["timestamp", "response_time_ms"]))
    for scope, day, count, *estimates in rows(result):
        latencies = groups.pop((scope, day))["response_time_ms"]
        assert count == len(latencies) and estimates == sorted(estimates)
        for percentile, estimate in zip((50, 95, 99), estimates, strict=True):
            assert (latencies == estimate).any()
            assert (latencies < estimate).sum() <= (percentile + 0.2) / 100 * count + 1
            assert (latencies <= estimate).sum() >= (percentile - 0.2) / 100 * count - 1
    assert not groups


def check_users(result, log):
    groups = group_by_scope(log.dropna(subset=["timestamp", "user_id"]))
    for scope, day, count, *estimates in rows(result):
        group = groups.pop((scope, day))
        exact = [
            df["user_id"].nunique() for df in (group, group.query("status_code >= 400"))
        ]
        assert count == len(group) and estimates == pytest.approx(exact, rel=0.03)
    assert not groups


def check_heavy_paths(result, log):
    counts = log["path"].value_counts()
    estimates = to_pandas(result).set_index("path", verify_integrity=True)
    total = counts.sum()
    required, allowed = (
        set(counts[counts >= share * total].index) for share in (0.005, 0.004)
    )
    assert required <= set(estimates.index) <= allowed
    assert (estimates["total"] == total).all()
    assert (estimates["estimated_count"] - counts).abs().max() <= 0.001 * total


ESTIMATES = [
    (
        latency.approx_latency_percentiles,
        sketches.estimate_latency_percentiles,
        check_percentiles,
    ),
    (users.approx_distinct_users, sketches.estimate_distinct_users, check_users),
    (trends.approx_heavy_paths, sketches.estimate_heavy_paths, check_heavy_paths),
]


@pytest.mark.parametrize("query, _, check", ESTIMATES)
def test_estimates_on_stored_tables(spark, data_dir, query, _, check):
    check(query(spark, data_dir), load_typed_log(data_dir))


@pytest.mark.parametrize("_, estimate, check", ESTIMATES)
def test_estimates_when_input_exceeds_sketch_capacity(large_log, _, estimate, check):
    check(estimate(large_log), to_pandas(large_log))


@pytest.mark.parametrize(
    "query", [scorers.approx_score_auc, *(query for query, *_ in ESTIMATES)]
)
def test_empty_log_returns_no_estimates(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []


def test_duplicate_requests_do_not_change_distinct_user_estimates(large_log):
    baseline, with_duplicates = (
        set(rows(sketches.estimate_distinct_users(logs).drop("count")))
        for logs in (large_log, large_log.union(large_log).repartition(5))
    )
    assert baseline == with_duplicates


def test_approx_roc_points_lie_on_exact_curve(spark, data_dir):
    exact_by_scorer = {
        row.scorer: row for row in scorers.score_auc(spark, data_dir).collect()
    }
    roc_df = scorers.score_roc_curve(spark, data_dir)
    exact_points = set(
        rows(roc_df.select("scorer", "false_positive_rate", "true_positive_rate"))
    )
    for scorer, *class_counts, auc, fpr, tpr in rows(
        scorers.approx_score_auc(spark, data_dir)
    ):
        expected = exact_by_scorer.pop(scorer)
        assert class_counts == [expected.positives, expected.negatives]
        if expected.auc is None:
            assert auc is fpr is tpr is None
            continue
        points = list(zip(fpr, tpr, strict=True))
        assert len(points) <= 2002 and points == sorted(points)
        assert points[0] == (0, 0) and points[-1] == (1, 1)
        assert {(scorer, *point) for point in points[1:]} <= exact_points
        assert auc == pytest.approx(np.trapezoid(tpr, fpr))
        assert auc == pytest.approx(expected.auc, abs=0.002)
    assert not exact_by_scorer


def test_approx_auc_is_accurate_with_high_cardinality_and_tied_scores(large_log):
    score = F.when(F.col("log_id") % 3 == 0, 3e5).otherwise(
        F.col("response_time_ms") + F.col("status_code") * 500
    )
    outcomes = scorer_outcomes(
        large_log.withColumns({"scorer": F.lit("one"), "score": score})
    )
    approx = approx_roc_curve(outcomes).first()
    exact = area_under_roc(outcomes).first()
    assert 500 < len(approx.true_positive_rates) <= 2002
    assert approx.auc == pytest.approx(exact.auc, abs=0.0005)
