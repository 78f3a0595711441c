"""Tests for path indexing, feature scaling, class weights, data splits and feature drift."""

import math

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from logscope.ml.drift import feature_drift
from logscope.ml.error_model import BASE_FEATURES
from logscope.ml.features import Points, standardized_features
from logscope.ml.labels import with_class_weight, with_fold, with_split
from logscope.ml.path_index import PathIndex, count_paths, index_paths
from logscope.plans.features import train_test_split
from logscope.sources.tables import read_logs, read_table
from tests.brute_force import index_by_log_id
from tests.builders import web_log
from tests.compare import assert_same_rows, assert_same_table, rows


def test_path_index_matches_mllib_string_indexer(spark, small_dir):
    logs = read_logs(spark, small_dir)
    labels = StringIndexer(inputCol="path", outputCol="index").fit(logs).labels
    index = index_paths(count_paths(logs)).select("path_index", "path")
    assert_same_rows(rows(index), list(enumerate(labels)))


def test_unseen_paths_share_next_available_index(spark):
    def make_log_with_paths(*paths):
        return web_log(spark, [{"path": path} for path in paths])

    index = PathIndex(
        index_paths(count_paths(make_log_with_paths("/b", "/b", "", None)))
    )
    indexed = index.attach(make_log_with_paths("", "/b", "/B", "/new", None)).select(
        "path", "path_index"
    )
    assert dict(rows(indexed)) == {"/b": 0, "": 1, "/B": 2, "/new": 2, None: None}


def test_path_index_and_scaling_are_fit_on_training_rows_only(spark):
    requests = [("/a", 1), ("/b", 2), ("/b", 3), ("/a", 900), ("/a", 900), ("/c", 900)]
    logs = web_log(
        spark, [{"path": path, "response_time_ms": time} for path, time in requests]
    )
    split_logs = logs.withColumn(
        "split", F.when(F.col("log_id") < 3, "train").otherwise("test")
    )
    points = Points.of(split_logs, BASE_FEATURES, ["split"])

    assert points.scaling.means["response_time_ms"] == 2
    assert points.scaling.deviations["response_time_ms"] == 1
    test_set = points.having("split", "test").table.select("path_index", "count")
    assert_same_rows(rows(test_set), [(1.0, 2), (2.0, 1)])


@pytest.mark.parametrize(
    "times, expected",
    [
        ([7], [0]),
        ([7, 7, 7], [0, 0, 0]),
        ([2**31 - 3, 2**31 - 2, 2**31 - 1], [-1, 0, 1]),
    ],
)
def test_scaling_of_constant_and_nearly_constant_features(spark, times, expected):
    scaled = standardized_features(
        web_log(spark, [{"response_time_ms": time} for time in times])
    )
    assert_same_rows(
        rows(scaled), [(log_id, 0, 0, float(z), 0) for log_id, z in enumerate(expected)]
    )


def test_class_weight_is_null_for_single_class(spark):
    weighted = with_class_weight(
        web_log(spark, [{"status_code": 399}, {"status_code": None}])
    )
    assert rows(weighted.select("label", "class_count", "weight")) == [(0, 2, None)] * 2


def test_split_ratio_is_consistent_across_groups(spark, medium_dir):
    log = index_by_log_id(read_table(spark, medium_dir, "web_logs"))
    log["is_test"] = (
        index_by_log_id(train_test_split(spark, medium_dir))["split"] == "test"
    )
    log["tenth"], log["everything"] = [10 * i // len(log) for i in range(len(log))], 0
    for column in ("everything", "tenth", "path", "status_code"):
        groups = (
            log.groupby(column)["is_test"].agg(["sum", "size"]).query("size >= 100")
        )
        for test_count, group_size in groups.values:
            assert abs(test_count - 0.2 * group_size) <= 2.5 * math.sqrt(group_size)


def test_split_depends_on_seed_but_not_partitioning(spark, small_dir):
    logs = read_logs(spark, small_dir).select("log_id")
    assert_same_table(with_split(logs.repartition(7)), with_split(logs))
    changed_count = with_split(logs).subtract(with_split(logs, seed=43)).count()
    assert changed_count / logs.count() == pytest.approx(2 * 0.8 * 0.2, abs=0.04)


def test_fold_sizes_are_balanced(spark, small_dir):
    sizes = dict(
        rows(with_fold(read_logs(spark, small_dir), 5).groupBy("fold").count())
    )
    assert sorted(sizes) == [0, 1, 2, 3, 4]
    assert max(sizes.values()) < 1.25 * min(sizes.values())


def test_drift_is_detected_only_in_shifted_feature(spark, small_dir):
    logs = read_logs(spark, small_dir)
    shifted_logs = logs.withColumn("response_time_ms", F.col("response_time_ms") * 4)
    shifts = dict(rows(feature_drift(logs, shifted_logs).select("feature", "shift")))
    assert shifts == {
        "hour": "stable",
        "status_code": "stable",
        "response_time_ms": "strong",
    }
