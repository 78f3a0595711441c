"""Tests for request clustering against a brute-force k-means reference."""

import numpy as np
import pytest

from logscope.errors import InputError
from logscope.ml.clusters import FEATURES, Clustering, clusters_from_grades
from logscope.plans import clusters
from logscope.plans.shared_sql import DELIVERED_LOGS
from logscope.schemas import OUTCOME_FIELDS
from logscope.sources.tables import read_logs
from tests import brute_force
from tests.brute_force import (
    index_by_log_id,
    squared_distances,
    min_kmeans_cost,
    scaled_features,
    load_typed_log,
)
from tests.builders import web_log
from tests.compare import assert_same_rows, rows


def load_log_and_features(data_dir):
    log = load_typed_log(data_dir, OUTCOME_FIELDS)
    return log, scaled_features(log, log, FEATURES)


def log_with_response_times(spark, response_times):
    return web_log(spark, [{"response_time_ms": time} for time in response_times])


def test_report_assignments_and_samples_share_near_optimal_fit(spark, data_dir):
    log, x = load_log_and_features(data_dir)
    report = rows(clusters.request_cluster_report(spark, data_dir))
    sq_distances = squared_distances(x, [centre for *_, centre in report])
    labels = sq_distances.argmin(axis=1)
    cost = sq_distances.min(axis=1).sum()
    assert cost <= 1.05 * min_kmeans_cost(x, 3)
    centroids = np.array(
        [x[labels == cluster_id].mean(axis=0) for cluster_id in range(3)]
    )
    assert ((x - centroids[labels]) ** 2).sum() >= 0.99 * cost

    latency_stats = log.groupby(labels)["response_time_ms"].agg(
        ["size", "mean", "max", "min"]
    )
    assert [cluster_id for cluster_id, *_ in report] == [0, 1, 2]
    assert_same_rows(
        [row[:-1] for row in report], list(latency_stats.itertuples(name=None))
    )
    assignments = index_by_log_id(clusters.request_cluster_assignments(spark, data_dir))
    assert assignments["cluster"].to_dict() == dict(zip(log.index, labels))
    expected_samples = assignments.query("cluster == 0")[:10].itertuples(
        index=False, name=None
    )
    assert rows(clusters.kmeans_samples(spark, data_dir))[
        : latency_stats["size"][0]
    ] == list(expected_samples)


def test_cluster_count_selection_maximizes_separation(spark, data_dir):
    log, x = load_log_and_features(data_dir)
    fits = clusters.cluster_count_selection(spark, data_dir).collect()
    assert [(fit.k, len(fit.centres)) for fit in fits] == [(k, k) for k in range(2, 9)]
    for fit in fits:
        nearest, second_nearest = np.sort(squared_distances(x, fit.centres), axis=1).T[
            :2
        ]
        assert fit.row_count == len(log)
        assert fit.cost == pytest.approx(nearest.sum())
        assert fit.separation == pytest.approx((1 - nearest / second_nearest).mean())
        assert fit.cost <= 1.3 * min_kmeans_cost(x, fit.k)
    assert [fit for fit in fits if fit.chosen] == [
        max(fits, key=lambda fit: fit.separation)
    ]


def test_grade_seeded_clusters_match_reference(spark, data_dir):
    log, x = load_log_and_features(data_dir)
    labels = np.searchsorted([50, 150], log["response_time_ms"])
    for _ in range(20):
        active_ids = np.unique(labels)
        labels = active_ids[
            squared_distances(
                x, [x[labels == i].mean(axis=0) for i in active_ids]
            ).argmin(axis=1)
        ]
    raw_features = brute_force.features(log, log, FEATURES)
    expected = [
        (i, sum(labels == i), *raw_features[labels == i].mean(axis=0))
        for i in set(labels)
    ]
    assert_same_rows(rows(clusters.grade_seeded_clusters(spark, data_dir)), expected)


def test_flags_outliers_in_new_batch(spark, data_dir):
    history, x = load_log_and_features(data_dir)
    batch = load_typed_log(data_dir, OUTCOME_FIELDS, DELIVERED_LOGS)
    result = index_by_log_id(clusters.new_log_cluster_outliers(spark, data_dir))
    centres = result["centres"].iloc[0]
    assert squared_distances(x, centres).min(axis=1).sum() <= 1.05 * min_kmeans_cost(
        x, 3
    )

    sq_distances = squared_distances(scaled_features(batch, history, FEATURES), centres)
    assert result["cluster"].to_dict() == dict(
        zip(batch.index, sq_distances.argmin(axis=1))
    )
    np.testing.assert_allclose(
        result["distance"], np.sqrt(sq_distances.min(axis=1)), atol=1e-9
    )
    assert (result["is_outlier"] == (result["distance"] > 3)).all()


def test_centres_do_not_depend_on_partitioning(spark, odd_dir):
    logs = read_logs(spark, odd_dir)
    single_partition, multi_partition = (
        Clustering(logs.repartition(n), k=4).model.centres for n in (1, 7)
    )
    np.testing.assert_allclose(single_partition, multi_partition, atol=1e-9)


@pytest.mark.parametrize(
    "times, k, expected",
    [
        ([1, 2, 2, 1_000_000], 3, [0, 1, 1, 2]),
        ([5, 5, 5], 3, [0, 0, 0]),
        ([1, 900], 1, [0, 0]),
        ([], 3, []),
    ],
)
def test_clustering_handles_few_distinct_points(spark, times, k, expected):
    assignments = index_by_log_id(
        Clustering(log_with_response_times(spark, times), k).assignments()
    )
    assert list(assignments["cluster"]) == expected


def test_empty_grade_produces_no_cluster(spark):
    result = clusters_from_grades(log_with_response_times(spark, [10, 20, 400]))
    assert rows(result) == [(0, 2, 0, 200, 15), (2, 1, 0, 200, 400)]


def test_cluster_count_must_be_positive(spark):
    with pytest.raises(InputError, match="0 clusters"):
        Clustering(log_with_response_times(spark, [1]), k=0)
