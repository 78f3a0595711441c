"""Tests for the standard reports on CSV input. All request data is synthetic."""

from collections import Counter
from datetime import datetime, timedelta

import pytest

from logscope.errors import InputError, MissingColumnError
from logscope.functions.grades import GradeScale
from logscope.jobs import reports
from logscope.schemas import REQUEST_LOG_FIELDS, WEB_LOG_FIELDS
from logscope.sources.log_files import LogFiles
from logscope.sources.synthetic import PAGES, generate_web_logs, write_csv_log
from tests.builders import DEFAULT_REQUEST, write_csv
from tests.compare import assert_same_table, to_pandas, rows

SIZE = 3000


@pytest.fixture(scope="module")
def requests(spark):
    return to_pandas(generate_web_logs(spark, SIZE))


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    """Write the generated requests to CSV without `log_id` and return them as `LogFiles`."""
    log_dir = str(tmp_path_factory.mktemp("generated") / "log")
    write_csv_log(generate_web_logs(spark, SIZE, partitions=3).drop("log_id"), log_dir)
    return LogFiles(spark, log_dir)


def sorted_value_counts(values):
    return sorted(Counter(values).items(), key=lambda item: (-item[1], item[0]))


def test_generated_logs_match_spec_regardless_of_partitioning(spark, requests):
    start = datetime(2026, 1, 1)
    assert list(requests["timestamp"]) == [
        start + timedelta(seconds=n) for n in range(SIZE)
    ]
    assert set(requests["path"]) == set(PAGES)
    assert requests["user_id"].between("u0001", "u1000").all()
    status_ratios = requests["status_code"].value_counts(normalize=True).to_dict()
    assert status_ratios == pytest.approx(
        {200: 5 / 7, 404: 1 / 7, 500: 1 / 7}, abs=0.03
    )
    latencies = requests["response_time_ms"]
    is_ok = requests["status_code"] == 200
    assert (
        latencies[is_ok].between(5, 300).all()
        and latencies[~is_ok].between(100, 500).all()
    )
    assert_same_table(
        *(generate_web_logs(spark, SIZE, partitions=count) for count in (1, 7))
    )


@pytest.mark.parametrize(
    "job", [reports.site_traffic, reports.delivered_traffic, reports.site_traffic_sql]
)
def test_site_traffic(spark, log, requests, job):
    persisted_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    report = job(log)
    assert rows(report["requests_by_path"]) == sorted_value_counts(requests["path"])
    assert rows(report["requests_by_status_code"]) == sorted_value_counts(
        requests["status_code"]
    )
    assert report["average_response_time"] == pytest.approx(
        requests["response_time_ms"].mean()
    )
    assert report["error_rate"] == pytest.approx(
        (requests["status_code"] >= 400).mean()
    )
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= persisted_before
    if job is reports.site_traffic_sql:
        assert spark.table("web_logs").count() == SIZE
    else:
        assert report["elapsed_ms"] > 0


def test_service_traffic(spark, tmp_path):
    records = [
        {"method": "GET", "path": "/ping", "status_code": 200, "response_time_ms": 0},
        {"method": "GET", "path": "/a,b", "status_code": 400, "response_time_ms": 30},
        {"method": "get", "path": "/ping", "status_code": 399},
        {"method": "GET", "path": "/ping"},
    ]
    path = write_csv(tmp_path / "calls.csv", REQUEST_LOG_FIELDS, records)
    report = reports.service_traffic(LogFiles(spark, path, strict=True))
    assert rows(report["request_by_method"]) == [("GET", 3), ("get", 1)]
    assert rows(report["requests_by_path"]) == [("/ping", 3), ("/a,b", 1)]
    assert rows(report["requests_by_status_code"]) == [
        (None, 1),
        (200, 1),
        (399, 1),
        (400, 1),
    ]
    assert (report["average_response_time"], report["error_rate"]) == (15, 0.25)


def test_latency_windows(log, requests):
    report = reports.latency_windows(log)
    latencies = requests["response_time_ms"]
    ranks = latencies.groupby(requests["path"]).rank(method="min", ascending=False)
    expected_ranks = sorted(
        zip(requests["path"], latencies, ranks), key=lambda row: (row[0], row[2])
    )
    assert rows(report["path_response_time_rank"]) == expected_ranks

    moving_avg = to_pandas(report["moving_average_response_time"])
    assert list(moving_avg["timestamp"]) == list(requests["timestamp"])
    expected_means = latencies.rolling(3, min_periods=1).mean()
    assert list(moving_avg["moving_avg_response_time_ms"]) == pytest.approx(
        list(expected_means)
    )


@pytest.mark.parametrize(
    "rule",
    [
        GradeScale(100, 200, ("a", "b", "c")),
        lambda milliseconds: (
            "a" if milliseconds <= 100 else "b" if milliseconds <= 200 else "c"
        ),
    ],
)
def test_speed_grades_with_custom_rule(log, requests, rule):
    grades = ["abc"[(ms > 100) + (ms > 200)] for ms in requests["response_time_ms"]]
    assert rows(
        reports.speed_grades(log, rule)["requests_by_grade"]
    ) == sorted_value_counts(grades)


def test_partition_reads_can_rerun_with_different_partition_column(
    log, requests, tmp_path
):
    for column, value in [("status_code", 200), ("path", "/products/1")]:
        report = reports.partition_reads(log, str(tmp_path), column, value)
        full = report["full_read"]
        pruned = report["partition_read"]
        assert (
            full["count"] == SIZE
            and full["elapsed_ms"] > 0
            and pruned["elapsed_ms"] > 0
        )
        assert (pruned[column], pruned["count"]) == (
            value,
            (requests[column] == value).sum(),
        )
    assert log.spark.read.parquet(report["stored_in"]).count() == SIZE


def test_request_clusters(log):
    report = reports.request_clusters(log, k=4)
    summary = to_pandas(report["cluster_summary"])
    assert list(summary["cluster"]) == [0, 1, 2, 3] and summary["count"].sum() == SIZE
    assert list(to_pandas(report["samples"])["cluster"]) == [0] * 10


def assert_model_report(report):
    """Check the metrics and samples. The best achievable ROC AUC on this data is about 0.83."""
    assert report["auc"] == pytest.approx(0.83, abs=0.07)
    assert report["accuracy"] > 0.6 and report["false_negatives"] > 0
    samples = to_pandas(report["samples"])
    assert list(samples) == [
        "path",
        "status_code",
        "response_time_ms",
        "label",
        "prediction",
    ]
    assert len(samples) == 10


@pytest.mark.parametrize(
    "job", [reports.logistic, reports.logistic_weighted, reports.boosted_trees]
)
def test_error_models(log, job):
    assert_model_report(job(log))


def test_lower_threshold_reduces_false_negatives(log):
    report = reports.logistic_before_after(log)
    assert_model_report(report["before"])
    assert_model_report(report["after"])
    assert report["after"]["false_negatives"] < report["before"]["false_negatives"]


@pytest.mark.parametrize(
    "job",
    [
        reports.site_traffic,
        reports.service_traffic,
        reports.speed_grades,
        reports.logistic,
    ],
)
def test_report_raises_on_missing_column(spark, tmp_path, job):
    path = write_csv(tmp_path / "log.csv", REQUEST_LOG_FIELDS[:-1], [DEFAULT_REQUEST])
    with pytest.raises(MissingColumnError, match="column.*: response_time_ms;"):
        job(LogFiles(spark, path))


def test_strict_mode_raises_on_malformed_value(spark, tmp_path):
    path = write_csv(
        tmp_path / "log.csv", WEB_LOG_FIELDS, [DEFAULT_REQUEST | {"timestamp": "-"}]
    )
    assert reports.site_traffic(LogFiles(spark, path))["average_response_time"] == 80
    with pytest.raises(InputError, match="unreadable timestamp: '-'"):
        reports.site_traffic(LogFiles(spark, path, strict=True))
