"""Tests for the per-user activity summary: edge-case results and shuffle volume."""

from datetime import datetime

import pytest

from logscope.analytics.users import summarize_user_activity
from tests.builders import web_log
from tests.compare import assert_same_rows, physical_plan, rows, count_shuffled_rows

NUM_TASKS = 4


def requests(spark, num_rows: int, user_id_expr: str, page_expr: str = "id"):
    """Generate one request per second, each with a distinct path by default."""
    return spark.range(num_rows, numPartitions=NUM_TASKS).selectExpr(
        "timestamp_seconds(id) AS timestamp",
        f"{user_id_expr} AS user_id",
        f"concat('/catalog/', {page_expr}) AS path",
        "200 AS status_code",
        "80 AS response_time_ms",
    )


@pytest.mark.parametrize(
    "hot_rows, repeated_share", [(20, 1), (20_000, 1), (20_000, -1)]
)
def test_duplicate_and_incomplete_requests(
    spark, monkeypatch, hot_rows, repeated_share
):
    monkeypatch.setattr("logscope.operators.hot_keys.HOT_ROWS", hot_rows)
    monkeypatch.setattr("logscope.analytics.users.MAX_REPEATED_SHARE", repeated_share)
    first = datetime(2025, 3, 3, 10)
    last = datetime(2025, 3, 4)
    null_fields = dict.fromkeys(
        ["timestamp", "path", "status_code", "response_time_ms"]
    )
    duplicates = [{"log_id": 1}] * 17
    variants = [
        {"path": "/Home", "status_code": 400},
        {"path": "", "timestamp": last.isoformat()},
    ]
    other_users = [{"user_id": None}, {"user_id": "U1"}, null_fields | {"user_id": ""}]
    expected = [
        ("u1", 20, 0.05, 3, 2, 80.0, first, last),
        ("U1", 1, 0.0, 1, 1, 80.0, first, first),
        ("", 1, 0.0, 0, 0, None, None, None),
    ]
    logs = web_log(spark, [*duplicates, *variants, null_fields, *other_users])
    assert_same_rows(rows(summarize_user_activity(logs)), expected)


@pytest.mark.parametrize("size", [0, 3])
def test_summary_is_empty_without_user_ids(spark, size):
    assert (
        rows(summarize_user_activity(web_log(spark, [{"user_id": None}] * size))) == []
    )


def test_each_task_shuffles_one_row_per_user(spark):
    activity = summarize_user_activity(requests(spark, 2000, "string(id % 50)"))
    assert count_shuffled_rows(activity) == 50 * NUM_TASKS


def test_only_hot_key_rows_are_shuffled_by_path(spark):
    logs = requests(spark, 100_000, "if(id < 80000, 'crawler', string(id % 50))")
    assert (
        80_000 <= count_shuffled_rows(summarize_user_activity(logs), by="path") < 80_100
    )
    path_counts = dict(
        rows(summarize_user_activity(logs).select("user_id", "distinct_paths"))
    )
    assert path_counts == {"crawler": 80_000} | {str(user): 400 for user in range(50)}


@pytest.mark.parametrize("page, has_sets", [("id % 3", False), ("id", True)])
def test_skips_collect_set_when_duplicate_ratio_is_high(spark, page, has_sets):
    activity = summarize_user_activity(
        requests(spark, 100_000, "string(id % 1000)", page)
    )
    assert ("collect_set" in physical_plan(activity)) == has_sets
