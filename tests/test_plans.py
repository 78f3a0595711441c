"""Tests for the physical plan properties that determine scalability on a large cluster."""

import re

import pytest

from logscope.plans.catalog import QUERIES
from logscope.session import session_settings
from tests.compare import physical_plan, rows


def scanned_columns(plan: str) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize(
    "name, columns",
    [
        ("web_log_report", {"path", "status_code", "response_time_ms"}),
        ("web_log_cached_report", {"content"}),
        ("request_log_report", {"method", "path", "status_code", "response_time_ms"}),
        ("response_grade_report", {"response_time_ms"}),
        ("approx_heavy_paths", {"path"}),
        ("approx_distinct_users", {"timestamp", "user_id", "status_code"}),
        ("latency_percentiles_by_path", {"path", "response_time_ms"}),
        ("score_threshold_sweep", {"scorer", "status_code", "score"}),
        ("train_test_split", {"log_id"}),
    ],
)
def test_query_uses_single_scan_with_column_pruning(spark, small_dir, name, columns):
    assert scanned_columns(physical_plan(QUERIES[name](spark, small_dir))) == [columns]


@pytest.mark.parametrize(
    "name",
    ["typed_web_logs", "graded_requests", "train_test_split", "balanced_class_weights"],
)
def test_row_wise_queries_do_not_shuffle(spark, small_dir, name):
    assert "Exchange" not in physical_plan(QUERIES[name](spark, small_dir))


@pytest.mark.parametrize(
    "name, shuffles", [("web_log_window_report", 2), ("path_latency_spikes", 1)]
)
def test_window_reuses_block_partitioning_without_extra_shuffle(
    spark, small_dir, name, shuffles
):
    plan = physical_plan(QUERIES[name](spark, small_dir))
    assert plan.count("Exchange shufflepartitionidpassthrough") == shuffles
    assert not re.search(r"Exchange \w+\(.*path#", plan)


@pytest.mark.parametrize(
    "name, sorts", [("moving_average_response_time", 0), ("web_log_sql_report", 1)]
)
def test_query_has_no_redundant_global_sorts(spark, small_dir, name, sorts):
    assert (
        physical_plan(QUERIES[name](spark, small_dir)).count("rangepartitioning")
        == sorts
    )


def test_moving_average_sorts_each_block_once_and_preserves_order(spark, small_dir):
    moving_avg_df = QUERIES["moving_average_response_time"](spark, small_dir)
    for result in (moving_avg_df, moving_avg_df.select("timestamp")):
        assert physical_plan(result).count("Sort [") == 1
        sort_keys = [(row[0] is not None, row[0]) for row in rows(result)]
        assert sort_keys == sorted(sort_keys)


def test_cached_report_partially_aggregates_before_shuffle(spark, small_dir):
    plan = physical_plan(QUERIES["web_log_cached_report"](spark, small_dir))
    assert "Exchange" not in plan[plan.rindex("partial_") :]


def test_top_paths_uses_broadcast_join_without_hash_shuffle(spark, small_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(QUERIES["daily_top_paths"](spark, small_dir))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_funnel_pushes_filters_down_to_scan(spark, small_dir):
    plan = physical_plan(QUERIES["purchase_funnel"](spark, small_dir))
    pushed = re.findall(r"PushedFilters: \[(.*?), ReadSchema", plan)
    assert len(pushed) == 2 and all(
        "StartsWith(path,/catalog/)" in filters for filters in pushed
    )


def test_filter_on_parsed_column_does_not_duplicate_cast(spark, small_dir):
    plan = physical_plan(QUERIES["user_sessions"](spark, small_dir))
    assert plan.count("as timestamp_ntz") == 1
