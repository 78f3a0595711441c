"""Tests that each query with reference SQL matches its results and has a scalable plan."""

import re

import pytest

from logscope.plans.catalog import QUERIES, get_reference_sql
from tests.compare import assert_same_table, run_duckdb_query, physical_plan, rows

CROSS_JOIN_PATTERN = "CartesianProduct|NestedLoopJoin"
PYTHON_UDF_PATTERN = "BatchEvalPython"
SINGLE_PARTITION_PATTERN = r"Exchange SinglePartition.*\n(?!.*Aggregate\(keys=\[\])"


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    result = QUERIES[name](spark, data_dir)
    plan = physical_plan(result)
    assert not re.findall(f"{CROSS_JOIN_PATTERN}|{PYTHON_UDF_PATTERN}", plan)
    assert folder == "empty_dir" or not re.findall(SINGLE_PARTITION_PATTERN, plan)
    assert_same_table(result, run_duckdb_query(data_dir, get_reference_sql(name)))


@pytest.mark.parametrize(
    "name",
    [
        "web_log_report",
        "web_log_sql_report",
        "web_log_cached_report",
        "request_log_report",
    ],
)
def test_report_is_sorted_by_section_then_count_descending(spark, small_dir, name):
    result = QUERIES[name](spark, small_dir)
    sort_keys = [(row[0], -row[result.columns.index("count")]) for row in rows(result)]
    assert sort_keys == sorted(sort_keys)
