"""Helpers for running DuckDB queries, comparing tables and inspecting Spark plans."""

import math
import re
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from logscope.session import session_settings


def run_duckdb_query(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in data_dir."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def to_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a result to pandas, with timezone-naive UTC timestamps."""
    return _to_arrow(result).to_pandas()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as a list of tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in _to_arrow(result).columns)))


def assert_same_table(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(rows(actual), rows(expected))


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, comparing floats within the tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        rows_match = all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def max_avg_groups_per_task(df: DataFrame) -> float:
    """Execute the plan and return the highest average groups per task of any aggregation."""
    return max(
        node.metrics().apply("numOutputRows").value()
        / node.execute().getNumPartitions()
        for node in _executed_plan_nodes(df)
        if node.nodeName().endswith("Aggregate")
    )


def count_shuffled_rows(df: DataFrame, by: str = "") -> int:
    """Execute the plan and count rows written by shuffles whose partitioning matches regex `by`."""
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _executed_plan_nodes(df)
        if node.nodeName() == "Exchange"
        and re.search(by, node.outputPartitioning().toString())
    )


def _executed_plan_nodes(df: DataFrame) -> list:
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        nodes = [df._jdf.queryExecution().executedPlan()]
        nodes[0].execute().count()
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return nodes


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    tz_naive_fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(tz_naive_fields))


def _row_sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
