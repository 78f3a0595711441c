"""Test data builders and a fault injection helper."""

import csv
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from logscope import folders
from logscope.sources.prepare import parse_logs
from tests.odd_tables import WEB_LOG_ARROW_SCHEMA

DEFAULT_REQUEST = {
    "timestamp": "2025-03-03T10:00:00",
    "user_id": "u1",
    "path": "/home",
    "status_code": 200,
    "response_time_ms": 80,
}


def make_raw_log(spark: SparkSession, requests: Iterable[Mapping]) -> DataFrame:
    """Build an unparsed web log. Each request overrides fields of DEFAULT_REQUEST."""
    rows = []
    for i, request in enumerate(requests):
        fields = DEFAULT_REQUEST | request
        raw_fields = {
            name: None if value is None else str(value)
            for name, value in fields.items()
        }
        rows.append(raw_fields | {"log_id": request.get("log_id", i)})
    return spark.createDataFrame(pa.Table.from_pylist(rows, WEB_LOG_ARROW_SCHEMA))


def web_log(spark: SparkSession, requests: Iterable[Mapping]) -> DataFrame:
    """Build a web log with make_raw_log and parse it into typed columns."""
    return parse_logs(make_raw_log(spark, requests))


def write_csv(path: Path, columns: Sequence[str], rows: Iterable[Mapping]) -> str:
    """Write a CSV file with an LF-terminated header and CRLF-terminated rows; return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        file.write(",".join(columns) + "\n")
        csv.writer(file).writerows([row.get(name) for name in columns] for row in rows)
    return str(path)


@contextmanager
def stopped_before_commit() -> Iterator[None]:
    """Inject a failure between writing and committing a batch, and assert that the block raises."""
    with mock.patch.object(
        folders, "write_text", side_effect=OSError("stopped by the test")
    ):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
