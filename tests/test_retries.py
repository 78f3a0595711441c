"""Tests that results stay correct when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext

from logscope.analytics.latency import with_rank_and_moving_average
from logscope.ingest.status_store import merge_delivery, read_store
from logscope.ml.clusters import clusters_from_grades
from logscope.ml.features import standardized_features
from logscope.sources.request_log import RequestLog
from logscope.sources.tables import read_logs, read_table
from tests.compare import assert_same_table


def fail_first_attempt(df):
    """Return the same rows, but fail each task's first attempt after it yields all its batches."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("stopped by the test")

    return df.mapInArrow(inject_failure, df.schema)


@pytest.mark.parametrize(
    "job", [with_rank_and_moving_average, standardized_features, clusters_from_grades]
)
def test_analyses_are_retry_safe(spark, odd_dir, job):
    logs = read_logs(spark, odd_dir)
    assert_same_table(job(fail_first_attempt(logs)), job(logs))


def test_store_merge_is_retry_safe(spark, odd_dir, tmp_path):
    logs = read_logs(spark, odd_dir)
    merge_delivery(fail_first_attempt(logs), str(tmp_path), has_repeats=False)
    assert_same_table(read_store(spark, str(tmp_path)).select(logs.columns), logs)


def test_request_log_append_is_retry_safe(spark, odd_dir, tmp_path):
    requests_df = read_table(spark, odd_dir, "request_logs")
    log = RequestLog(spark, str(tmp_path))
    log.append(fail_first_attempt(requests_df))
    assert_same_table(log.read(), requests_df.replace("", None))
