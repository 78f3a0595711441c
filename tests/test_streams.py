"""Streaming results match batch results regardless of micro-batching, failures and restarts."""

import shutil
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from logscope.errors import InputError
from logscope.ingest.status_store import read_store
from logscope.ml.error_model import MODEL_CONFIGS, Recipe
from logscope.ml.scoring import read_scores, store_scores
from logscope.plans.catalog import get_reference_sql
from logscope.schemas import REQUEST_LOG_FIELDS
from logscope.sources import batches, seen_ids
from logscope.sources.prepare import parse_logs
from logscope.sources.tables import (
    read_logs,
    read_table,
    stream_logs,
    stream_parquet,
    stream_table,
)
from logscope.streaming import capture, feeds, monitors, moving_average, running
from logscope.streaming.capture import RequestCapture
from logscope.streaming.daily_close import DailyClose
from tests import odd_tables
from tests.builders import DEFAULT_REQUEST, stopped_before_commit, write_csv
from tests.compare import assert_same_table, run_duckdb_query, rows

TABLES = odd_tables.build_tables()
# Query name -> (source table, function that starts the stream, function that reads its result).
STREAMS = {
    "stream_request_log_report": (
        "request_logs",
        monitors.start_live_report,
        lambda spark, output_dir: monitors.live_report_table(spark, output_dir).read(),
    ),
    "stream_window_health": (
        "web_logs",
        monitors.start_window_health,
        lambda spark, output_dir: monitors.window_health_table(
            spark, output_dir
        ).read(),
    ),
    "stream_error_alerts": (
        "request_logs",
        monitors.start_error_alerts,
        lambda spark, output_dir: monitors.alerts_table(spark, output_dir).read(),
    ),
    "stream_path_moving_average": (
        "web_logs",
        moving_average.start_moving_averages,
        moving_average.read_moving_averages,
    ),
    "stream_status_partition_store": (
        "new_web_logs",
        feeds.start_status_store,
        read_store,
    ),
    "request_log_capture_stream": (
        "request_log_files",
        lambda files, output_dir: RequestCapture(
            files.sparkSession, output_dir
        ).start_from_rows(files),
        lambda spark, output_dir: RequestCapture(spark, output_dir).calls(),
    ),
}


class StreamFeeder:
    """Writes rows to a source table's directory and runs a stream to process them."""

    def __init__(self, spark, root: Path, table: str, start):
        self._spark = spark
        self._root = root
        self._table = table
        self._start = start
        self.folder = str(root / "result")

    def deliver(self, records):
        odd_tables.add_file(self._root, self._table, records)
        self.catch_up()

    def catch_up(self):
        stream = stream_table if self._table.endswith("_files") else stream_logs
        source_df = stream(self._spark, str(self._root), self._table)
        self._start(source_df, self.folder).awaitTermination()

    def deliver_with_a_stop(self):
        """Feed all rows in three runs, failing the second right after it writes its batch."""
        first, second, third = (TABLES[self._table][offset::3] for offset in range(3))
        self.deliver(first)
        with pytest.MonkeyPatch.context() as patch:
            for module in (running, capture, feeds):
                patch.setattr(module, "start_stream", start_and_die_after_storing)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                self.deliver(second)
        self.deliver(third)
        self.catch_up()


def start_and_die_after_storing(stream, on_batch, *rest, start=running.start_stream):
    def write_then_fail(batch_df, batch_id):
        on_batch(batch_df, batch_id)
        raise OSError("stopped by the test")

    return start(stream, write_then_fail, *rest)


def requests_at(minute: int, status: int, count: int):
    request = {"timestamp": f"2025-03-03T10:{minute:02d}:00", "path": "/ping"}
    return [request | {"status_code": str(status)}] * count


@pytest.mark.parametrize("name", STREAMS)
def test_batch_replay_is_idempotent(spark, odd_dir, tmp_path, monkeypatch, name):
    monkeypatch.setattr(batches, "BATCHES_PER_MERGE", 2)
    table, start, read = STREAMS[name]
    feeder = StreamFeeder(spark, tmp_path, table, start)
    feeder.deliver_with_a_stop()
    assert_same_table(
        read(spark, feeder.folder), run_duckdb_query(odd_dir, get_reference_sql(name))
    )


def test_written_but_uncommitted_batch_is_counted_once(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, "request_logs", monitors.start_live_report)
    feeder.deliver(requests_at(0, 200, 3))
    with stopped_before_commit():
        feeder.deliver(requests_at(0, 500, 1))
    feeder.catch_up()
    report = monitors.live_report_table(spark, feeder.folder).read()
    assert rows(report.filter("section = 'total'").select("count", "error_rate")) == [
        (4, 0.25)
    ]


@pytest.mark.parametrize("name", list(STREAMS)[:4])
def test_rejects_table_with_missing_or_mismatched_checkpoint(spark, tmp_path, name):
    table, start, _ = STREAMS[name]
    feeder = StreamFeeder(spark, tmp_path, table, start)
    feeder.deliver(TABLES[table][:20])
    ignore_checkpoint = shutil.ignore_patterns(running.CHECKPOINT_DIR)
    feeder.folder = shutil.copytree(
        feeder.folder, f"{tmp_path}/copy", ignore=ignore_checkpoint
    )
    with pytest.raises(InputError, match="does not belong to its checkpoint"):
        feeder.deliver(TABLES[table][20:40])

    other_checkpoint = Path(feeder.folder, running.CHECKPOINT_DIR)
    other_checkpoint.mkdir()
    (other_checkpoint / "metadata").write_text(
        '{"id": "00000000-0000-0000-0000-000000000000"}'
    )
    with pytest.raises(InputError, match="does not belong to its checkpoint"):
        feeder.catch_up()


def test_deduplication_reads_bounded_number_of_files_per_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_MERGE", 3)
    monkeypatch.setattr(seen_ids, "RANGE_BITS", 3)
    for log_id in range(24):
        odd_tables.add_file(
            tmp_path, "new_web_logs", [{"log_id": log_id}, {"log_id": 0}]
        )
    logs = parse_logs(
        stream_parquet(spark, f"{tmp_path}/new_web_logs.parquet", files_per_batch=1)
    )
    with (
        mock.patch.object(seen_ids, "unseen", wraps=seen_ids.unseen) as unseen_spy,
        mock.patch.object(
            seen_ids, "read_dataset", wraps=seen_ids.read_dataset
        ) as read_spy,
    ):
        feeds.start_status_store(logs, f"{tmp_path}/store").awaitTermination()
    file_counts = [
        len(call.args[1].inputFiles()) for call in unseen_spy.call_args_list[1:]
    ]
    assert (len(file_counts), read_spy.call_count) == (23, 1) and max(file_counts) <= 9
    stored_df = read_store(spark, f"{tmp_path}/store")
    assert sorted(rows(stored_df.select("log_id"))) == [*zip(range(24))]


def test_captured_requests_span_bounded_number_of_directories(spark, tmp_path):
    content = ",".join(REQUEST_LOG_FIELDS) + "\n,GET,/ping,200,1"
    for file_id in range(25):
        file_row = {"file_id": file_id, "file_name": "calls.csv", "content": content}
        odd_tables.add_file(tmp_path, "request_log_files", [file_row])
    files = stream_parquet(
        spark, f"{tmp_path}/request_log_files.parquet", files_per_batch=1
    )
    request_capture = RequestCapture(spark, f"{tmp_path}/captured")
    request_capture.start_from_rows(files).awaitTermination()
    assert (
        len({Path(path).parent for path in request_capture.calls().inputFiles()}) == 4
    )
    assert sorted(rows(request_capture.calls().select("file_id"))) == [*zip(range(25))]


def test_daily_close_is_independent_of_batching_and_restarts(spark, odd_dir, tmp_path):
    files = read_table(spark, odd_dir, "request_log_files")
    daily_close = DailyClose(spark, str(tmp_path))
    daily_close.replay(
        files.filter("closed_at < TIMESTAMP '2025-03-09 01:00:00Z'"), batches=1
    )
    with stopped_before_commit():
        daily_close.replay(files, batches=1)
    daily_close.replay(files, batches=3)
    assert_same_table(
        daily_close.report(),
        run_duckdb_query(odd_dir, get_reference_sql("stream_daily_report_close")),
    )
    late_counts = (
        daily_close.report()
        .filter("late_count > 0")
        .selectExpr("day", "late_count AS count")
    )
    assert_same_table(daily_close.late_lines().groupBy("day").count(), late_counts)


def test_finalized_day_is_not_reopened_by_out_of_order_file(spark, tmp_path):
    daily_close = DailyClose(spark, f"{tmp_path}/result", wait=timedelta(minutes=10))
    feeder = StreamFeeder(
        spark, tmp_path, "request_log_files", lambda files, _: daily_close.start(files)
    )
    content = ",".join(REQUEST_LOG_FIELDS) + "\n2025-03-03T23:00:00,GET,/ping,200,7"
    for minute, late_count, is_final in (9, 0, False), (10, 1, True), (5, 2, True):
        closed_at = datetime(2025, 3, 4, 0, minute)
        feeder.deliver(
            [{"file_id": minute, "closed_at": closed_at, "content": content}]
        )
        assert rows(daily_close.report().drop("day")) == [
            (1, late_count, 0.0, 7.0, is_final)
        ]


def test_scoring_resumes_without_retraining(spark, odd_dir, tmp_path):
    model = MODEL_CONFIGS["hour"].train(read_logs(spark, odd_dir))
    model_dir = f"{tmp_path}/model"
    model.save(model_dir)
    store_scores(
        model, read_logs(spark, odd_dir, "new_web_logs"), f"{tmp_path}/at-once"
    )

    def start(logs, output_dir):
        return feeds.start_scoring(logs, model_dir, output_dir)

    feeder = StreamFeeder(spark, tmp_path, "new_web_logs", start)
    with mock.patch.object(Recipe, "train", side_effect=AssertionError):
        feeder.deliver_with_a_stop()
    assert_same_table(
        read_scores(spark, feeder.folder), read_scores(spark, f"{tmp_path}/at-once")
    )


def test_alert_is_raised_retracted_and_raised_again(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, "request_logs", monitors.start_error_alerts)

    def feed_and_get_alerts(records):
        feeder.deliver(records)
        alerts = rows(monitors.alerts_table(spark, feeder.folder).read())
        return sorted((f"{start:%H:%M}", count) for start, _, count, *_ in alerts)

    assert feed_and_get_alerts(requests_at(7, 500, 5)) == [("10:00", 5), ("10:05", 5)]
    assert feed_and_get_alerts(requests_at(2, 200, 6)) == [("10:05", 5)]
    assert feed_and_get_alerts(requests_at(2, 500, 1)) == [("10:00", 12), ("10:05", 5)]


@pytest.mark.parametrize("max_lateness, counted", [(None, 3), ("10 minutes", 2)])
def test_late_requests_are_counted_unless_max_lateness_is_set(
    spark, tmp_path, max_lateness, counted
):
    def start(logs, output_dir):
        return monitors.start_window_health(logs, output_dir, max_lateness=max_lateness)

    feeder = StreamFeeder(spark, tmp_path, "request_logs", start)
    feeder.deliver(requests_at(0, 200, 1) + requests_at(50, 200, 1))
    feeder.deliver(requests_at(1, 200, 1))
    health_df = monitors.window_health_table(spark, feeder.folder).read()
    assert rows(health_df.groupBy().sum("count")) == [(counted,)]


def test_landing_directory_is_ingested_incrementally(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    request_capture = RequestCapture(spark, f"{tmp_path}/captured")
    write_csv(
        landing_dir / "node [1] 100%.csv", REQUEST_LOG_FIELDS, [DEFAULT_REQUEST] * 2
    )
    query = request_capture.start_from_folder(
        str(landing_dir), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert request_capture.calls().count() == 2

    write_csv(
        landing_dir / "node-2.csv", REQUEST_LOG_FIELDS[::-1], [DEFAULT_REQUEST] * 3
    )
    write_csv(landing_dir / "narrow.csv", REQUEST_LOG_FIELDS[1:], [DEFAULT_REQUEST])
    with mock.patch.object(capture, "start_stream", start_and_die_after_storing):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            request_capture.start_from_folder(str(landing_dir)).awaitTermination()
    for _ in range(2):
        request_capture.start_from_folder(str(landing_dir)).awaitTermination()
        assert rows(request_capture.calls().groupBy("path", "status_code").count()) == [
            ("/home", 200, 5)
        ]
    assert rows(request_capture.set_aside().select("file_name")) == [("narrow.csv",)]
