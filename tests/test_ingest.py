"""Tests that ingestion jobs are idempotent and resume without losing or duplicating rows."""

from datetime import date

import pytest

from logscope.errors import InputError
from logscope.ingest import compaction, csv_load, status_store
from logscope.ingest.daily_summary import DailySummary
from logscope.jobs import loading, streams
from logscope.plans.catalog import get_reference_sql
from logscope.plans.loading import (
    DAILY_PATH_SUMMARY_UPSERT_SQL,
    REQUEST_LOG_COMPACTION_SQL,
)
from logscope.schemas import REQUEST_LOG_FIELDS, WEB_LOG_FIELDS
from logscope.sources.csv_files import CsvFiles
from logscope.sources.csv_folder import CsvFolder
from logscope.sources.log_files import LogFiles
from logscope.sources.partitioned import append_partitioned_dataset, read_dataset
from logscope.sources.tables import read_logs, read_table
from tests.builders import DEFAULT_REQUEST, stopped_before_commit, web_log, write_csv
from tests.compare import assert_same_rows, assert_same_table, run_duckdb_query, rows


def test_merge_is_idempotent_and_preserves_existing_rows_and_files(spark, tmp_path):
    def make_requests(*pairs):
        return web_log(
            spark,
            [{"log_id": log_id, "status_code": status} for log_id, status in pairs],
        )

    store_dir = str(tmp_path)
    status_store.merge_delivery(make_requests((1, 200), (2, None)), store_dir)
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    batch = make_requests((1, 500), (2, 200), (3, 200), (3, 200), (4, None))
    partial_batch = batch.filter("log_id = 3")
    for input_batch in (partial_batch, batch, batch):
        status_store.merge_delivery(input_batch, store_dir)

    stored = status_store.read_store(spark, store_dir).select("log_id", "status_code")
    assert_same_rows(rows(stored), [(1, 200), (2, None), (3, 200), (4, None)])
    assert {path: path.stat().st_mtime_ns for path in initial_mtimes} == initial_mtimes


def test_merge_retry_after_failed_index_commit_adds_no_duplicates(spark, tmp_path):
    store_dir = str(tmp_path)
    first_batch = web_log(spark, [{}])
    second_batch = web_log(spark, [{}] * 3)
    for _ in range(2):
        status_store.merge_delivery(first_batch, store_dir)
    with stopped_before_commit():
        status_store.merge_delivery(second_batch, store_dir)
    status_store.merge_delivery(second_batch, store_dir)
    assert sorted(rows(spark.read.parquet(store_dir).select("log_id"))) == [
        (0,),
        (1,),
        (2,),
    ]


def test_summary_upsert_is_atomic_and_idempotent(spark, odd_dir, tmp_path):
    summary = DailySummary(spark, str(tmp_path))
    summary.create(read_logs(spark, odd_dir))
    initial_rows = rows(summary.read())
    batch = read_logs(spark, odd_dir, "new_web_logs")
    with stopped_before_commit():
        summary.apply(batch)
    assert_same_rows(rows(summary.read()), initial_rows)

    for input_batch in (batch.filter("log_id % 2 = 0"), batch, batch):
        summary.apply(input_batch)
    assert_same_table(
        summary.read(), run_duckdb_query(odd_dir, DAILY_PATH_SUMMARY_UPSERT_SQL)
    )


def test_summary_upsert_writes_only_affected_groups(spark, tmp_path):
    summary = DailySummary(spark, str(tmp_path))
    summary.create(web_log(spark, [{"path": f"/{i}"} for i in range(50)]))
    initial_dirs = set(tmp_path.glob("*/rows"))
    summary.apply(
        web_log(spark, [{"log_id": 99, "path": "/7"}, {"log_id": 8, "path": "/8"}])
    )
    (new_dir,) = set(tmp_path.glob("*/rows")) - initial_dirs
    assert rows(spark.read.parquet(str(new_dir)).select("path", "count")) == [("/7", 2)]


def test_create_raises_if_summary_exists(spark, tmp_path):
    summary = DailySummary(spark, str(tmp_path))
    summary.apply(web_log(spark, [{}]))
    with pytest.raises(InputError, match="already"):
        summary.create(web_log(spark, [{}]))


def test_correction_replay_is_idempotent_after_failed_commit(spark, odd_dir, tmp_path):
    files = CsvFiles(read_table(spark, odd_dir, "web_log_files"))
    corrections = read_table(spark, odd_dir, "web_log_corrections")
    load = csv_load.load_csv_files(files, str(tmp_path))
    quarantined_before = set(rows(load.quarantined()))
    load.replay(corrections.filter("correction_id < 300"))
    with stopped_before_commit():
        load.replay(corrections)
    for _ in range(2):
        load.replay(corrections)
    expected = run_duckdb_query(odd_dir, get_reference_sql("web_log_quarantine_replay"))
    assert_same_table(load.lines().drop("file_name"), expected)
    quarantined_after = set(rows(load.quarantined()))
    recovered_count = expected["state"].to_pylist().count("recovered")
    assert (
        quarantined_after < quarantined_before
        and len(quarantined_after) == len(quarantined_before) - recovered_count
    )


def test_corrections_file_recovers_quarantined_rows(spark, tmp_path):
    malformed = DEFAULT_REQUEST | {"status_code": "5xx"}
    source = LogFiles(
        spark,
        write_csv(tmp_path / "log.csv", WEB_LOG_FIELDS, [DEFAULT_REQUEST, malformed]),
    )
    quarantined_row = (
        loading.load_files(source, f"{tmp_path}/loaded")["quarantined"].first().asDict()
    )
    corrected_row = quarantined_row | {"correction_id": 1, "status_code": 500}
    corrections = LogFiles(
        spark, write_csv(tmp_path / "mended.csv", list(corrected_row), [corrected_row])
    )
    report = loading.replay_corrections(corrections, f"{tmp_path}/loaded")
    assert (report["accepted_lines"], rows(report["quarantined"])) == (2, [])


def test_finalize_daily_reports_streams_from_landing_directory(
    spark, odd_dir, tmp_path
):
    report = streams.finalize_daily_reports(
        spark, f"{odd_dir}/request_log_files.parquet", str(tmp_path)
    )
    assert_same_table(
        report["days"],
        run_duckdb_query(odd_dir, get_reference_sql("stream_daily_report_close")),
    )


def test_compaction_resumes_partial_run_and_is_idempotent(spark, odd_dir, tmp_path):
    files = CsvFiles(read_table(spark, odd_dir, "request_log_files").distinct())
    complete_dir = f"{tmp_path}/whole"
    resumed_dir = f"{tmp_path}/resumed"
    compaction.compact_request_logs(files, complete_dir)
    partial_output = read_dataset(spark, complete_dir, compaction.SCHEMA).sample(
        0.5, seed=1
    )
    append_partitioned_dataset(partial_output, resumed_dir, "day")
    for _ in range(2):
        compaction.compact_request_logs(files, resumed_dir)
        daily_stats = compaction.summarize_compacted_days(spark, resumed_dir)
        assert_same_table(
            daily_stats, run_duckdb_query(odd_dir, REQUEST_LOG_COMPACTION_SQL)
        )


def test_compaction_writes_one_file_per_day_and_partitions_late_rows_by_event_date(
    spark, tmp_path
):
    late_request = DEFAULT_REQUEST | {"timestamp": "2025-03-01T23:59:59"}
    for i in range(20):
        write_csv(
            tmp_path / "in" / f"{i}.csv",
            REQUEST_LOG_FIELDS,
            [DEFAULT_REQUEST, late_request],
        )
    compaction.compact_request_logs(
        CsvFolder(spark, f"{tmp_path}/in"), f"{tmp_path}/out"
    )

    partition_dirs = sorted(path.parent.name for path in tmp_path.rglob("*.parquet"))
    assert partition_dirs == ["day=2025-03-01", "day=2025-03-03"]
    expected = [(date(2025, 3, day), 20, 20, 0, 1600) for day in (1, 3)]
    assert_same_rows(
        rows(compaction.summarize_compacted_days(spark, f"{tmp_path}/out")), expected
    )
