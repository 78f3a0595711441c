"""End-to-end CLI tests, from arguments to JSON output. All request data is synthetic."""

import json

import pytest

from logscope.cli.arguments import COMMAND_GROUPS
from logscope.cli.main import EXIT_INPUT_ERROR, main
from logscope.schemas import REQUEST_LOG_FIELDS
from tests.builders import DEFAULT_REQUEST, write_csv


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command, asserts success and parses its JSON output."""

    def run_command(command_line: str):
        assert main(command_line.split(), spark) == 0
        return json.loads(capsys.readouterr().out)

    return run_command


@pytest.fixture
def site_log(run, tmp_path):
    return run(f"load generate_log {tmp_path}/site --requests 300")["web_log"]


@pytest.fixture
def service_log(tmp_path):
    write_csv(
        tmp_path / "service" / "calls.csv", REQUEST_LOG_FIELDS, [DEFAULT_REQUEST] * 2
    )
    return tmp_path / "service"


@pytest.mark.parametrize("group", COMMAND_GROUPS)
def test_help_lists_every_job(group, capsys):
    with pytest.raises(SystemExit):
        main([group, "--help"])
    assert set(COMMAND_GROUPS[group][1]) <= set(capsys.readouterr().out.split())


def test_report_prints_preview_and_writes_full_table(spark, run, site_log, tmp_path):
    first_row, _ = run(f"report latency_windows {site_log} --rows 2")[
        "moving_average_response_time"
    ]
    assert first_row["timestamp"] == "2026-01-01T00:00:00.000Z"
    output_paths = run(f"report latency_windows {site_log} --output {tmp_path}/out")
    assert [spark.read.parquet(path).count() for path in output_paths.values()] == [
        300,
        300,
    ]


def test_named_query_matches_report_on_same_parquet(run, small_dir):
    report = run(f"report speed_grades {small_dir}/web_logs.parquet")
    assert (
        run(f"query response_grade_report {small_dir}") == report["requests_by_grade"]
    )


def test_options_are_passed_to_job(run, site_log, tmp_path):
    report = run(f"report partition_reads {site_log} {tmp_path}/stored --value 404")
    assert report["partition_read"]["status_code"] == 404
    assert 0 < report["partition_read"]["count"] < 100


def test_site_log_ingestion_commands(run, site_log, tmp_path):
    assert {
        file["verdict"] for file in run(f"load check_files {site_log}")["files"]
    } == {"ok"}
    load_result = run(f"load load_files {site_log} {tmp_path}/loaded")
    assert load_result == {
        "accepted_lines": 300,
        "quarantined": [],
        "skipped_files": [],
    }
    for _ in range(2):
        assert run(f"load merge_requests {site_log} {tmp_path}/store") == {
            "stored_requests": 300
        }
    for job in ("create_summary", "update_summary"):
        summary = run(f"load {job} {site_log} {tmp_path}/summary")["summary"]
        assert sum(row["count"] for row in summary) == 300


def test_service_log_ingestion_commands(run, service_log, tmp_path):
    for _ in range(2):
        run(f"load append_calls {service_log} {tmp_path}/appended")
    report = run(f"report service_traffic {tmp_path}/appended")
    assert report["requests_by_path"] == [{"path": "/home", "count": 4}]
    (day,) = run(f"load compact_calls {tmp_path}/appended {tmp_path}/days")["days"]
    assert (day["day"], day["count"], day["source_files"]) == ("2025-03-03", 4, 2)
    assert (
        len(run(f"stream capture_calls {service_log} {tmp_path}/captured")["calls"])
        == 2
    )


def test_model_training_and_scoring_commands(run, site_log, small_dir, tmp_path):
    assert (
        run(f"model train_errors {site_log} {tmp_path}/errors --recipe hour")[
            "threshold"
        ]
        == 0.3
    )
    scored = run(
        f"model score_errors {site_log} {tmp_path}/errors {tmp_path}/scores --rows 999"
    )
    assert len(scored["scores"]) == 300
    source_path = f"{small_dir}/new_web_logs.parquet"
    assert run(
        f"stream score_requests {source_path} {tmp_path}/errors {tmp_path}/streamed"
    )["scores"]
    assert len(run(f"model cross_validate {site_log} --folds 2")["folds"]) == 12

    assert (
        len(
            run(f"model train_clusters {site_log} {tmp_path}/clusters --k 2")[
                "clusters"
            ]
        )
        == 2
    )
    outliers = run(
        f"model find_outliers {site_log} {tmp_path}/clusters --max-distance 1.5"
    )["outliers"]
    assert outliers and all(request["distance"] > 1.5 for request in outliers)


@pytest.mark.parametrize(
    "job, table",
    [
        ("live_report", "request_logs"),
        ("error_alerts", "request_logs"),
        ("window_health", "web_logs"),
        ("moving_averages", "web_logs"),
        ("store_requests", "new_web_logs"),
    ],
)
def test_stream_processes_available_data_and_prints_result(
    run, odd_dir, tmp_path, job, table
):
    (result,) = run(f"stream {job} {odd_dir}/{table}.parquet {tmp_path}").values()
    assert result


@pytest.mark.parametrize(
    "command_line, message",
    [
        ("report site_traffic {log}/absent", "Path does not exist"),
        ("report logistic {log}", "a class is missing"),
        (
            "load merge_requests {log} {log}-store",
            "missing needed column(s): log_id, user_id",
        ),
        ("load generate_log {log}", "already exists"),
        (
            "model train_errors {log} {log}-model --recipe best",
            "there is no recipe best",
        ),
    ],
)
def test_input_error_prints_one_line_message(
    spark, capsys, service_log, command_line, message
):
    assert main(command_line.format(log=service_log).split(), spark) == EXIT_INPUT_ERROR
    captured = capsys.readouterr()
    assert captured.out == "" and message in captured.err.splitlines()[-1]
