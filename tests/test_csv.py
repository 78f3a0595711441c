"""Tests for whole-file and split CSV reads, using synthetic valid and malformed files."""

import csv
import gzip
import itertools
import re
from datetime import datetime

import pytest

from logscope.errors import InputError, MissingColumnError, plain_input_errors
from logscope.ingest.csv_load import check_csv_files, load_csv_files
from logscope.schemas import WEB_LOG_FIELDS
from logscope.session import session_settings
from logscope.sources.csv_files import CsvFiles
from logscope.sources.csv_folder import MAX_WHOLE_FILE_BYTES, CsvFolder
from logscope.sources.log_files import LogFiles
from logscope.sources.tables import read_table
from tests import odd_tables
from tests.builders import DEFAULT_REQUEST, write_csv
from tests.compare import assert_same_rows, assert_same_table, rows

HEADER = ",".join(WEB_LOG_FIELDS)
LINE = "2025-03-03T10:00:00,u1,/home,200,80"
FILES = {
    file["file_name"]: file["content"] or ""
    for file in odd_tables.build_tables()["web_log_files"]
}
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "3000",
    "spark.sql.files.openCostInBytes": "1",
}
# Size limits that read every file whole, split only the larger files, and split all files.
SIZE_LIMITS = [MAX_WHOLE_FILE_BYTES, 3000, 0]
CSV_FORMATS = ["csv", "mixed-csv"]


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    for name, content in FILES.items():
        (landing_dir / name).write_bytes(content.encode())
    return str(landing_dir)


def reference_records():
    for name, content in FILES.items():
        reader = csv.DictReader(filter(None, re.split("\r?\n", content)))
        if set(WEB_LOG_FIELDS) <= set(reader.fieldnames or ()):
            for row_number, record in enumerate(reader, start=1):
                yield (
                    name,
                    row_number,
                    *(record[field] or None for field in WEB_LOG_FIELDS),
                )


@pytest.mark.parametrize("numbered", [False, True])
@pytest.mark.parametrize("limit", SIZE_LIMITS)
def test_records_match_stdlib_csv_reader(spark, landing, limit, numbered):
    with session_settings(spark, SMALL_SPLITS_CONF):
        records = rows(
            CsvFolder(spark, landing, limit).records(WEB_LOG_FIELDS, numbered)
        )
    expected = [row if numbered else (row[0], *row[2:]) for row in reference_records()]
    assert_same_rows([record[1:] for record in records], expected)


@pytest.mark.parametrize("limit", [MAX_WHOLE_FILE_BYTES, 0])
def test_reads_file_truncated_after_carriage_return(spark, tmp_path, limit):
    (tmp_path / "line.csv").write_bytes(b"path\r\n/x\r")
    (tmp_path / "blank.csv").write_bytes(b"path\r\n/y\r\n\r")
    records = CsvFolder(spark, str(tmp_path), limit).records(["path"])
    assert sorted(rows(records.select("path"))) == [("/x",), ("/y",)]


def test_files_with_same_name_are_validated_separately(spark, tmp_path):
    write_csv(
        tmp_path / "node é 100%" / "access.csv", WEB_LOG_FIELDS, [DEFAULT_REQUEST]
    )
    for node in "ac":
        (tmp_path / node).mkdir()
        (tmp_path / node / "access.csv").touch()
    validation_results = check_csv_files(CsvFolder(spark, f"{tmp_path}/*")).select(
        "file_name", "verdict"
    )
    assert sorted(rows(validation_results)) == [
        ("access.csv", verdict) for verdict in ("empty", "empty", "ok")
    ]


@pytest.mark.parametrize("limit", SIZE_LIMITS)
def test_validation_results_match_for_folder_and_table_sources(
    spark, landing, odd_dir, limit
):
    from_table = check_csv_files(CsvFiles(read_table(spark, odd_dir, "web_log_files")))
    with session_settings(spark, SMALL_SPLITS_CONF):
        from_folder = check_csv_files(CsvFolder(spark, landing, limit))
        assert_same_table(from_folder.drop("file_id"), from_table.drop("file_id"))


@pytest.mark.parametrize("limit", [MAX_WHOLE_FILE_BYTES, 0])
def test_fields_with_special_characters_round_trip(spark, tmp_path, limit):
    values = [
        "".join(chars)
        for n in range(4)
        for chars in itertools.product('a,"\\ ', repeat=n)
    ]
    pairs = list(itertools.product([value or None for value in values], repeat=2))
    path = write_csv(
        tmp_path / "pairs.csv", ["x", "y"], [{"x": x, "y": y} for x, y in pairs]
    )
    records = CsvFolder(spark, path, limit).records(["x", "y"])
    assert_same_rows(rows(records.select("x", "y")), pairs)
    assert_same_rows(rows(LogFiles(spark, path).untyped(["x", "y"])), pairs)


@pytest.mark.parametrize("limit", [MAX_WHOLE_FILE_BYTES, 0])
def test_handles_compressed_files_and_byte_order_marks(spark, tmp_path, limit):
    content = f"{HEADER}\n{LINE}\n"
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content.encode()))
    (tmp_path / "marked.csv").write_text(content, encoding="utf-8-sig")
    records = CsvFolder(spark, str(tmp_path), limit).records(WEB_LOG_FIELDS)
    assert rows(records.select(*WEB_LOG_FIELDS)) == [tuple(LINE.split(","))] * 2


def test_load_quarantines_invalid_rows_and_skips_invalid_files(spark, tmp_path):
    malformed = DEFAULT_REQUEST | {"status_code": "5xx", "path": " /pay "}
    write_csv(
        tmp_path / "in" / "mixed.csv",
        WEB_LOG_FIELDS,
        [DEFAULT_REQUEST, malformed, DEFAULT_REQUEST],
    )
    write_csv(tmp_path / "in" / "narrow.csv", WEB_LOG_FIELDS[2:], [DEFAULT_REQUEST])
    load = load_csv_files(CsvFolder(spark, f"{tmp_path}/in"), f"{tmp_path}/out")

    assert (
        rows(load.accepted().select("file_name", "status_code"))
        == [("mixed.csv", 200)] * 2
    )
    assert rows(load.quarantined().drop("file_id")) == [
        ("mixed.csv", 2, *map(str, malformed.values()))
    ]
    skipped = load.skipped_files().select("file_name", "missing_columns")
    assert rows(skipped) == [("narrow.csv", "timestamp, user_id")]


@pytest.mark.parametrize("lines", [0, 1])
def test_missing_column_error_includes_file_name(spark, tmp_path, lines):
    write_csv(tmp_path / "whole.csv", WEB_LOG_FIELDS, [DEFAULT_REQUEST])
    write_csv(tmp_path / "narrow.csv", WEB_LOG_FIELDS[:-1], [DEFAULT_REQUEST] * lines)
    with pytest.raises(MissingColumnError, match="narrow.csv: response_time_ms"):
        with plain_input_errors():
            LogFiles(spark, str(tmp_path), "mixed-csv").web_logs().count()


def test_inconsistent_column_order_requires_mixed_csv_format(spark, tmp_path):
    write_csv(tmp_path / "usual.csv", WEB_LOG_FIELDS, [DEFAULT_REQUEST] * 2)
    write_csv(tmp_path / "reversed.csv", WEB_LOG_FIELDS[::-1], [DEFAULT_REQUEST])
    with pytest.raises(
        MissingColumnError, match="reversed.csv.*mixed-csv"
    ), plain_input_errors():
        LogFiles(spark, str(tmp_path)).web_logs().collect()
    mixed_logs = LogFiles(spark, str(tmp_path), "mixed-csv").web_logs()
    assert rows(mixed_logs.select("user_id", "status_code")) == [("u1", 200)] * 3


@pytest.mark.parametrize("file_format", CSV_FORMATS)
def test_empty_and_blank_files_are_ignored(spark, tmp_path, file_format):
    write_csv(tmp_path / "whole.csv", WEB_LOG_FIELDS, [DEFAULT_REQUEST])
    (tmp_path / "blank.csv").write_bytes(b"\r\n\n")
    (tmp_path / "empty.csv").touch()
    assert LogFiles(spark, str(tmp_path), file_format).web_logs().count() == 1


@pytest.mark.parametrize("file_format", CSV_FORMATS)
def test_missing_optional_columns_are_read_as_null(spark, tmp_path, file_format):
    path = write_csv(tmp_path / "log.csv", ["response_time_ms"], [DEFAULT_REQUEST])
    logs = LogFiles(spark, path, file_format).web_logs(["response_time_ms"])
    assert rows(logs) == [(None, None, None, None, None, 80)]


def test_generated_log_ids_do_not_depend_on_file_layout(spark, tmp_path):
    requests = [DEFAULT_REQUEST | {"response_time_ms": i % 7} for i in range(30)]
    write_csv(tmp_path / "one" / "all.csv", WEB_LOG_FIELDS, requests)
    for part in range(3):
        write_csv(tmp_path / "three" / f"{part}.csv", WEB_LOG_FIELDS, requests[part::3])
    single_file, multi_file = (
        LogFiles(spark, f"{tmp_path}/{name}").numbered_web_logs()
        for name in ("one", "three")
    )
    assert_same_table(single_file, multi_file)
    assert sorted(rows(single_file.select("log_id"))) == list(zip(range(30)))


def test_alternative_timestamp_format_requires_lenient_parsing(spark, tmp_path):
    request = DEFAULT_REQUEST | {"timestamp": "2025-03-03 19:00:00.25+09:00"}
    path = write_csv(tmp_path / "log.csv", ["method", *WEB_LOG_FIELDS], [request])
    for lenient, expected in (False, None), (
        True,
        datetime(2025, 3, 3, 10, 0, 0, 250_000),
    ):
        source = LogFiles(spark, path, lenient_timestamps=lenient)
        for parsed_logs in (source.web_logs(), source.request_logs()):
            assert rows(parsed_logs.select("timestamp")) == [(expected,)]


def test_source_log_ids_are_preserved(spark, tmp_path):
    requests = [DEFAULT_REQUEST | {"log_id": log_id} for log_id in (70, 5)]
    source = LogFiles(
        spark, write_csv(tmp_path / "log.csv", ["log_id", *WEB_LOG_FIELDS], requests)
    )
    assert rows(source.numbered_web_logs().select("log_id")) == [(70,), (5,)]


def test_identified_web_logs_rejects_row_without_log_id(spark, tmp_path):
    path = write_csv(
        tmp_path / "log.csv", ["log_id", *WEB_LOG_FIELDS], [DEFAULT_REQUEST]
    )
    with pytest.raises(InputError, match="no readable log_id"), plain_input_errors():
        LogFiles(spark, path).identified_web_logs().count()
