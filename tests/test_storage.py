"""Tests for partitioned datasets, keyed tables and the append-only request log."""

import itertools
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logscope.errors import InputError
from logscope.operators.small_tables import small_table
from logscope.schemas import REQUEST_LOG_FIELDS
from logscope.sources import batches, partitioned
from logscope.sources.batches import KeyedTable
from logscope.sources.prepare import parse_logs
from logscope.sources.request_log import RequestLog
from logscope.sources.tables import read_logs, read_table
from tests.builders import web_log
from tests.compare import assert_same_rows, assert_same_table, rows


def log_with_statuses(spark, *statuses):
    return web_log(spark, [{"status_code": status} for status in statuses])


def read_stored_statuses(spark, path):
    return sorted(
        row.status_code for row in partitioned.read_dataset(spark, path).collect()
    )


def read_file_contents(directory: Path, pattern: str):
    return {path: path.read_bytes() for path in directory.rglob(pattern)}


def test_writes_one_partition_per_parsed_status_code(spark, tmp_path):
    logs = log_with_statuses(spark, 200, " 200 ", 404, None)
    partitioned.overwrite_partitioned_dataset(logs, str(tmp_path), "status_code")
    partition_values = {
        path.name.removeprefix("status_code=") for path in tmp_path.glob("*=*")
    }
    assert partition_values == {"200", "404", "__HIVE_DEFAULT_PARTITION__"}
    assert_same_table(
        partitioned.read_dataset(spark, str(tmp_path)).select(logs.columns), logs
    )


@pytest.mark.parametrize("value, count", [(200, 2), (None, 1), (302, 0)])
def test_read_partition_prunes_other_partitions(spark, tmp_path, value, count):
    logs = log_with_statuses(spark, 200, 200, 404, None)
    partitioned.overwrite_partitioned_dataset(logs, str(tmp_path), "status_code")
    # Corrupt a file in another partition so that the job fails if it is read.
    next(tmp_path.rglob("status_code=404/*.parquet")).write_bytes(b"not parquet")
    result = partitioned.read_partition(
        spark, str(tmp_path), "status_code", value, logs.schema
    )
    assert len(result.collect()) == count


def test_plain_parquet_reader_sees_only_new_rows_after_overwrite(spark, tmp_path):
    dataset_dir = str(tmp_path)
    partitioned.overwrite_partitioned_dataset(
        log_with_statuses(spark, 301), dataset_dir, "path"
    )
    partitioned.overwrite_partitioned_dataset(
        log_with_statuses(spark, 200, 404, 500), dataset_dir, "status_code"
    )
    filtered_df = spark.read.parquet(dataset_dir).filter("status_code != 404")
    partitioned.overwrite_partitioned_dataset(
        filtered_df, dataset_dir + "/", "status_code"
    )
    assert sorted(rows(spark.read.parquet(dataset_dir).select("status_code"))) == [
        (200,),
        (500,),
    ]
    assert {path.name for path in tmp_path.iterdir()} == {
        "status_code=200",
        "status_code=500",
    }


@pytest.mark.parametrize(
    "foreign", ["notes.txt", "_ids", "status_code=200/other.parquet"]
)
def test_overwrite_refuses_to_delete_unmanaged_files(spark, tmp_path, foreign):
    partitioned.overwrite_partitioned_dataset(
        log_with_statuses(spark, 200), str(tmp_path), "status_code"
    )
    (tmp_path / foreign).touch()
    before = read_file_contents(tmp_path, "*.*")
    with pytest.raises(InputError, match="did not write"):
        partitioned.overwrite_partitioned_dataset(
            log_with_statuses(spark, 500), str(tmp_path), "status_code"
        )
    assert read_file_contents(tmp_path, "*.*") == before


def test_failed_overwrite_leaves_dataset_unchanged(spark, tmp_path):
    partitioned.overwrite_partitioned_dataset(
        log_with_statuses(spark, 200), str(tmp_path), "status_code"
    )
    failing_df = log_with_statuses(spark, 500).withColumn(
        "path", F.raise_error("stopped").cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        partitioned.overwrite_partitioned_dataset(
            failing_df, str(tmp_path), "status_code"
        )
    assert read_stored_statuses(spark, str(tmp_path)) == [200]


def test_append_does_not_commit_staged_files_from_killed_job(spark, tmp_path):
    staging_dir = tmp_path / "_temporary" / "0" / "task_202503030000_0001_m_000000"
    log_with_statuses(spark, 200).write.partitionBy("status_code").parquet(
        str(staging_dir)
    )
    partitioned.append_partitioned_dataset(
        log_with_statuses(spark, 200), str(tmp_path), "status_code"
    )
    assert read_stored_statuses(spark, str(tmp_path)) == [200]


def test_keyed_table_upserts_and_deletes_match_dict_semantics(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_MERGE", 2)
    table = KeyedTable(spark, str(tmp_path), "key string, value int", ["key"])
    rng, expected = random.Random(5), {}
    assert rows(table.read()) == []
    for batch_id in range(9):
        keys = rng.sample([None, "", "a", "b", "c", "d"], 3)
        changes = [
            (key, rng.choice([None, batch_id]), rng.random() < 0.3) for key in keys
        ]
        table.upsert(
            small_table(spark, changes, "key string, value int, removed boolean")
        )
        for key, value, removed in changes:
            expected[key] = value
            if removed:
                del expected[key]
        assert_same_rows(rows(table.read()), list(expected.items()))

    superseded = table.superseded_folders()
    assert len(superseded) == 7
    assert not any(
        folder in path for folder in superseded for path in table.read().inputFiles()
    )


def test_appended_files_have_one_header_and_are_immutable(spark, small_dir, tmp_path):
    requests_df = read_table(spark, small_dir, "request_logs")
    log = RequestLog(spark, str(tmp_path / "log"))
    assert not log.exists()
    log.append(requests_df.select(*reversed(REQUEST_LOG_FIELDS)))
    initial_files = read_file_contents(tmp_path, "*.csv")
    log.append(requests_df)

    all_files = read_file_contents(tmp_path, "*.csv")
    header = ",".join(REQUEST_LOG_FIELDS).encode()
    assert initial_files.items() < all_files.items()
    for content in all_files.values():
        lines = content.replace(b'"', b"").splitlines()
        assert lines[0] == header and header not in lines[1:]
    assert_same_table(log.read(), requests_df.union(requests_df).replace("", None))


def test_request_log_round_trips_special_characters(spark, tmp_path):
    alphabet = 'a,"\\ \t\r\n#\x00\ufeff'
    values = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    rng = random.Random(2)
    columns = {name: rng.sample(values, len(values)) for name in REQUEST_LOG_FIELDS}
    requests_df = spark.createDataFrame(pa.table(columns))
    log = RequestLog(spark, str(tmp_path))
    log.append(requests_df)
    assert_same_table(log.read(), requests_df.replace("", None))


def test_request_log_round_trips_typed_records(spark, odd_dir, tmp_path):
    requests_df = read_logs(spark, odd_dir, "request_logs")
    log = RequestLog(spark, str(tmp_path))
    log.append(requests_df)
    assert_same_table(parse_logs(log.read()), requests_df.replace("", None))
