"""Tests for row indexing, bucketing, joins and scratch directories."""

import bisect
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from logscope import folders
from logscope.errors import InputError
from logscope.operators import joins
from logscope.operators.buckets import with_bucket, with_bucket_from_array
from logscope.operators.hot_keys import has_hot_key
from logscope.operators.lookup import Lookup
from logscope.operators.numbering import with_row_index
from logscope.operators.reuse import cached, materialize
from logscope.operators.small_tables import small_table
from logscope.session import session_settings
from logscope.sources.tables import read_logs
from tests.compare import assert_same_rows, assert_same_table, physical_plan, rows


@pytest.mark.parametrize("size", [0, 3, 1000])
def test_row_index_is_contiguous_across_partitions(spark, size):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = with_row_index(spark.range(size), "position", [F.desc("id")])
    assert_same_rows(
        rows(result), [(size - 1 - position, position) for position in range(size)]
    )


@pytest.mark.parametrize(
    "cuts", [[], [5], [2, 2, 2, 9], list(range(0, 16, 2)), list(range(13))]
)
def test_buckets_match_bisect_right(spark, cuts):
    df = spark.range(-1, 17).withColumn("cuts", F.lit(cuts).cast("array<bigint>"))
    bucketed_df = with_bucket(df, "constant", "id", cuts)
    for value, _, *buckets in rows(
        with_bucket_from_array(bucketed_df, "own", "id", "cuts", 20)
    ):
        assert buckets == [bisect.bisect_right(cuts, value)] * 2


@pytest.mark.parametrize(
    "delivered",
    [[], [5], [5, 5, 500, 500], [-(2**63), 0, 99, 100, 2**63 - 2, 2**63 - 1]],
)
def test_unseen_returns_deduplicated_new_keys(spark, delivered):
    existing = [*range(100), 2**63 - 1]
    new_df, stored_df = (
        small_table(spark, zip(ids), "id bigint") for ids in (delivered, existing)
    )
    assert_same_rows(
        rows(joins.unseen(new_df, stored_df, "id")),
        list(zip(set(delivered) - set(existing))),
    )


def test_outlier_key_does_not_widen_range_filter(spark):
    incoming_df = spark.range(99_000, 100_000).union(spark.range(1))
    assert (
        spark.range(100_000).filter(joins.build_range_filter(incoming_df, "id")).count()
        == 1001
    )


def test_broadcasts_only_within_size_threshold(spark):
    def get_join_plan(size_bytes):
        return physical_plan(
            spark.range(9).join(joins.with_join_hint(spark.range(3), size_bytes), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(joins.BROADCAST_BYTES)
    assert "Broadcast" not in get_join_plan(joins.BROADCAST_BYTES + 1)


@pytest.mark.parametrize("limit", [1, 2000])
def test_lookup_over_broadcast_limit_matches_broadcast_result(spark, odd_dir, limit):
    logs_by_path = read_logs(spark, odd_dir).filter("path <> '/pay'").groupBy("path")
    entries = logs_by_path.agg(
        F.count("*").alias("count"), F.min("log_id").alias("first_id")
    )
    lookup = Lookup(materialize(entries), "path", "first_id")
    incoming_df = read_logs(spark, odd_dir, "new_web_logs")
    broadcast_df = lookup.attach(incoming_df)
    split_join_df = lookup.attach(incoming_df, limit)
    assert "SortMergeJoin" in physical_plan(split_join_df)
    assert "SortMergeJoin" not in physical_plan(broadcast_df)
    assert_same_table(split_join_df, broadcast_df)
    assert set(rows(broadcast_df.filter("first_id IS NULL").select("path"))) == {
        ("/pay",),
        (None,),
    }


def test_cache_is_released_after_failure(spark):
    df = spark.range(7)
    with pytest.raises(ZeroDivisionError), cached(df):
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get(folders.CHECKPOINT_SETTING)).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(path.startswith(checkpoint_uri) for path in files)


def test_release_work_folders_removes_only_owned_folders(spark, monkeypatch):
    monkeypatch.setattr(folders, "_own_work_folders", set())
    checkpoint_dir = Path(spark.conf.get(folders.CHECKPOINT_SETTING))
    (checkpoint_dir / "logscope-step-of-another-application").mkdir()
    before = set(checkpoint_dir.iterdir())
    materialize(spark.range(3))
    assert set(checkpoint_dir.iterdir()) > before
    folders.release_work_folders(spark)
    assert set(checkpoint_dir.iterdir()) == before


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        folders.create_work_folder(
            SimpleNamespace(sparkContext=context, conf={}), "step"
        )


def test_list_names_preserves_special_characters(spark, tmp_path):
    names = sorted(["a b", "status_code=200", "100%", "é", "_commits"])
    assert folders.list_names(spark, str(tmp_path)) == []
    for name in names:
        (tmp_path / name).mkdir()
    assert folders.list_names(spark, str(tmp_path)) == names
    assert folders.list_names(spark, str(tmp_path / "absent")) == []


@pytest.mark.parametrize("hot", [None, "", "it's"])
def test_detects_hot_key(spark, hot):
    key = F.when(F.col("id") % 5 == 0, hot).otherwise(
        (F.col("id") % 1000).cast("string")
    )
    df = spark.range(400_000).select(key.alias("key"))
    counts_df = df.groupBy(has_hot_key(df, "key")).count()
    assert dict(rows(counts_df)) == {True: 80_000, False: 320_000}


def test_hot_key_predicate_is_bounded_and_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr("logscope.operators.hot_keys.HOT_ROWS", 20)
    monkeypatch.setattr("logscope.operators.hot_keys.SLOTS", 8)
    df = spark.range(20_000).selectExpr("id % 1000 AS key")
    is_hot = has_hot_key(df, "key")
    assert len(str(is_hot)) < 100
    assert df.filter(is_hot).count() == 20_000
