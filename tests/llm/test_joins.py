"""Tests for filtering documents with an ID bitmap."""

import pytest

from logscope.llm.common.joins import ID_BYTES, filter_by_ids
from logscope.operators import joins
from tests.compare import assert_same_rows, physical_plan, rows
from tests.llm.corpus import table

NUMBERS = [None, 0, 1, 62, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63), 2**32]


@pytest.mark.parametrize(
    "ids, id_type, broadcast_bytes",
    [
        (NUMBERS, "long", joins.BROADCAST_BYTES),
        (NUMBERS[::-1], "long", 0),
        ([None, "a", "", "7"], "string", joins.BROADCAST_BYTES),
    ],
)
def test_semi_and_anti_joins_match_only_listed_ids(
    spark, monkeypatch, ids, id_type, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    input_rows = [(n, "x", "y") for n in ids]
    schema = f"doc_id {id_type}, word string, bits string"
    docs_df = table(spark, input_rows, schema)
    ids_df = table(spark, input_rows[::2] * 2, schema)
    for how, expected in {
        "left_semi": input_rows[::2],
        "left_anti": input_rows[1::2],
    }.items():
        filtered_df = filter_by_ids(docs_df, ids_df, how)
        assert filtered_df.columns == docs_df.columns
        assert_same_rows(rows(filtered_df.select("doc_id", "word", "bits")), expected)


@pytest.mark.parametrize(
    "step, join", [(1, "BroadcastHashJoin"), (64, "ShuffledHashJoin")]
)
def test_broadcasts_dense_ids_and_shuffles_sparse_ids(spark, monkeypatch, step, join):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10 * ID_BYTES)
    docs_df = spark.range(0, 640 * step, step).toDF("doc_id")
    assert join in physical_plan(filter_by_ids(docs_df, docs_df, "left_anti"))
