"""Tests for counting quotient filters and the exact deduplication built on them."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from logscope.llm import queries
from logscope.llm.dedup.exact import drop_exact_duplicates, find_exact_duplicates
from logscope.llm.dedup.quotient_filter import CountingQuotientFilter
from logscope.operators import joins
from tests.compare import assert_same_rows, assert_same_table, run_duckdb_query, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    prose,
)


def reference_duplicate_groups(texts):
    keys = [(text or "").encode().lower() for text in texts]
    group_sizes = Counter(keys)
    keep_ids = {key: doc_id for doc_id, key in enumerate(keys)}
    return [
        (n, keep_ids[key], group_sizes[key], n == keep_ids[key])
        for n, key in enumerate(keys)
    ]


@given(
    st.sampled_from([1, 5, 12, 60]),
    st.lists(st.lists(st.integers(0, 2**60 - 1)), min_size=1),
)
def test_merging_filters_of_any_size_preserves_counts(bits, partitions):
    partitions = [[value % 2**bits for value in partition] for partition in partitions]
    serialized = [
        CountingQuotientFilter.of(np.array(p, np.int64), bits).to_bytes()
        for p in partitions
    ]
    merged = CountingQuotientFilter.merge(
        map(CountingQuotientFilter.from_bytes, serialized)
    )
    assert list(zip(*merged.items())) == sorted(Counter(sum(partitions, [])).items())


def test_repeated_fingerprint_uses_two_slots():
    assert (
        np.count_nonzero(CountingQuotientFilter.of(np.full(10**6, 77), 60).slots) == 2
    )


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_duckdb_query(medium_dir, queries.EXACT_COPY_GROUPS_SQL)
    assert_same_table(queries.exact_dedup(spark, medium_dir), expected)


@pytest.mark.parametrize("bits, broadcast_bytes", [(60, joins.BROADCAST_BYTES), (3, 0)])
def test_groups_only_texts_equal_after_ascii_lowercasing(
    spark, monkeypatch, bits, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    long_text = prose(0, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(40)),
        *["Hot", "hOT"] * 90,
        long_text + "a",
        long_text + "b",
        "",
    ]
    groups_df = find_exact_duplicates(
        make_documents(spark, texts), bits, fingerprints_per_shard=50
    )
    assert sorted(rows(groups_df.drop("text_sha256"))) == reference_duplicate_groups(
        texts
    )


def test_drop_duplicates_keeps_one_row_per_text_and_all_columns(spark):
    input_rows = [
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (3, None),
        (4, ""),
        (None, "b"),
        (None, "b"),
    ]
    docs_df = make_documents_with_ids(spark, [*input_rows, (5, "c"), (5, "d")])
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(2, "A"), (4, ""), (None, "b"), (5, "c"), (5, "d")]
    assert_same_rows(rows(deduped_df.select("doc_id", "text")), expected)


def test_empty_input_returns_no_duplicates(spark):
    assert rows(find_exact_duplicates(make_documents(spark, []))) == []
