"""Tests for best-fit sequence packing with source and cluster constraints."""

import random

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from logscope.llm import queries
from logscope.llm.packing.best_fit import BestFitPacker
from logscope.llm.packing.sequences import (
    PackingRules,
    materialize_sequences,
    pack_documents,
    pack_sequences,
)
from tests.compare import assert_same_rows, to_pandas, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table

ITEM_SCHEMA = "doc_id long, n_tokens long, source string, cluster string"
DOC_SCHEMA = "doc_id long, text string, source string"
BITS = st.sampled_from([0, 1, 2, 4])


def assert_valid_plan(plan, rules):
    placements = plan[plan.n_tokens > 0].sort_values(["sequence_id", "offset"])
    end_offsets = placements.groupby("sequence_id").n_tokens.cumsum()
    assert (
        placements.offset + placements.n_tokens == end_offsets
    ).all() and end_offsets.max() <= rules.capacity
    assert (
        placements.groupby(["sequence_id", "source"]).size().max()
        <= rules.max_per_source
    )
    assert placements.groupby(["sequence_id", "cluster"]).size().max() == 1
    chunks = plan.sort_values(["doc_id", "first_token"])
    cumulative_tokens = chunks.groupby("doc_id").n_tokens.cumsum()
    assert (chunks.first_token + chunks.n_tokens == cumulative_tokens).all()


@given(
    st.integers(1, 3), st.lists(st.tuples(st.integers(1, 12), BITS, BITS), min_size=20)
)
def test_places_each_item_in_fullest_eligible_bin(max_per_source, items):
    packer = BestFitPacker(12, max_per_source)
    bins = {}
    for size, source, cluster in items:
        loads = {
            bin_id: sum(item[0] for item in bin_items)
            for bin_id, bin_items in bins.items()
            if sum(item[0] for item in bin_items) + size <= 12
            and sum(item[1] == source != 0 for item in bin_items) < max_per_source
            and not any(item[2] == cluster != 0 for item in bin_items)
        } or {len(bins): 0}
        bin_id, offset = packer.place(size, source, cluster)
        assert loads[bin_id] == offset == max(loads.values())
        bins.setdefault(bin_id, []).append((size, source, cluster))


def test_packs_skewed_source_and_cluster_without_losing_tokens(spark):
    rng = random.Random(0)
    rules = PackingRules(100, max_per_source=1, pieces_per_shard=500)
    items = [
        (
            n,
            rng.randint(1, 130),
            rng.choice("aaabcdefg"),
            rng.choice(["x", None, str(n)]),
        )
        for n in range(3000)
    ]
    plan_df = pack_sequences(table(spark, items, ITEM_SCHEMA), rules)
    plan = to_pandas(plan_df)
    assert_valid_plan(plan, rules)
    assert plan.groupby("doc_id").n_tokens.sum().tolist() == [item[1] for item in items]
    reordered_df = table(spark, items[::-1], ITEM_SCHEMA).repartition(7)
    assert_same_rows(rows(pack_sequences(reordered_df, rules)), rows(plan_df))


def test_plan_includes_all_edge_case_rows(spark):
    items = [
        (1, None, "a", "x"),
        (2, 0, "a", "x"),
        (None, 3, None, None),
        (3, 20, "b", None),
    ]
    items += [(4, 4, "c", "y")] * 2
    plan_df = pack_sequences(
        table(spark, items, ITEM_SCHEMA), PackingRules(capacity=10)
    )
    empty_chunks = [(1, 0, 0, None, None), (2, 0, 0, None, None)]
    full_chunks = [(3, 0, 10, 0, 0), (3, 10, 10, 1, 0)]
    short_chunks = [(4, 0, 4, 2, 0), (4, 0, 4, 3, 0), (None, 0, 3, 3, 4)]
    assert_same_rows(
        rows(plan_df.drop("source", "cluster")),
        empty_chunks + full_chunks + short_chunks,
    )
    assert rows(pack_sequences(table(spark, [], ITEM_SCHEMA))) == []


def test_materialized_sequences_match_plan(spark):
    texts = [*EDGE_CASE_TEXTS, *(prose(n, 3 + n) for n in range(60))]
    input_rows = [(n, text, "abc"[n % 3]) for n, text in enumerate(texts)]
    docs_df = table(
        spark, [*input_rows, input_rows[-1], (None, "no id", None)], DOC_SCHEMA
    )
    tokenizer = queries.load_standard_tokenizer(spark)
    rules = PackingRules(64, pieces_per_shard=80)
    token_ids_by_doc = dict(rows(tokenizer.encode(docs_df)))
    expected = {}
    plan_df = (
        pack_documents(docs_df, tokenizer, rules)
        .drop("source", "cluster")
        .where("n_tokens > 0")
    )
    for doc_id, first_token, n_tokens, sequence_id, _ in rows(
        plan_df.orderBy("offset")
    ):
        ids, chunks = expected.setdefault(sequence_id, ([], []))
        ids += token_ids_by_doc[doc_id][first_token : first_token + n_tokens]
        chunks.append(
            {"doc_id": doc_id, "first_token": first_token, "n_tokens": n_tokens}
        )
    actual = rows(materialize_sequences(docs_df, tokenizer, rules))
    assert sorted(actual) == [
        (sequence_id, *expected[sequence_id]) for sequence_id in sorted(expected)
    ]


def test_empty_texts_produce_no_sequences(spark):
    tokenizer = queries.load_standard_tokenizer(spark)
    for docs in ([], [(1, None, "a"), (2, "", "a")]):
        assert (
            rows(materialize_sequences(table(spark, docs, DOC_SCHEMA), tokenizer)) == []
        )


def test_query_packs_all_tokens_with_high_utilization(spark, medium_dir):
    plan = to_pandas(queries.best_fit_packing(spark, medium_dir))
    assert_valid_plan(plan, PackingRules())
    token_counts = dict(
        rows(queries.bpe_round_trip(spark, medium_dir).select("doc_id", "n_tokens"))
    )
    assert plan.groupby("doc_id").n_tokens.sum().to_dict() == token_counts
    assert plan.n_tokens.sum() > 0.98 * 2048 * plan.sequence_id.nunique()
    texts = pq.read_table(f"{medium_dir}/documents.parquet")["text"].to_pylist()
    assert plan.cluster.nunique() == len({text.encode().lower() for text in texts})
