"""Test multiprobe LSH against brute-force nearest neighbour search."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from logscope.llm import queries
from logscope.llm.neighbours.multiprobe import LshConfig, MultiprobeIndex, TopKRows
from logscope.llm.neighbours.search import (
    TilingConfig,
    measure_recall,
    find_nearest_neighbours,
)
from tests.compare import physical_plan, rows
from tests.llm.corpus import table

SCHEMA = "vec_id long, embedding array<double>"


def exact_neighbours(vectors, query_id, k):
    scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
    ranked_ids = [int(i) for i in np.argsort(-scores, kind="stable") if i != query_id]
    return [
        (query_id, rank, i, scores[i]) for rank, i in enumerate(ranked_ids[:k], start=1)
    ]


def make_vectors(kind, count=5000):
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(count, 48))
    clustered = rng.normal(size=(50, 48))[rng.integers(0, 50, count)] + 0.2 * noise
    return {
        "isotropic": noise,
        "clustered": clustered / np.linalg.norm(clustered, axis=1, keepdims=True),
        "uneven lengths": noise * rng.lognormal(size=(count, 1)),
        "off centre": noise + 2,
    }[kind]


@pytest.mark.parametrize(
    "kind", ["isotropic", "clustered", "uneven lengths", "off centre"]
)
def test_meets_recall_target_across_distributions(kind):
    vectors = make_vectors(kind)
    index = MultiprobeIndex(vectors, LshConfig())
    ground_truth = [
        [row[2] for row in exact_neighbours(vectors, n, 20)] for n in range(60)
    ]
    hits = [
        np.isin(ids, index.search(vectors[n], 20, [n]))
        for n, ids in enumerate(ground_truth)
    ]
    assert np.mean(hits) >= 0.9


def test_search_scores_few_candidates_on_clustered_vectors(monkeypatch):
    vectors = make_vectors("clustered")
    candidates = set()
    original_add = TopKRows.add
    monkeypatch.setattr(
        TopKRows,
        "add",
        lambda self, ids: (candidates.update(ids), original_add(self, ids)),
    )
    MultiprobeIndex(vectors, LshConfig()).search(vectors[0], 20, [0])
    assert 20 <= len(candidates) < 0.1 * len(vectors)


def test_min_score_reduces_probes_and_preserves_recall_above_threshold(monkeypatch):
    vectors = make_vectors("isotropic")
    candidates = set()
    original_add = TopKRows.add
    monkeypatch.setattr(
        TopKRows,
        "add",
        lambda self, ids: (candidates.update(ids), original_add(self, ids)),
    )
    index = MultiprobeIndex(vectors, LshConfig())
    hits = []
    candidate_counts = []
    for n in range(100):
        expected = exact_neighbours(vectors, n, 2)
        for min_score in (-np.inf, expected[-1][3]):
            candidates.clear()
            neighbour_ids = index.search(vectors[n], 20, [n], min_score)
            candidate_counts.append(len(candidates))
        hits.append(np.isin([row[2] for row in expected], neighbour_ids))
    assert np.mean(hits) >= 0.9 and sum(candidate_counts[1::2]) < 0.8 * sum(
        candidate_counts[::2]
    )


def test_waves_grow_and_cover_every_shard_once():
    assert TilingConfig().waves(3) == [range(3)]
    assert TilingConfig().waves(300) == [
        range(4),
        range(4, 32),
        range(32, 256),
        range(256, 300),
    ]


def test_query_meets_recall_target_with_exact_scores(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.1/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    result_df = queries.embedding_neighbours(spark, str(data_root / "sf0.1"))
    assert "Join" not in physical_plan(result_df)
    actual = sorted(rows(result_df))
    expected = [
        row
        for n in range(0, len(vectors), 20)
        for row in exact_neighbours(vectors, n, 20)
    ]
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == np.cumsum(vectors[q] * vectors[v])[-1] for q, _, v, score in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


@pytest.mark.parametrize(
    "tiling",
    [
        TilingConfig(150, 5),
        TilingConfig(30, 5, shards_in_first_wave=1),
        TilingConfig(3, shards_in_first_wave=1),
    ],
    ids=["one wave", "three waves", "fewer than k in the first wave"],
)
def test_tiled_search_returns_global_top_k_and_breaks_ties_by_lowest_id(spark, tiling):
    vectors = make_vectors("clustered", 600)
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    queries_df = vectors_df.filter("vec_id < 12")
    expected = [row for n in range(12) for row in exact_neighbours(vectors, n, 5)]
    assert (
        sorted(rows(find_nearest_neighbours(queries_df, vectors_df, 5, None, tiling)))
        == expected
    )
    neighbours_df = find_nearest_neighbours(queries_df, vectors_df, 5, tiling=tiling)
    assert sorted(rows(neighbours_df))[:5] == expected[:5]
    assert measure_recall(neighbours_df, queries_df, vectors_df, 5) >= 0.9
    assert (
        measure_recall(neighbours_df.filter("query_id = 0"), queries_df, vectors_df, 5)
        == 1 / 12
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [np.nan, 1.0], [-np.inf, 1.0]]
    valid_rows = [
        (10, [1.0, 0.0]),
        (11, [-2.0, 0.0]),
        (12, [0.0, 1e200]),
        (12, [0.0, 1e200]),
    ]
    vectors_df = table(
        spark,
        [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0]), (13, [1.0])],
        SCHEMA,
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id IS DISTINCT FROM 12"), vectors_df
    )
    expected = [
        (10, 1, 12, 0.0),
        (10, 2, 11, -2.0),
        (11, 1, 12, 0.0),
        (11, 2, 10, -2.0),
    ]
    assert sorted(rows(neighbours_df)) == expected
    assert rows(find_nearest_neighbours(vectors_df, table(spark, [], SCHEMA))) == []
