"""Top-k nearest neighbour search by inner product between a query table and a vector table.

Vectors are hash-partitioned by id into shards, which also splits skewed LSH buckets, and queries
into blocks. Each (block, shard) tile probes the shard's hash tables in its own task, and the
per-shard top-k results are merged. Memory per task is independent of the size of either table.

Shards are searched in waves of increasing size, and each query's k-th best score so far becomes its
threshold for the next wave. Lower scores are pruned, so later shards need fewer probes and emit few
rows: about k * WAVE_GROWTH per query for a whole wave, rather than k per shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from logscope.errors import InputError, require_columns
from logscope.llm.common import tasks
from logscope.llm.neighbours.multiprobe import LshConfig, MultiprobeIndex, TopKRows
from logscope.operators.reuse import materialize, release

WAVE_GROWTH = 8


@dataclass(frozen=True)
class TilingConfig:
    """Limits on the vectors and queries per task. High-dimensional vectors get smaller shards.

    Square tiles minimize the rows shuffled for a given number of query-vector pairs.
    """

    vectors_per_shard: int = 60_000
    queries_per_block: int = 60_000
    components_per_side: int = 4_000_000
    shards_in_first_wave: int = 4

    def waves(self, shards: int) -> list[range]:
        """Return the range of shard ids to search in each wave."""
        waves = [range(min(max(self.shards_in_first_wave, 1), shards))]
        while (start := waves[-1].stop) < shards:
            waves.append(range(start, min(WAVE_GROWTH * start, shards)))
        return waves


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    hashing: LshConfig | None = LshConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the top k neighbours of each query as (query_id, rank, vec_id, score).

    Both inputs need the columns (vec_id, embedding). The score is the double-precision inner
    product, with ties broken by the smaller vec_id. Vectors with the query's own id are excluded.
    If there are fewer than k candidates, all are returned. Rows are dropped if their id is null or
    their embedding is null, all zeros or has a non-finite component. Only vectors of the same
    dimension are compared, and rows that share an id are deduplicated by highest score.

    Pass hashing=None for an exact brute-force search, which measure_recall uses as ground truth.
    """
    if k < 1:
        raise InputError("k must be positive")
    tasks.prepare_workers(vectors.sparkSession)
    queries, vectors = _filter_valid_vectors(queries), _filter_valid_vectors(vectors)
    num_blocks = _partition_count(
        queries, tiling.queries_per_block, tiling.components_per_side
    )
    num_shards = _partition_count(
        vectors, tiling.vectors_per_shard, tiling.components_per_side
    )
    queries, vectors = _with_hash_partition(
        queries, "block", num_blocks
    ), _with_hash_partition(vectors, "shard", num_shards)

    def search_wave(wave_queries: DataFrame, wave: range) -> DataFrame:
        wave_vectors = vectors.filter(F.col("shard").between(wave[0], wave[-1]))
        grouped_inputs = _replicate_to_tiles(
            wave_queries, "shard", wave
        ), _replicate_to_tiles(wave_vectors, "block", range(num_blocks))
        return _search_tiles(*grouped_inputs, k, hashing)

    first_wave, *later_waves = tiling.waves(num_shards)
    top_k = _select_top_k(
        search_wave(queries.withColumn("floor", F.lit(-np.inf)), first_wave), k
    )
    materialized = top_k
    for wave in later_waves:
        previous = materialized
        materialized = materialize(top_k)
        release(previous)
        candidates = search_wave(_with_score_thresholds(queries, materialized, k), wave)
        top_k = _select_top_k(candidates.unionByName(materialized.drop("rank")), k)
    return top_k


def measure_recall(
    results: DataFrame, queries: DataFrame, vectors: DataFrame, k: int = 20
) -> float:
    """Return recall@k against an exact search, or 1 if the queries have no true neighbours."""
    ground_truth = find_nearest_neighbours(queries, vectors, k, hashing=None).select(
        "query_id", "vec_id"
    )
    joined = ground_truth.join(results, ["query_id", "vec_id"], "left")
    hits, total = joined.agg(F.count("rank"), F.count("*")).first()
    return hits / total if total else 1.0


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    require_columns(df, "vec_id", "embedding")
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    # Re-alias the columns to avoid self-join ambiguity, as both sides often come from one table.
    return valid_df.select(F.col("vec_id").cast("long"), "embedding").toDF(
        "vec_id", "embedding"
    )


def _partition_count(df: DataFrame, max_rows: int, max_components: int) -> int:
    num_rows, num_components = df.agg(F.count("*"), F.sum(F.size("embedding"))).first()
    partitions_by_size = tasks.shard_count(num_components or 0, max_components)
    return max(tasks.shard_count(num_rows, max_rows), partitions_by_size)


def _with_hash_partition(
    df: DataFrame, partition_col: str, num_partitions: int
) -> DataFrame:
    return df.withColumn(
        partition_col, tasks.shard_by_hash(num_partitions, "vec_id").cast("int")
    )


def _replicate_to_tiles(
    df: DataFrame, partition_col: str, partition_ids: range
) -> GroupedData:
    """Replicate each row across the given partitions of the other side, then group by tile."""
    return (
        df.withColumn(
            partition_col,
            F.explode(F.sequence(F.lit(partition_ids[0]), F.lit(partition_ids[-1]))),
        )
        .withColumn("length", F.size("embedding"))
        .groupBy("length", "block", "shard")
    )


def _with_score_thresholds(queries: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    thresholds = top_k.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    return queries.join(thresholds.hint("merge"), "vec_id", "left").fillna(
        {"floor": -np.inf}
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _search_tiles(
    blocks: GroupedData, shards: GroupedData, k: int, hashing: LshConfig | None
) -> DataFrame:
    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = list(_search(block, shard.sort_by("vec_id"), k, hashing))
        empty_columns = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        columns = map(np.concatenate, zip(empty_columns, *results))
        return pa.table(list(columns), names=["query_id", "vec_id", "score"])

    schema = "query_id long, vec_id long, score double"
    return blocks.cogroup(shards).applyInArrow(search_tile, schema)


def _search(
    block: pa.Table, shard: pa.Table, k: int, hashing: LshConfig | None
) -> Iterator[tuple]:
    if not len(block) or not len(shard):
        return
    vec_ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard)
    # Increase k so that duplicate ids cannot displace distinct ids from the top k.
    k += int(np.sort(np.unique(vec_ids, return_counts=True)[1] - 1)[-k:].sum())
    index = MultiprobeIndex(vectors, hashing) if hashing else None
    query_ids = block["vec_id"].to_numpy()
    thresholds = block["floor"].to_numpy()
    for query_id, query, threshold in zip(query_ids, _to_matrix(block), thresholds):
        self_matches = np.arange(
            vec_ids.searchsorted(query_id), vec_ids.searchsorted(query_id, "right")
        )
        rows = (
            index.search(query, k, self_matches, threshold)
            if index
            else _brute_force_search(vectors, query, k, self_matches)
        )
        # Sum from left to right so that scores are reproducible across CPUs.
        scores = np.cumsum(vectors[rows] * query, axis=1)[:, -1]
        selected = np.flatnonzero(~(scores < threshold))
        yield np.full(len(selected), query_id), vec_ids[rows[selected]], scores[
            selected
        ]


def _brute_force_search(
    vectors: np.ndarray, query: np.ndarray, k: int, excluded: np.ndarray
) -> np.ndarray:
    top_k = TopKRows(vectors, query, k, excluded)
    top_k.add(np.arange(len(vectors)))
    return top_k.rows


def _to_matrix(table: pa.Table) -> np.ndarray:
    components = table["embedding"].combine_chunks().flatten().cast(pa.float64())
    return components.to_numpy().reshape(len(table), -1)
