"""Near-duplicate detection using SimHash fingerprints and bit-sliced Hamming distance search.

When split into b blocks, fingerprints that differ in at most r bits match on at least b - r blocks
(Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). One hash table is built for each
combination of blocks, and only fingerprints in the same bucket are compared. No match is missed.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.errors import InputError, require_columns
from logscope.functions.constants import array_literal
from logscope.llm.common import tasks
from logscope.llm.common.joins import (
    ID_BYTES,
    skew_aware_left_join,
    filter_kept_documents,
)
from logscope.llm.dedup.bit_slices import find_pairs_within_radius
from logscope.llm.dedup.components import (
    EDGE_SCHEMA,
    EDGES_PER_TASK,
    UnionFind,
    find_connected_components,
)
from logscope.operators.joins import with_join_hint
from logscope.operators.reuse import materialize, materialized, release

BITS = 64
HASH_SEED = 42
SHINGLES_PER_BATCH = 2**15
MAX_TABLES = 64


@dataclass(frozen=True)
class PartitioningConfig:
    """Settings for partitioning comparisons across tasks. They affect performance, never results.

    bucket_size: target bucket size for random fingerprints, which determines the key length.
    slice_size: larger buckets are split into slices, and each slice pair is compared separately.
    cell_size: target number of fingerprints from small buckets to pass to Python at once.
    """

    bucket_size: int = 512
    slice_size: int = 4096
    cell_size: int = 50_000
    links_per_task: int = EDGES_PER_TASK


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Return the SimHash fingerprint of a non-null text column as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes. A text with fewer than `shingle_words` words forms a single
    shingle, and a text with no words has fingerprint zero.
    """
    return tasks.per_value(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    config: PartitioningConfig = PartitioningConfig(),
) -> DataFrame:
    """Cluster (doc_id, text) rows by linking fingerprints within Hamming distance `max_distance`.

    Returns doc_id, fingerprint (16 hex digits) and component_id (the smallest doc_id in the
    connected component) for every row. Null and blank texts have fingerprint zero and are matched
    like any other text. Rows with the same doc_id belong to the same component. A row with a null
    doc_id adds no edges: it gets the component of an identical fingerprint, or null.
    """
    require_columns(docs, "doc_id", "text")
    if shingle_words < 1 or not 0 <= max_distance < BITS:
        raise InputError(
            f"shingle_words must be positive and max_distance from 0 to {BITS - 1}"
        )
    fingerprint = simhash(F.coalesce("text", F.lit("")), shingle_words).alias(
        "fingerprint"
    )
    fingerprints_df = materialize(
        docs.select(F.col("doc_id").cast("long"), fingerprint)
    )

    agg_exprs = F.min("doc_id").alias("node"), F.count("*").alias("n")
    with materialized(
        fingerprints_df.groupBy("fingerprint").agg(*agg_exprs)
    ) as nodes_df:
        parents_df = _link_near_duplicates(
            nodes_df.dropna(subset="node"), max_distance, config
        )
        components_df = materialize(
            nodes_df.join(parents_df, "node", "left").select(
                "fingerprint", "n", F.coalesce("parent", "node").alias("component_id")
            )
        )
        release(parents_df)
    labelled_df = skew_aware_left_join(
        fingerprints_df, components_df, "fingerprint", "n"
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return labelled_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest doc_id in each component, preserving all columns."""
    components_df = find_near_duplicates(docs, shingle_words, max_distance)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return filter_kept_documents(
        docs, components_df.select("doc_id", is_canonical.alias("kept"))
    )


def build_table_masks(
    num_fingerprints: int, radius: int, bucket_size: int
) -> list[int]:
    """Return each hash table's key bitmask as a signed integer. Larger inputs use more tables."""
    num_blocks = radius + 1
    while (
        num_fingerprints
        > bucket_size * 2 ** (BITS * (num_blocks - radius) // num_blocks)
        and math.comb(num_blocks + 1, radius) <= MAX_TABLES
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]
    return np.array(masks, dtype=np.uint64).view(np.int64).tolist()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprints = [
        _compute_fingerprint(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingle_count = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, shingle_count, SHINGLES_PER_BATCH):
        shifted_words = (
            words[i : i + SHINGLES_PER_BATCH]
            for i in range(start, start + shingle_size)
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > shingle_count, bitorder="little").tobytes()


def _link_near_duplicates(
    nodes_df: DataFrame, radius: int, config: PartitioningConfig
) -> DataFrame:
    """Return materialized edges from each non-root node to the smallest node in its component.

    Expects distinct (fingerprint, node) rows. Comparisons run per tile, which is either a small
    bucket or a (low, high) pair of slices from a skewed bucket.
    """
    num_nodes = nodes_df.count()
    masks = array_literal(
        build_table_masks(num_nodes, radius, config.bucket_size), "array<long>"
    )
    entries_df = nodes_df.select("fingerprint", "node", F.explode(masks).alias("mask"))
    entries_df = entries_df.withColumn(
        "bucket", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    slice_count_expr = F.ceil(F.count("*") / config.slice_size).alias("slices")
    buckets_df = entries_df.groupBy("mask", "bucket").agg(slice_count_expr)

    with materialized(buckets_df.filter("slices > 1")) as skewed_buckets_df:
        hinted_buckets_df = with_join_hint(
            skewed_buckets_df, skewed_buckets_df.count() * ID_BYTES
        )
        num_slices = F.coalesce("slices", F.lit(1))
        tiles_df = (
            entries_df.join(hinted_buckets_df, ["mask", "bucket"], "left")
            .withColumn("slice", tasks.shard_by_hash(num_slices, "fingerprint"))
            .withColumn("partner", F.explode(F.sequence(F.lit(0), num_slices - 1)))
            .withColumn("low", F.least("slice", "partner"))
            .withColumn("high", F.greatest("slice", "partner"))
        )
        cell_id = tasks.shard_by_hash(
            tasks.shard_count(num_nodes, config.cell_size), "bucket"
        )
        cells_df = tiles_df.select(
            "fingerprint",
            "node",
            "mask",
            "slice",
            "low",
            "high",
            F.when(F.col("slices").isNull(), cell_id)
            .otherwise(F.col("bucket"))
            .alias("cell"),
        )
        compare_cell = partial(_compare_cell, radius=radius)
        edges_df = tasks.apply_per_group(
            cells_df, ["mask", "cell", "low", "high"], compare_cell, EDGE_SCHEMA
        )
        return find_connected_components(edges_df, config.links_per_task)


def _compare_cell(cell: pa.Table, radius: int) -> pa.Table:
    """Return a spanning forest of the near-duplicate pairs in a cell's tiles.

    The output always has fewer edges than the cell has rows.
    """
    mask, low, high = (cell[name][0].as_py() for name in ("mask", "low", "high"))
    fingerprints = cell["fingerprint"].to_numpy()
    slice_ids = cell["slice"].to_numpy()
    order = np.lexsort((slice_ids, fingerprints & mask))
    fingerprints = fingerprints[order]
    is_high = slice_ids[order] == high
    # Bucket k's low slice gets sort key 2k, and the high slice that follows it gets 2k + 1.
    sort_keys = 2 * np.unique(fingerprints & mask, return_inverse=True)[1] + is_high
    stops = np.searchsorted(sort_keys, sort_keys | 1, "right")
    starts = (
        np.arange(len(cell)) + 1
        if low == high
        else np.searchsorted(sort_keys, sort_keys, "right")
    )

    union_find = UnionFind(cell["node"].to_numpy()[order])
    non_key_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
    unsigned = fingerprints.view(np.uint64)
    for pairs in find_pairs_within_radius(
        unsigned, starts, stops, radius, non_key_bits
    ):
        union_find.join(*pairs)
    return union_find.stars()
