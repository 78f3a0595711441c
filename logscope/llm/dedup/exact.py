"""Exact deduplication that compares full texts only for candidate duplicates.

Each partition counts its document fingerprints in counting quotient filters, one per shard of the
fingerprint space. The filters are merged by shard, and documents whose fingerprint occurs more than
once are then compared byte for byte.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.errors import InputError, require_columns, assert_rows
from logscope.llm.common import tasks
from logscope.llm.common.joins import (
    skew_aware_left_join,
    filter_by_ids,
    filter_kept_documents,
)
from logscope.llm.common.ragged import run_starts
from logscope.llm.dedup.quotient_filter import CountingQuotientFilter
from logscope.operators.reuse import materialize, materialized

MAX_FINGERPRINT_BITS = 60
FINGERPRINTS_PER_SHARD = 500_000


def text_digest(text: Column) -> Column:
    """Return the hex SHA-256 digest of a non-null text column after ASCII lowercasing."""
    return tasks.per_value(_compute_digests, "string", text)


def find_exact_duplicates(
    docs: DataFrame,
    fingerprint_bits: int = MAX_FINGERPRINT_BITS,
    fingerprints_per_shard: int = FINGERPRINTS_PER_SHARD,
) -> DataFrame:
    """Group (doc_id, text) rows whose texts are identical after ASCII lowercasing.

    Returns doc_id, keep_id (the group's largest doc_id), group_size, kept and text_sha256 (of the
    lowercased text) for every row. Null and empty texts form one group. Duplicate rows each count
    towards group_size and get the same result. A row with a null doc_id is kept only if every
    doc_id in its group is null.

    The tuning parameters affect only performance: shorter fingerprints produce more candidates.
    """
    require_columns(docs, "doc_id", "text")
    if not 1 <= fingerprint_bits <= MAX_FINGERPRINT_BITS:
        raise InputError(f"fingerprint_bits must be from 1 to {MAX_FINGERPRINT_BITS}")
    docs = docs.select("doc_id", "text")
    digest_prefix = F.conv(
        F.substring("text_sha256", 1, MAX_FINGERPRINT_BITS // 4), 16, 10
    ).cast("long")
    digest = text_digest(F.coalesce("text", F.lit("")))
    digests_df = materialize(docs.select("doc_id", digest.alias("text_sha256")))
    fingerprint = F.shiftright(digest_prefix, MAX_FINGERPRINT_BITS - fingerprint_bits)
    fingerprints_df = digests_df.select("doc_id", fingerprint.alias("fingerprint"))

    counts_df = _find_duplicate_fingerprints(
        fingerprints_df, fingerprint_bits, fingerprints_per_shard
    )
    with materialized(counts_df) as duplicates_df:
        candidates_df = skew_aware_left_join(
            fingerprints_df, duplicates_df, "fingerprint", "count"
        ).filter("count > 1")
        groups_df = materialize(
            _verify_candidates(filter_by_ids(docs, candidates_df, "left_semi"))
        )

    keep_id = F.coalesce("keep_id", "doc_id")
    return skew_aware_left_join(
        digests_df, groups_df, "text_sha256", "group_size"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return documents kept by find_exact_duplicates, with all columns and no duplicate rows."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def _find_duplicate_fingerprints(
    fingerprints_df: DataFrame, bits: int, shard_size: int
) -> DataFrame:
    """Return each fingerprint that occurs more than once, with its count."""
    num_shards = tasks.shard_count(fingerprints_df.count(), shard_size)
    build_filters = partial(
        _build_filters, bits=bits, shards=num_shards, capacity=shard_size
    )
    filters_df = tasks.map_partition_batches(
        fingerprints_df.select("fingerprint"),
        build_filters,
        "shard long, filter binary",
    )
    return tasks.apply_per_group(
        filters_df, ["shard"], _merge_filters, "fingerprint long, count long"
    )


def _build_filters(
    batches: tasks.Batches, bits: int, shards: int, capacity: int
) -> tasks.Batches:
    """Build a partition's per-shard filters, flushing when the buffer reaches `capacity` rows."""
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        if sum(map(len, buffer)) >= capacity:
            yield _build_shard_filters(np.concatenate(buffer), bits, shards)
            buffer = []
    if buffer:
        yield _build_shard_filters(np.concatenate(buffer), bits, shards)


def _build_shard_filters(
    fingerprints: np.ndarray, bits: int, shards: int
) -> pa.RecordBatch:
    fingerprints = fingerprints[np.argsort(fingerprints % shards)]
    starts = run_starts(fingerprints % shards)
    filters = [
        CountingQuotientFilter.of(shard_fingerprints, bits).to_bytes()
        for shard_fingerprints in np.split(fingerprints, starts)[1:]
    ]
    return pa.record_batch(
        {
            "shard": fingerprints[starts] % shards,
            "filter": pa.array(filters, pa.binary()),
        }
    )


def _merge_filters(shard: pa.Table) -> pa.Table:
    filters = map(CountingQuotientFilter.from_bytes, shard["filter"].to_pylist())
    fingerprints, counts = CountingQuotientFilter.merge(filters).items()
    return pa.table(
        {"fingerprint": fingerprints[counts > 1], "count": counts[counts > 1]}
    )


def _verify_candidates(candidates_df: DataFrame) -> DataFrame:
    """Group candidates whose normalized texts are byte-for-byte equal.

    Each task shuffles each distinct text only once. The query fails on a SHA-256 collision between
    groups, so the digest is safe to use as the group key.
    """
    text = F.coalesce("text", F.lit(""))
    normalized = tasks.per_value(_normalize, "bytes binary, sha256 string", text)
    groups_df = (
        candidates_df.select("doc_id", normalized.alias("normal"))
        .groupBy(F.col("normal.sha256").alias("text_sha256"), "normal.bytes")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .drop("bytes")
        .withColumn("namesakes", F.count("*").over(Window.partitionBy("text_sha256")))
    )
    collision_message = F.concat(
        F.lit("different texts have the SHA-256 digest "), "text_sha256"
    )
    return assert_rows(groups_df, F.col("namesakes") == 1, collision_message).drop(
        "namesakes"
    )


def _compute_digests(texts: pa.Array) -> pa.Array:
    return _normalize(texts).field("sha256")


def _normalize(texts: pa.Array) -> pa.StructArray:
    lowercased = pc.ascii_lower(texts).cast(pa.binary())
    digests = pa.array(
        [hashlib.sha256(text).hexdigest() for text in lowercased.to_pylist()]
    )
    return pa.StructArray.from_arrays([lowercased, digests], ["bytes", "sha256"])
