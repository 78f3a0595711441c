"""Plan densely packed training sequences, each with mixed sources and no duplicate content.

Documents are split into pieces, which are sharded by a hash of their identifying columns so that a
hot source or cluster does not cause skew. Each shard is packed using best-fit decreasing. Planning
shuffles only token counts; materializing the sequences also shuffles the tokens, once.
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.errors import InputError, require_columns
from logscope.llm.bpe.tokenizer import Tokenizer
from logscope.llm.common import tasks
from logscope.llm.common.ragged import lengths_to_offsets, run_starts
from logscope.llm.dedup.exact import text_digest
from logscope.llm.packing.best_fit import BestFitPacker
from logscope.operators.reuse import materialize

PLAN_SCHEMA = (
    "doc_id long, first_token long, n_tokens long, source string, cluster string, "
    "sequence_id long, offset long"
)
SEQUENCE_SCHEMA = (
    "sequence_id long, ids array<int>, "
    "pieces array<struct<doc_id long, first_token long, n_tokens long>>"
)
PIECE_COLUMNS = ("doc_id", "first_token", "n_tokens", "source", "cluster")
SEQUENCES_PER_SHARD = 2**32


@dataclass(frozen=True)
class PackingRules:
    """Sequence packing constraints. Larger shards pack slightly tighter but use more memory.

    Raise max_per_source for short documents from few sources, or sequences will be underfilled.
    """

    capacity: int = 2048
    max_per_source: int = 2
    pieces_per_shard: int = 20_000

    def __post_init__(self):
        if min(self.capacity, self.max_per_source, self.pieces_per_shard) < 1:
            raise InputError("all packing settings must be positive")


def pack_sequences(items: DataFrame, rules: PackingRules = PackingRules()) -> DataFrame:
    """Assign every token of the (doc_id, n_tokens, source, cluster) rows to exactly one sequence.

    Only documents that exceed the capacity are split, into full-length pieces and a remainder. The
    result has one PLAN_SCHEMA row per piece. A sequence holds at most one piece per duplicate
    cluster and max_per_source pieces per source; a null source or cluster never conflicts.
    A row whose n_tokens is null or below 1 produces one empty piece with a null sequence_id and
    offset. Duplicate rows are packed separately. The plan is deterministic and independent of the
    input partitioning.
    """
    require_columns(items, "doc_id", "n_tokens", "source", "cluster")
    sharded_pieces = _split_and_shard(
        items.select("doc_id", "n_tokens", "source", "cluster"), rules
    )
    return tasks.apply_per_group(
        sharded_pieces, ["shard"], partial(_pack_shard, rules=rules), PLAN_SCHEMA
    )


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, rules: PackingRules = PackingRules()
) -> DataFrame:
    """Pack (doc_id, text, source) rows by token count, treating exact duplicates as a cluster."""
    require_columns(docs, "doc_id", "text", "source")
    token_count = tokenizer.token_count()
    cluster = text_digest(tasks.sanitize_text())
    items = docs.select(
        "doc_id", "source", token_count.alias("n_tokens"), cluster.alias("cluster")
    )
    return pack_sequences(items, rules)


def materialize_sequences(
    docs: DataFrame, tokenizer: Tokenizer, rules: PackingRules = PackingRules()
) -> DataFrame:
    """Build the sequences planned by pack_documents as SEQUENCE_SCHEMA rows, with their token ids.

    Sequences are not padded. Pieces are listed in order so that a trainer can mask attention across
    piece boundaries. Null and empty texts have no tokens and are omitted. Each task holds one shard
    in memory: about pieces_per_shard pieces of at most `capacity` tokens each.
    """
    require_columns(docs, "doc_id", "text", "source")
    token_ids = tokenizer.token_ids()
    cluster = text_digest(tasks.sanitize_text())
    items = docs.select(
        "doc_id", "source", token_ids.alias("ids"), cluster.alias("cluster")
    )
    piece_tokens = F.slice("ids", F.col("first_token").cast("int") + 1, rules.capacity)
    # The hash is a sort tiebreaker for pieces that differ only in their tokens.
    payload_cols = F.xxhash64(piece_tokens).alias("ids_hash"), piece_tokens.alias("ids")
    sharded_pieces = _split_and_shard(
        items.withColumn("n_tokens", F.size("ids")), rules, *payload_cols
    )
    return tasks.apply_per_group(
        sharded_pieces,
        ["shard"],
        partial(_materialize_shard, rules=rules),
        SEQUENCE_SCHEMA,
    )


def _split_and_shard(
    items: DataFrame, rules: PackingRules, *payload_cols: Column
) -> DataFrame:
    """Split items into pieces, materialize PIECE_COLUMNS and payload_cols, and assign shards."""
    total_tokens = F.greatest("n_tokens", F.lit(0)).cast("long")
    start_offsets = F.sequence(
        F.lit(0), F.greatest(total_tokens - 1, F.lit(0)), F.lit(rules.capacity)
    )
    pieces = materialize(
        items.withColumn("first_token", F.explode(start_offsets)).select(
            F.col("doc_id").cast("long"),
            "first_token",
            F.least(total_tokens - F.col("first_token"), F.lit(rules.capacity)).alias(
                "n_tokens"
            ),
            F.col("source").cast("string"),
            F.col("cluster").cast("string"),
            *payload_cols,
        )
    )
    num_shards = tasks.shard_count(pieces.count(), rules.pieces_per_shard)
    return pieces.withColumn("shard", tasks.shard_by_hash(num_shards, *PIECE_COLUMNS))


def _materialize_shard(shard: pa.Table, rules: PackingRules) -> pa.Table:
    # Pack row indices instead of token arrays so that the tokens are copied only once.
    metadata = shard.drop_columns("ids").append_column(
        "row", pa.array(np.arange(len(shard)))
    )
    plan = _pack_shard(metadata, rules).filter(pc.field("n_tokens") > 0)
    plan = plan.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
    sequence_ids = plan["sequence_id"].to_numpy()
    piece_offsets = np.append(run_starts(sequence_ids), len(plan)).astype(np.int32)
    token_offsets = lengths_to_offsets(plan["n_tokens"].to_numpy())[
        piece_offsets
    ].astype(np.int32)
    tokens = shard["ids"].take(plan["row"]).combine_chunks().flatten()
    names = ["doc_id", "first_token", "n_tokens"]
    pieces = pa.StructArray.from_arrays(
        [plan[name].combine_chunks() for name in names], names
    )
    sequences = pa.table(
        {
            "sequence_id": sequence_ids[piece_offsets[:-1]],
            "ids": pa.ListArray.from_arrays(token_offsets, tokens),
            "pieces": pa.ListArray.from_arrays(piece_offsets, pieces),
        }
    )
    rows_per_batch = max(1, tasks.SLICE_SIZE // rules.capacity)
    return pa.Table.from_batches(sequences.to_batches(rows_per_batch), sequences.schema)


def _pack_shard(shard: pa.Table, rules: PackingRules) -> pa.Table:
    base_sequence_id = shard["shard"][0].as_py() * SEQUENCES_PER_SHARD
    pieces = shard.drop_columns("shard")
    tiebreakers = [(name, "ascending") for name in pieces.column_names]
    pieces = pieces.sort_by([("n_tokens", "descending"), *tiebreakers])
    packer = BestFitPacker(rules.capacity, rules.max_per_source)
    sequence_ids = []
    offsets = []
    source_bits = _encode_conflict_bits(pieces["source"])
    cluster_bits = _encode_conflict_bits(pieces["cluster"])
    for size, source_bit, cluster_bit in zip(
        pieces["n_tokens"].to_pylist(), source_bits, cluster_bits
    ):
        bin_number, offset = (
            packer.place(size, source_bit, cluster_bit) if size else (None, None)
        )
        sequence_ids.append(base_sequence_id + bin_number if size else None)
        offsets.append(offset)
    plan = pieces.append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
    return plan.append_column("offset", pa.array(offsets, pa.int64()))


def _encode_conflict_bits(column: pa.ChunkedArray) -> list[int]:
    """Encode repeated values as one-bit masks. Null and unique values cannot conflict and get 0."""
    values = column.to_pylist()
    repeated = [
        value
        for value, n in Counter(values).most_common()
        if n > 1 and value is not None
    ]
    bit_by_value = {value: 1 << index for index, value in enumerate(repeated)}
    return [bit_by_value.get(value, 0) for value in values]
