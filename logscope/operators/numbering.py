"""Assign a global row index in a given order without shuffling to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.functions.constants import array_literal
from logscope.operators.reuse import materialize

# monotonically_increasing_id stores the row's offset within its partition in this many low bits.
ROW_OFFSET_BITS = 33


def with_row_index(
    df: DataFrame, name: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a zero-based row index in the given sort order.

    Rows are range-partitioned, sorted and materialized with their partition ID and row offset, so
    task retries cannot change the index. Only one row count per partition is collected.
    """
    monotonic_id = F.col("_serial")
    partition_id = F.shiftright(monotonic_id, ROW_OFFSET_BITS).cast("int")
    row_offset = monotonic_id.bitwiseAND(2**ROW_OFFSET_BITS - 1)
    sorted_df = df.orderBy(*order_by).withColumn(
        "_serial", F.monotonically_increasing_id()
    )
    materialized_df = materialize(sorted_df)
    counts = dict(materialized_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=0
    )
    partition_offset = F.get(
        array_literal(list(offsets), "array<bigint>"), partition_id
    )
    return materialized_df.withColumn(name, partition_offset + row_offset).drop(
        "_serial"
    )
