"""Assign values to buckets using sorted boundaries of any orderable type.

The binary search is unrolled into one projection per step, which keeps it inside generated code.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from logscope.functions.constants import array_literal
from logscope.operators.reuse import prevent_inlining


def with_bucket(
    df: DataFrame, bucket_col: str, value_col: str, boundaries: Sequence
) -> DataFrame:
    """Add a bucket index: the number of literal boundaries less than or equal to value_col.

    Each search step embeds only the boundaries it can compare, so each appears once in the plan.
    """
    array_type = ArrayType(df.schema[value_col].dataType)

    def get_pivot(stride: int) -> Column:
        return F.get(
            array_literal(boundaries[stride - 1 :: 2 * stride], array_type),
            F.col(bucket_col),
        )

    return _binary_search(df, bucket_col, value_col, len(boundaries), get_pivot)


def with_bucket_from_array(
    df: DataFrame,
    bucket_col: str,
    value_col: str,
    boundaries_col: str,
    max_boundaries: int,
) -> DataFrame:
    """Like with_bucket, but read up to max_boundaries boundaries per row from an array column."""

    def get_pivot(stride: int) -> Column:
        return F.expr(f"get({boundaries_col}, (2 * {bucket_col} + 1) * {stride} - 1)")

    return _binary_search(df, bucket_col, value_col, max_boundaries, get_pivot)


def _binary_search(
    df: DataFrame,
    bucket_col: str,
    value_col: str,
    max_boundaries: int,
    get_pivot: Callable[[int], Column],
) -> DataFrame:
    """Build the bucket index one bit per step, setting the bit when value >= pivot."""
    value = F.col(value_col)
    lower = F.expr(f"2 * {bucket_col}")
    upper = F.expr(f"2 * {bucket_col} + 1")
    df = df.withColumn(bucket_col, F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        df = df.withColumn(
            bucket_col, F.when(get_pivot(2**bit) <= value, upper).otherwise(lower)
        )
    return prevent_inlining(df, bucket_col)
