"""Embed small driver-side tables of metrics or settings in the query plan as literals."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.functions.constants import struct_array_literal


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from literals. Unlike createDataFrame, it needs no Python workers."""
    return spark.range(0, 1, 1, 1).select(F.inline(struct_array_literal(rows, schema)))


def cross_join_settings(
    df: DataFrame, settings: Iterable[Sequence], schema: str
) -> DataFrame:
    """Cross join a DataFrame with the settings, so a single aggregation can evaluate them all.

    The values are passed to Spark's generated code as data, so an iterative job compiles it only
    once. Inlined numeric literals would generate new code on every iteration.
    """
    return df.select("*", F.inline(struct_array_literal(settings, schema)))
