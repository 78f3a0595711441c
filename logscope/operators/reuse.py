"""Materialization and caching helpers that avoid recomputing intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.folders import create_work_folder, release_work_folder

_scratch_dirs_by_scan: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and return a scan of it.

    The data survives executor loss, and downstream reads benefit from column pruning.
    """
    spark = rows.sparkSession
    scratch_dir = create_work_folder(spark, "step")
    rows.write.mode("append").parquet(scratch_dir)
    materialized_df = spark.read.schema(rows.schema).parquet(scratch_dir)
    _scratch_dirs_by_scan[materialized_df] = scratch_dir
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Release the scratch storage of materialized DataFrames. Call only after their last action."""
    for df in dfs:
        if scratch_dir := _scratch_dirs_by_scan.pop(df, None):
            release_work_folder(df.sparkSession, scratch_dir)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized copy of a DataFrame and release it on exit, even on error."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in memory or on disk and unpersist it on exit, even on error."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def prevent_inlining(rows: DataFrame, name: str) -> DataFrame:
    """Prevent the optimizer from inlining an expensive column expression into downstream filters.

    Predicate pushdown substitutes a column's definition for every reference in a filter, so the
    expression would be evaluated once per reference. A generator acts as an optimization barrier.
    """
    return rows.withColumn(name, F.expr(f"explode(array({name}))"))
