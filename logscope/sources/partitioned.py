"""Read and write Hive-style partitioned Parquet datasets. Concurrent writers are not supported."""

import secrets

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logscope import folders
from logscope.errors import require_columns


def with_isolated_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure the writer to append through its own staging folder.

    By default, jobs share a staging folder and commit everything in it. A retry would also commit
    the output of a killed job's completed tasks, duplicating rows.
    """
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def append_partitioned_dataset(
    df: DataFrame, folder: str, partition_column: str
) -> None:
    """Append rows to the dataset in the folder, creating it if needed."""
    with_isolated_append(_partitioned_writer(df, partition_column)).parquet(folder)


def overwrite_partitioned_dataset(
    df: DataFrame, folder: str, partition_column: str
) -> None:
    """Overwrite the entire dataset in the folder, retaining no previous version.

    The old dataset is deleted only after the new one is written, and only if this application
    wrote it. Any other data in the folder raises InputError, so a mistyped path loses no data.
    """
    writer = _partitioned_writer(df, partition_column)
    with folders.publication(df.sparkSession, folder) as staging:
        writer.parquet(staging)


def read_dataset(
    spark: SparkSession, folder: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the full dataset. A schema skips inference and is required if it may be empty."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(folder)


def read_if_present(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame | None:
    """Read the full dataset, or return None if no rows have been written yet."""
    return (
        read_dataset(spark, folder, schema)
        if folders.list_visible_names(spark, folder)
        else None
    )


def read_partition(
    spark: SparkSession,
    folder: str,
    partition_column: str,
    value: object,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read the partition for a value, which may be None. All other partitions are pruned."""
    return read_dataset(spark, folder, schema).filter(
        F.col(partition_column).eqNullSafe(value)
    )


def _partitioned_writer(df: DataFrame, partition_column: str) -> DataFrameWriter:
    """Build a partitioned writer that does not shuffle, so hot keys cannot cause skew.

    Each task writes one file per value. For a high-cardinality column, rebalance by it first.
    """
    require_columns(df, partition_column)
    return df.write.partitionBy(partition_column)
