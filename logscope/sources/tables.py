"""Read tables from a data folder, each stored as a Parquet file or folder named NAME.parquet."""

from pyspark.sql import DataFrame, SparkSession

from logscope.sources.prepare import parse_logs

FILES_PER_BATCH = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without transforming it."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_logs(spark: SparkSession, data_dir: str, name: str = "web_logs") -> DataFrame:
    """Read and parse a log table."""
    return parse_logs(read_table(spark, data_dir, name))


def stream_parquet(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream a Parquet file or a growing folder, which must already contain at least one file."""
    # The file stream source rejects a single file path but accepts a glob that matches it.
    parent, slash, name = path.rstrip("/").rpartition("/")
    pattern = f"{parent}{slash}{{{name}}}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, including files added later."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet")


def stream_logs(
    spark: SparkSession, data_dir: str, name: str = "web_logs"
) -> DataFrame:
    """Read and parse a log table as a stream."""
    return parse_logs(stream_table(spark, data_dir, name))
