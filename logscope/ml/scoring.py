"""Write and read the table of scored requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logscope.errors import require_columns
from logscope.ml.error_model import ErrorModel
from logscope.ml.labels import with_label
from logscope.sources.partitioned import with_isolated_append, read_dataset
from logscope.sources.seen_ids import requests_to_append

SCHEMA = "log_id bigint, label double, path_index double, probability double, prediction double"


def store_scores(model: ErrorModel, logs: DataFrame, folder: str) -> None:
    """Score and append requests that are not yet in the table, deduplicated by log_id."""
    require_columns(logs, "log_id")
    with requests_to_append(logs, folder) as new_logs:
        scored_df = model.score(with_label(new_logs)).select(
            StructType.fromDDL(SCHEMA).names
        )
        with_isolated_append(scored_df.sortWithinPartitions("log_id").write).parquet(
            folder
        )


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read all scored requests. probability and prediction are null if a feature was missing."""
    return read_dataset(spark, folder, SCHEMA)
