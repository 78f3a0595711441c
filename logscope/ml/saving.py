"""Save and load model parameters together with the path index they depend on."""

import json

from pyspark.sql import SparkSession

from logscope import folders
from logscope.errors import InputError
from logscope.ml.path_index import PathIndex
from logscope.sources.batches import BatchStore


def save_model(
    folder: str, model_type: str, path_index: PathIndex, parameters: dict
) -> None:
    """Save a new model version, which becomes current only once it is fully written."""
    spark = path_index.table.sparkSession
    with BatchStore(spark, folder).new_batch() as version_dir:
        path_index.table.write.parquet(f"{version_dir}/path_index")
        folders.write_text(
            spark, f"{version_dir}/{model_type}.json", json.dumps(parameters)
        )


def load_model(
    spark: SparkSession, folder: str, model_type: str
) -> tuple[PathIndex, dict]:
    """Load the path index and parameters of the current model version."""
    version_dir = BatchStore(spark, folder).latest()
    if version_dir is None or not folders.exists(
        spark, f"{version_dir}/{model_type}.json"
    ):
        raise InputError(f"there is no saved {model_type} in {folder}")
    path_index = PathIndex(
        spark.read.schema(PathIndex.SCHEMA).parquet(f"{version_dir}/path_index")
    )
    return path_index, json.loads(
        folders.read_text(spark, f"{version_dir}/{model_type}.json")
    )
