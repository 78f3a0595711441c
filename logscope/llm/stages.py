"""Run corpus pipeline stages with checkpoints, so an interruption loses at most one stage."""

import hashlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope import folders
from logscope.errors import InputError
from logscope.sources.batches import BatchStore
from logscope.sources.tables import read_table

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


class StoredStage(NamedTuple):
    """A completed stage whose output is stored as a plain Parquet directory."""

    name: str
    path: str
    rows: int


def run_resumably(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, checkpoint_dir: str
) -> list[StoredStage]:
    """Run the stages on the documents in data_dir, skipping those already checkpointed.

    Never deletes data. Raises InputError if checkpoint_dir was initialized with different stages or
    document files, or is non-empty and has no marker. Changes to other tables are not detected.
    """
    docs = read_table(spark, data_dir, "documents")
    _ensure_signature_marker(spark, checkpoint_dir, _compute_signature(docs, stages))
    store = BatchStore(spark, checkpoint_dir)
    completed_stages = []
    for index, (name, stage) in enumerate(stages):
        if index not in store.committed():
            with store.new_batch(index) as attempt_dir:
                stage(spark, docs, data_dir).write.parquet(f"{attempt_dir}/{name}")
        path = f"{store.committed()[index]}/{name}"
        docs = spark.read.parquet(path)
        completed_stages.append(StoredStage(name, path, docs.count()))
    return completed_stages


def _compute_signature(docs: DataFrame, stages: Sequence[Stage]) -> str:
    """Hash the stage names and each input file's name, size and mtime without reading the text."""
    metadata_columns = (
        f"_metadata.file_{field}" for field in ("name", "size", "modification_time")
    )
    hashes = docs.select(F.xxhash64(*metadata_columns).alias("hash")).distinct()
    (files_hash,) = hashes.agg(F.bit_xor("hash")).first()
    return hashlib.sha256(
        repr([files_hash, *(name for name, _ in stages)]).encode()
    ).hexdigest()


def _ensure_signature_marker(
    spark: SparkSession, checkpoint_dir: str, signature: str
) -> None:
    marker = f"_input-{signature}"
    names = folders.list_names(spark, checkpoint_dir)
    if not names:
        folders.write_text(spark, f"{checkpoint_dir}/{marker}")
    elif marker not in names:
        raise InputError(
            f"{checkpoint_dir} was not begun with these documents and stages; name a new one"
        )
