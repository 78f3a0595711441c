"""Helpers for starting foreachBatch streaming queries."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logscope import folders
from logscope.errors import InputError
from logscope.session import session_settings
from logscope.sources.batches import BatchStore, KeyedTable

CHECKPOINT_DIR = "_checkpoint"

# RocksDB keeps state on disk rather than on the heap; changelog checkpoints store only deltas.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    rows: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls on_batch with each micro-batch's new or updated rows and batch ID.

    The checkpoint is stored under folder. The last batch may be replayed after a restart, so
    on_batch must be idempotent. With a trigger interval such as "30 seconds" the query runs until
    stopped; without one it processes the available data and terminates.
    """
    spark = rows.sparkSession
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = (
        rows.writeStream.outputMode("update").foreachBatch(on_batch).trigger(**trigger)
    )
    defaults = {
        key: value
        for key, value in STATE_STORE_CONF.items()
        if not spark.conf.get(key, None)
    }
    with session_settings(spark, defaults):
        return writer.option("checkpointLocation", f"{folder}/{CHECKPOINT_DIR}").start()


def start_upserts(
    updates: DataFrame,
    table: KeyedTable,
    interval: str | None = None,
    upsert_fn: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Stream updates into a table, with exactly one upsert per micro-batch.

    Rows are upserted unchanged by default; pass upsert_fn to derive other changes from them. Raises
    InputError if the table was written under another checkpoint, whose batch IDs no longer apply.
    """
    batches, upsert_fn = table.batches, upsert_fn or table.upsert
    if batches.committed() and not _has_checkpoint_marker(batches):
        raise _checkpoint_mismatch_error(batches)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with batches.listed_once():
            if batch_id == batches.next_number() - 1:
                # Already committed, but Spark only rebuilds its state if every row is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            if batch_id != batches.next_number():
                raise _checkpoint_mismatch_error(batches)
            if batch_id == 0 and not _has_checkpoint_marker(batches):
                folders.write_bytes(
                    batches.spark, _checkpoint_marker_path(batches), b""
                )
            upsert_fn(batch_df)

    return start_stream(updates, process_batch, batches.root, interval)


def _has_checkpoint_marker(batches: BatchStore) -> bool:
    marker_path = _checkpoint_marker_path(batches)
    return marker_path is not None and folders.exists(batches.spark, marker_path)


def _checkpoint_marker_path(batches: BatchStore) -> str | None:
    """Return the marker path linking a table to its checkpoint, or None without a checkpoint."""
    metadata_path = f"{batches.root}/{CHECKPOINT_DIR}/metadata"
    if not folders.exists(batches.spark, metadata_path):
        return None
    return f"{batches.root}/_stream-{json.loads(folders.read_text(batches.spark, metadata_path))['id']}"


def _checkpoint_mismatch_error(batches: BatchStore) -> InputError:
    return InputError(
        f"the table in {batches.root} does not belong to its checkpoint; "
        "restore the two together, or stream into a new folder"
    )
