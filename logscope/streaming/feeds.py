"""Store or score each request of an at-least-once web log feed exactly once.

Duplicates can arrive arbitrarily far apart, so a watermark cannot safely expire ids. Instead, the
output table and its id index serve as deduplication state: each batch appends only new requests.
This also makes replayed or partial batches safe and lets a stream extend a bulk-loaded table.
"""

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logscope.ingest.status_store import merge_delivery
from logscope.ml.error_model import ErrorModel
from logscope.ml.scoring import store_scores
from logscope.operators.reuse import cached
from logscope.streaming.running import start_stream


def start_status_store(
    logs: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append parsed requests to the status-partitioned dataset in the folder."""
    return _start(
        logs, lambda batch_df: merge_delivery(batch_df, folder), folder, interval
    )


def start_scoring(
    logs: DataFrame, model_folder: str, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Score parsed requests with a saved model and append them to the table in the folder."""
    model = ErrorModel.load(logs.sparkSession, model_folder)
    return _start(
        logs, lambda batch_df: store_scores(model, batch_df, folder), folder, interval
    )


def _start(
    logs: DataFrame,
    write_batch: Callable[[DataFrame], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicating against the table scans a batch several times. Skip caching the first
        # batch: it contains the entire backlog, and the table usually does not exist yet.
        with cached(batch_df) if batch_id else nullcontext():
            write_batch(batch_df)

    return start_stream(logs, process_batch, folder, interval)
