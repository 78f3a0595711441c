"""Compute digests of formatted conversations for validation against the source data."""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from logscope.llm.chat.template import ChatTemplate
from logscope.llm.common import tasks

SORT_COLUMNS = ("conv_id", "section", "part")
DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, "
    "loss_chars long, loss_sha256 string, formatted_chars long"
)


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one digest row per conversation from format_conversations' text and loss mask alone.

    turns_sha256 hashes each parsed turn's role and text, each followed by a newline. loss_chars and
    loss_sha256 cover the unescaped text in the loss spans. Partial digests cannot be merged, so the
    rows of a split conversation are streamed through the hash in order.
    """
    split_df = formatted.filter("NOT is_whole").repartition("conv_id")
    digest_fn = partial(_compute_digests, template=template)
    whole_digests, split_digests = (
        tasks.map_partition_rows(
            df.select("conv_id", "text", "loss_spans"), digest_fn, DIGEST_SCHEMA
        )
        for df in (
            formatted.filter("is_whole"),
            split_df.sortWithinPartitions(*SORT_COLUMNS),
        )
    )
    return whole_digests.union(split_digests)


def _compute_digests(rows: Iterator[tuple], template: ChatTemplate) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = total_chars = 0
        for _, text, spans in parts:
            total_chars += len(text)
            for turn in template.parse(text):
                n_turns += 1
                turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
            for span in spans:
                loss_text = template.unescape(text[span["start"] : span["end"]])
                loss_chars += len(loss_text)
                loss_hash.update(loss_text.encode())
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), total_chars
