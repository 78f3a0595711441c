"""Format a DataFrame of turns into one training text and loss mask per conversation."""

from collections.abc import Collection, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.errors import require_columns
from logscope.llm.chat.template import ChatTemplate
from logscope.llm.common import tasks

FORMATTED_SCHEMA = (
    "conv_id long, section long, part int, is_whole boolean, text string, "
    "loss_spans array<struct<start int, end int>>"
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
    turns_per_section: int = 4096,
    part_chars: int = 2**22,
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows as conversations with FORMATTED_SCHEMA.

    Loss spans are code point ranges covering the turn bodies of trained_roles. A conversation is
    normally one row, flagged is_whole. To avoid overloading a task, long conversations are split
    into sections by turn number, and each section starts a new part after part_chars characters.
    Concatenating the rows in (section, part) order reconstructs the conversation.

    Null roles and texts are treated as empty, and null turn numbers sort first. Rows with duplicate
    turn numbers are all kept, ordered by role and text. Null conv_ids form one conversation.
    """
    require_columns(turns, "conv_id", "turn", "role", "text")
    section = F.floor(F.greatest("turn", F.lit(0)) / turns_per_section)
    rows = turns.select(
        F.col("conv_id").cast("long"),
        section.alias("section"),
        "turn",
        tasks.sanitize_text("role").alias("role"),
        tasks.sanitize_text().alias("text"),
    )
    # A sentinel row with a null role in section 0 marks a conversation as having more sections.
    sentinels = (
        rows.filter("section > 0")
        .select("conv_id", F.lit(0).alias("section"))
        .distinct()
    )
    sorted_df = (
        rows.unionByName(sentinels, allowMissingColumns=True)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
    )
    render = partial(
        _join_turns, template=template, trained_roles=trained_roles, limit=part_chars
    )
    return tasks.map_partition_rows(sorted_df.drop("turn"), render, FORMATTED_SCHEMA)


def _join_turns(
    rows: Iterator[tuple],
    template: ChatTemplate,
    trained_roles: Collection[str],
    limit: int,
) -> Iterator[tuple]:
    for (conv_id, section), turns in groupby(rows, itemgetter(0, 1)):
        part, buffer, spans, length = 0, [], [], 0
        is_only_section = section == 0
        for *_, role, text in turns:
            if role is None:
                is_only_section = False
                continue
            if length >= limit:
                yield conv_id, section, part, False, "".join(buffer), spans
                part, buffer, spans, length = part + 1, [], [], 0
            rendered, turn = template.render(role, text)
            if role in trained_roles:
                spans.append((length + turn.start, length + turn.end))
            buffer.append(rendered)
            length += len(rendered)
        if buffer:
            yield conv_id, section, part, is_only_section and part == 0, "".join(
                buffer
            ), spans
