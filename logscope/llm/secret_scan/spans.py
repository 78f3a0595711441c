"""Column expressions for text spans: (start, end) structs in code points, end exclusive.

Indexing into or appending to Spark strings and arrays takes linear time. These expressions
work in blocks to avoid quadratic time on texts with many spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate the value once, however often the body references it, even inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Return (start, end, value) of a capture group for each leftmost non-overlapping match.

    The pattern must not match the empty string, and the group must end where the match ends.
    """

    def to_spans(values: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(pattern), 0) if group else values
        gaps = F.split(text, pattern)
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = _running_totals(F.slice(strides, 1, F.size(values)))
        spans = F.zip_with(values, ends, _span_ending_at)
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), group), to_spans)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by start."""

    def sort_bounds(input_spans: Column) -> Column:
        return F.struct(
            *(F.sort_array(input_spans[name]).alias(name) for name in ("start", "end"))
        )

    def merge_bounds(bounds: Column) -> Column:
        starts, ends = bounds["start"], bounds["end"]

        def has_gap_before(index: Column) -> Column:
            return F.coalesce(
                F.get(ends, index - 1) < F.get(starts, index), F.lit(True)
            )

        return F.zip_with(
            F.filter(starts, lambda _, index: has_gap_before(index)),
            F.filter(ends, lambda _, index: has_gap_before(index + 1)),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(let(spans, sort_bounds), merge_bounds)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each group of overlapping or adjacent spans with a single replacement string."""
    # With starts and ends sorted independently, each gap runs from an end to the next start.
    gap_starts = F.array_prepend(F.sort_array(spans["end"]), 0)
    gap_ends = F.array_append(F.sort_array(spans["start"]), F.length(text) + 1)
    gaps = F.filter(
        F.zip_with(
            gap_starts,
            gap_ends,
            lambda low, high: F.struct(low.alias("start"), high.alias("end")),
        ),
        lambda gap, index: (index == 0) | (gap["start"] < gap["end"]),
    )

    def extract_gaps(block: Column) -> Column:
        offset = block[0]["start"]
        block_text = _slice_text(text, offset, F.element_at(block, -1)["end"])
        return let(
            block_text,
            lambda segment: F.transform(
                block,
                lambda gap: _slice_text(
                    segment, gap["start"] - offset, gap["end"] - offset
                ),
            ),
        )

    return F.array_join(
        F.flatten(F.transform(let(gaps, _split_into_blocks), extract_gaps)), replacement
    )


def _span_ending_at(value: Column, end: Column) -> Column:
    return F.struct(
        (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")
    )


def _slice_text(text: Column, start: Column, end: Column) -> Column:
    return F.substring(text, start + 1, end - start)


def _split_into_blocks(values: Column) -> Column:
    block_starts = F.sequence(F.lit(1), F.size(values), F.lit(BLOCK_SIZE))
    return F.transform(block_starts, lambda start: F.slice(values, start, BLOCK_SIZE))


def _running_totals(numbers: Column) -> Column:
    def add_number(acc: Column, number: Column) -> Column:
        return F.concat(acc, F.array(F.element_at(acc, -1) + number))

    def add_block(acc: Column, block: Column) -> Column:
        totals = F.aggregate(block, F.slice(F.element_at(acc, -1), -1, 1), add_number)
        return F.concat(acc, F.array(F.slice(totals, 2, BLOCK_SIZE)))

    zero = F.array(F.array(F.lit(0))).cast("array<array<int>>")
    totals = F.flatten(F.aggregate(let(numbers, _split_into_blocks), zero, add_block))
    return F.filter(totals, lambda _, index: index > 0)
