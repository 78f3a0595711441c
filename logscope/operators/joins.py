"""Null-safe joins, and joins of incoming batches against much larger stored tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 * 2**20
RANGE_SLICES = 64
MAX_LISTED_VALUES = 1000


def with_join_hint(
    table: DataFrame, size_in_bytes: int, otherwise: str = "merge"
) -> DataFrame:
    """Hint a broadcast join if the table's measured size allows it, or else a shuffle join."""
    return table.hint("broadcast" if size_in_bytes <= BROADCAST_BYTES else otherwise)


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's join keys."""
    aliases = {key: f"_right_{key}" for key in join_keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def build_value_filter(rows: DataFrame, name: str) -> Column:
    """Build a predicate that matches at least the values present in a low-cardinality column.

    When pushed down to a Parquet scan, it skips row groups that cannot match any input row.
    """
    values = [
        value for (value,) in rows.select(name).distinct().take(MAX_LISTED_VALUES + 1)
    ]
    if len(values) > MAX_LISTED_VALUES:
        return F.lit(True)
    return (
        F.col(name).isin([value for value in values if value is not None])
        | F.col(name).isNull()
    )


def build_range_filter(rows: DataFrame, name: str) -> Column:
    """Like build_value_filter, but for a high-cardinality, non-null integer column.

    Uses multiple ranges so that a single old outlier does not force a scan of all later values.
    """
    low, high = rows.agg(F.min(name), F.max(name)).first()
    if low is None:
        return F.lit(False)
    width = max((high - low) / RANGE_SLICES, 1.0)
    slices_df = rows.groupBy(F.floor((F.col(name) - float(low)) / width)).agg(
        F.min(name), F.max(name)
    )
    ranges, next_index = [], None
    for slice_index, start, end in sorted(slices_df.collect()):
        ranges.append((ranges.pop()[0] if slice_index == next_index else start, end))
        next_index = slice_index + 1
    return F.expr(
        " OR ".join(f"{name} >= {start} AND {name} <= {end}" for start, end in ranges)
    )


def unseen(
    rows: DataFrame, stored: DataFrame | None, key: str, has_repeats: bool = True
) -> DataFrame:
    """Deduplicate rows by an integer key and drop those already in the stored table, if any.

    Only the stored key column is scanned, pruned to the incoming key ranges. A semi join narrows
    it first, because Spark can broadcast a small incoming batch there but not in the anti join.
    """
    deduped_df = rows.dropDuplicates([key]) if has_repeats else rows
    if stored is None:
        return deduped_df
    candidate_keys_df = stored.select(key).filter(build_range_filter(rows, key))
    existing_keys_df = candidate_keys_df.join(
        rows.select(key).distinct(), key, "left_semi"
    )
    return deduped_df.join(existing_keys_df, key, "left_anti")
