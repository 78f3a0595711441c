"""Enrich a large, skewed table from a lookup table that may be too large to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.operators.joins import BROADCAST_BYTES

# Hash table overhead per entry, excluding the key string.
ENTRY_OVERHEAD_BYTES = 64


class Lookup:
    """A materialized lookup table with one row per string key, and its measured size.

    The count column holds each key's frequency. The value column must be numeric and non-null.
    """

    def __init__(self, table: DataFrame, key: str, value: str):
        self._table = table
        self._key = key
        self._value = value
        self._entry_bytes = F.octet_length(key) + ENTRY_OVERHEAD_BYTES
        totals = table.agg(
            F.count("*"), F.sum(self._entry_bytes), F.sum("count")
        ).first()
        self.entries, self._size_in_bytes, self._uses = (total or 0 for total in totals)

    def attach(
        self, df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Left-join the value column onto df. Null or unmatched keys get null."""
        if self._size_in_bytes <= broadcast_bytes:
            joined_df = self._join(df, F.broadcast(self._table))
        else:
            joined_df = self._join_in_two_parts(df, broadcast_bytes)
        return joined_df.select(*df.columns, self._value)

    def _join_in_two_parts(self, df: DataFrame, broadcast_bytes: int) -> DataFrame:
        """Broadcast-join the hot keys and sort-merge join the rest.

        A key is hot if its relative frequency is at least its fraction of the broadcast limit.
        Together these entries fit within the limit, and no hot key remains to skew the shuffle.
        """
        is_hot = F.col("count") / self._uses >= self._entry_bytes / broadcast_bytes
        broadcast_joined_df = self._join(df, F.broadcast(self._table.filter(is_hot)))
        is_resolved = F.col(self._value).isNotNull() | F.col(self._key).isNull()
        unmatched_df = broadcast_joined_df.filter(~is_resolved).drop(self._value)
        merge_joined_df = self._join(
            unmatched_df, self._table.filter(~is_hot).hint("merge")
        )
        return broadcast_joined_df.filter(is_resolved).unionByName(merge_joined_df)

    def _join(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return df.join(lookup_df.select(self._key, self._value), self._key, "left")
