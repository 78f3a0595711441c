"""Range-partition rows into blocks of roughly equal size, splitting groups where needed.

    sorted rows   a a b b b b b b b b b b b c c d
    blocks        [  0  ] [  1  ] [  2  ] [  3  ]
    boundaries           0       1       2

Boundaries are sampled once and embedded as literals. Block assignment thus depends only on the row
and is deterministic across task retries. The sample affects load balance but never the results.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logscope.functions.constants import array_literal, struct_array_literal
from logscope.operators.buckets import with_bucket

# A task sorts or aggregates one block in memory, using about 100 bytes per row for each operation.
ROWS_PER_BLOCK = 1_000_000
MAX_BLOCKS = 30_000
SAMPLES_PER_BLOCK = 400
MAX_SAMPLES = 1_000_000

KEY, BLOCK = "_key", "_block"
UNSPLIT_BLOCK = -1


@dataclass(frozen=True, eq=False)
class OrderSpec:
    """Grouping columns and the sort order within each group.

    order_by takes numeric columns, sorted ascending with nulls first. spread_ties_by adds
    tiebreakers so that tied rows can be distributed across blocks.
    """

    order_by: Sequence[Column]
    partition_by: Sequence[str] = ()
    spread_ties_by: Sequence[Column] = ()

    def fingerprint(self) -> list[Column]:
        """Return a 128-bit hash of the group key, which keeps every boundary a fixed size."""
        hash_args = ", ".join(f"isnull({name}), {name}" for name in self.partition_by)
        return (
            [F.expr(f"xxhash64({seed}, {hash_args})") for seed in (1, 2)]
            if hash_args
            else []
        )

    def key(self) -> Column:
        """Return the sort key as a struct."""
        parts = [*self.fingerprint(), *self.order_by, *self.spread_ties_by]
        return F.struct(*(part.alias(f"part{i}") for i, part in enumerate(parts)))


@dataclass(frozen=True, eq=False)
class Blocks:
    """A range partitioning defined by a sorted key sample; every step-th key is a boundary."""

    order: OrderSpec
    key_type: StructType
    sample: Sequence[tuple]
    step: int
    sampled_share: float

    @property
    def cuts(self) -> Sequence[tuple]:
        """The boundaries: the inclusive lower bound of every block except the first."""
        return self.sample[self.step :: self.step]

    def has_few_keys(self) -> bool:
        """Estimate whether all distinct keys would fit in one block.

        The number of keys sampled exactly once estimates how many rows have an unsampled key.
        """
        key_counts = Counter(map(_spark_sort_key, self.sample)).values()
        return (
            sum(count == 1 for count in key_counts)
            <= self.sampled_share * ROWS_PER_BLOCK
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the KEY and BLOCK columns."""
        boundaries = [
            dict(zip(self.key_type.names, boundary)) for boundary in self.cuts
        ]
        return with_bucket(df.withColumn(KEY, self.order.key()), BLOCK, KEY, boundaries)

    def one_per_task(self, assigned_df: DataFrame) -> DataFrame:
        """Shuffle each block into its own partition."""
        return assigned_df.repartitionById(len(self.cuts) + 1, F.col(BLOCK))

    def window(self) -> WindowSpec:
        """Return an ordered window partitioned by group and block."""
        # Lead with a hash, not a string: sorts are fast when the first column decides the order.
        group_cols = [*self.order.fingerprint()[:1], *self.order.partition_by]
        return Window.partitionBy(*group_cols, BLOCK).orderBy(*self.order.order_by)

    def cut_group(self) -> Column:
        """Return an ID for an assigned row's group if a boundary splits it, else UNSPLIT_BLOCK."""
        return self._first_cut_with_same(len(self.order.fingerprint()))

    def cut_tie(self) -> Column:
        """Like cut_group, but for each set of tied rows within a group."""
        return self._first_cut_with_same(
            len(self.key_type) - len(self.order.spread_ties_by)
        )

    def is_near_end(self, num_rows: int) -> Column:
        """Flag at least the last num_rows assigned rows of a block, for num_rows up to step."""
        tail_starts = self.sample[self.step - num_rows :: self.step][: len(self.cuts)]
        return F.col(KEY) >= F.get(
            struct_array_literal(tail_starts, self.key_type), F.col(BLOCK)
        )

    def _first_cut_with_same(self, prefix_length: int) -> Column:
        """Return the index of the first boundary that shares the row's key prefix.

        If any boundary matches, so does one of the two adjacent to the row's block.
        """
        prefix_type = StructType(self.key_type.fields[:prefix_length])
        prefixes = [boundary[:prefix_length] for boundary in self.cuts]
        seen = {}
        first_indices = [
            seen.setdefault(_spark_sort_key(prefix), i)
            for i, prefix in enumerate(prefixes)
        ]

        prefix_array = struct_array_literal(prefixes, prefix_type)
        first_index_array = array_literal(first_indices, "array<int>")
        row_prefix = F.struct(*(f"{KEY}.{name}" for name in prefix_type.names))
        matches = (
            F.when(
                F.get(prefix_array, i).eqNullSafe(row_prefix),
                F.get(first_index_array, i),
            )
            for i in (F.col(BLOCK) - 1, F.col(BLOCK))
        )
        return F.coalesce(*matches, F.lit(UNSPLIT_BLOCK))


def compute_range_blocks(
    df: DataFrame,
    *orders: OrderSpec,
    among: Callable[[DataFrame], DataFrame] = lambda df: df,
    count: int | None = None,
    row_count: int | None = None,
) -> list[Blocks]:
    """Compute the blocks for each OrderSpec from a single sample of bounded size.

    To partition a filtered DataFrame, pass the unfiltered one and supply the filter as among, so
    that it runs only on the sample. count overrides the number of blocks, which is otherwise
    derived from the row and core counts. Pass row_count, if known, to avoid an extra scan.
    """
    row_count = df.count() if row_count is None else row_count
    count = count or _block_count(
        row_count, df.sparkSession.sparkContext.defaultParallelism
    )
    fraction = min(count * SAMPLES_PER_BLOCK, MAX_SAMPLES, row_count) / max(
        row_count, 1
    )
    keys_df = among(df.sample(fraction, seed=0)).select(
        [order.key() for order in orders]
    )
    key_rows = keys_df.collect()
    step = max(math.ceil(len(key_rows) / count), 1)
    samples = (
        sorted((row[i] for row in key_rows), key=_spark_sort_key)
        for i in range(len(orders))
    )
    return [
        Blocks(order, field.dataType, sample, step, fraction)
        for order, field, sample in zip(orders, keys_df.schema, samples)
    ]


def _block_count(row_count: int, num_cores: int) -> int:
    """Choose a block count that fills whole task waves, so no core idles during the last wave."""
    num_waves = max(math.ceil(row_count / (num_cores * ROWS_PER_BLOCK)), 1)
    return min(num_waves * num_cores, MAX_BLOCKS)


def _spark_sort_key(key: Sequence[float | None]) -> tuple[tuple[int, float], ...]:
    """Return a sort key that matches Spark's ordering: nulls first and NaN last."""
    return tuple(
        (-1, 0) if part is None else (1, 0) if math.isnan(part) else (0, part)
        for part in key
    )
