"""Exact window functions for groups that are too large for one task.

Spark sends each window partition to a single task, so a hot key or an unpartitioned window runs on
one core. These functions evaluate the window within each block, then add the contribution of other
blocks. Only groups that span a block boundary need data from another block.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logscope.operators.blocks import BLOCK, KEY, UNSPLIT_BLOCK, Blocks

GROUP, TIE = "_group", "_tie"


def with_rank(
    df: DataFrame, blocks: Blocks, name: str, top_n: int | None = None
) -> DataFrame:
    """Add the SQL rank as a bigint. If top_n is set, keep only rows with rank <= top_n."""
    tagged_df = blocks.assign(df).withColumns(
        {GROUP: blocks.cut_group(), TIE: blocks.cut_tie()}
    )
    row_count = F.count("*")
    preceding_ties = F.when(
        F.col(TIE) != UNSPLIT_BLOCK, _sum_preceding_blocks(row_count, TIE)
    ).otherwise(0)
    offset_df = _with_block_offsets(
        tagged_df,
        [GROUP, TIE],
        {"_ahead": _sum_preceding_blocks(row_count, GROUP) - preceding_ties},
    )

    rank = F.col(name)
    rank_in_block = F.rank().over(blocks.window())
    if top_n is None:
        block_ranked_df = blocks.one_per_task(offset_df).withColumn(name, rank_in_block)
    else:
        # Without an explicit repartition, Spark also applies the rank limit before the shuffle.
        block_ranked_df = (
            offset_df.filter(f"_ahead < {top_n}")
            .withColumn(name, rank_in_block)
            .filter(rank <= top_n)
        )
    ranked_df = block_ranked_df.select(
        *df.columns, (rank + F.col("_ahead")).alias(name)
    )
    return ranked_df if top_n is None else ranked_df.filter(rank <= top_n)


def with_trailing_window(
    df: DataFrame,
    blocks: Blocks,
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    sort_output: bool = False,
) -> DataFrame:
    """Add the trailing window columns returned by build_columns(window).

    Frames may include at most lookback preceding rows and no following rows. Each block overlaps
    the previous one, starting lookback sampled rows before the boundary, so the sort key must be
    unique and df must be the data that the boundaries were computed from.
    With sort_output and no partition keys, the result is sorted by reusing the window's sort.
    """
    blocks = replace(blocks, step=max(blocks.step, lookback))
    with_overlap = F.expr("array(false, true)")
    without_overlap = F.expr("array(false)")
    overlap_flags = F.when(blocks.is_near_end(lookback), with_overlap).otherwise(
        without_overlap
    )
    overlapping_df = (
        blocks.assign(df)
        .withColumn("_borrowed", F.explode(overlap_flags))
        .withColumn(BLOCK, F.expr(f"{BLOCK} + int(_borrowed)"))
    )
    # Spark eliminates the redundant second sort only if it uses the same columns as the window.
    sort_cols = {f"_place{i}": expr for i, expr in enumerate(blocks.order.order_by)}
    partitioned_df = blocks.one_per_task(overlapping_df).withColumns(sort_cols)
    windowed_df = partitioned_df.withColumns(
        dict(build_columns(blocks.window().orderBy(*sort_cols)))
    )
    if sort_output:
        windowed_df = windowed_df.sortWithinPartitions(BLOCK, *sort_cols)
    return windowed_df.filter("NOT _borrowed").drop(KEY, BLOCK, "_borrowed", *sort_cols)


def block_sums(
    df: DataFrame, blocks: Blocks, value_col: str, measures: Sequence[str]
) -> DataFrame:
    """Sum integer measures by group and value_col, the column that the sort key is derived from.

    Each row has the value's BLOCK, each measure's sum for that value, and running_<measure>, the
    inclusive cumulative sum from the start of the block.
    """
    return _running_sums_within_blocks(
        _partial_sums(df, blocks, value_col, measures), blocks, measures
    )


def running_sums(
    df: DataFrame,
    blocks: Blocks,
    value_col: str,
    measures: Sequence[str],
    has_repeats: bool = True,
) -> DataFrame:
    """Like block_sums, but accumulate from the start of the group and add total_<measure>.

    If the ordering sets spread_ties_by, distinct values may tie, and below_<measure> is also added:
    the sum over all preceding values plus half the sum over the tied values.
    Pass has_repeats=False to skip aggregation when rows are already unique by group and value.
    """
    has_ties = bool(blocks.order.spread_ties_by)
    if has_ties:
        # Halve the block size: a task buffers tied rows a second time, and they may fill its block.
        blocks = replace(blocks, step=math.ceil(blocks.step / 2))
    block_window = blocks.window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tie_window = blocks.window().rangeBetween(Window.currentRow, Window.currentRow)
    offset_exprs, output_cols = {}, []
    for measure in measures:
        measure_sum = F.sum(measure)
        before_col = f"_{measure}_before"
        outside_col = f"_{measure}_outside"
        offset_exprs[before_col] = _sum_preceding_blocks(measure_sum, GROUP)
        offset_exprs[outside_col] = _sum_other_blocks(measure_sum, GROUP)
        output_cols.append(
            (F.col(before_col) + F.col(f"running_{measure}")).alias(
                f"running_{measure}"
            )
        )
        output_cols.append(
            (F.col(outside_col) + measure_sum.over(block_window)).alias(
                f"total_{measure}"
            )
        )
        if has_ties:
            tie_adjustment = _sum_other_blocks(
                measure_sum, TIE
            ) / 2 - _sum_preceding_blocks(measure_sum, TIE)
            below_col = f"_{measure}_below"
            offset_exprs[below_col] = offset_exprs[before_col] + F.when(
                F.col(TIE) != UNSPLIT_BLOCK, tie_adjustment
            ).otherwise(0)
            below_in_block = (
                measure_sum.over(blocks.window()) - measure_sum.over(tie_window) / 2
            )
            output_cols.append(
                (F.col(below_col) + below_in_block).alias(f"below_{measure}")
            )

    split_keys = {GROUP: blocks.cut_group()} | (
        {TIE: blocks.cut_tie()} if has_ties else {}
    )
    assigned_df = (
        _partial_sums(df, blocks, value_col, measures)
        if has_repeats
        else blocks.assign(df)
    )
    offset_df = _with_block_offsets(
        assigned_df.withColumns(split_keys), list(split_keys), offset_exprs
    )
    block_sums_df = _running_sums_within_blocks(
        offset_df, blocks, measures, has_repeats
    )
    return block_sums_df.select(
        *blocks.order.partition_by, value_col, *measures, *output_cols
    )


def _partial_sums(
    df: DataFrame, blocks: Blocks, value_col: str, measures: Sequence[str]
) -> DataFrame:
    """Assign rows to blocks, pre-aggregating by value where map-side memory allows.

    A map task keeps state for every distinct value it reads. At high cardinality, only boundary
    values are summed here, as only they can overflow a block; the rest are summed later per block.
    """
    columns = [*blocks.order.partition_by, value_col, *measures]
    if blocks.has_few_keys():
        return blocks.assign(_sum_measures(df.select(columns), measures))
    assigned_df = blocks.assign(df.select(columns))
    is_on_boundary = blocks.cut_tie() != UNSPLIT_BLOCK
    boundary_sums_df = _sum_measures(
        assigned_df.filter(is_on_boundary).select(columns), measures
    )
    return assigned_df.filter(~is_on_boundary).unionByName(
        blocks.assign(boundary_sums_df)
    )


def _running_sums_within_blocks(
    assigned_df: DataFrame,
    blocks: Blocks,
    measures: Sequence[str],
    has_repeats: bool = True,
) -> DataFrame:
    running_window = blocks.window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_cols = {
        f"running_{measure}": F.sum(measure).over(running_window)
        for measure in measures
    }
    partitioned_df = blocks.one_per_task(assigned_df.drop(KEY))
    is_aggregated = not has_repeats or blocks.has_few_keys()
    histogram_df = (
        partitioned_df if is_aggregated else _sum_measures(partitioned_df, measures)
    )
    return histogram_df.withColumns(running_cols)


def _sum_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the measures, grouping by all other columns."""
    group_cols = [name for name in df.columns if name not in measures]
    return df.groupBy(group_cols).agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )


def _with_block_offsets(
    tagged_df: DataFrame, split_keys: Sequence[str], offset_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add offsets aggregated by block and split keys, or 0 for groups that span no boundary.

    A block has two boundaries, so the broadcast has a few rows for each of up to MAX_BLOCKS blocks.
    """
    join_keys = [BLOCK, *split_keys]
    agg_exprs = (expr.alias(name) for name, expr in offset_exprs.items())
    block_offsets_df = (
        tagged_df.filter(F.col(GROUP) != UNSPLIT_BLOCK)
        .groupBy(*join_keys)
        .agg(*agg_exprs)
    )
    return tagged_df.join(F.broadcast(block_offsets_df), join_keys, "left").fillna(
        0, list(offset_exprs)
    )


def _sum_preceding_blocks(block_agg: Column, split_key: str) -> Column:
    """Sum a per-block aggregate over the preceding blocks, partitioned by split_key."""
    preceding_window = (
        Window.partitionBy(split_key)
        .orderBy(BLOCK)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(block_agg).over(preceding_window), F.lit(0))


def _sum_other_blocks(block_agg: Column, split_key: str) -> Column:
    """Sum a per-block aggregate over all but the current block, partitioned by split_key."""
    partition_window = Window.partitionBy(split_key)
    block_window = partition_window.orderBy(BLOCK).rangeBetween(
        Window.currentRow, Window.currentRow
    )
    return F.sum(block_agg).over(partition_window) - F.sum(block_agg).over(block_window)
