"""Block-partitioned windows match native Spark windows and split skewed groups across blocks."""

import math
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logscope.operators.blocks import BLOCK, OrderSpec, compute_range_blocks
from logscope.operators.reuse import materialize
from logscope.operators.windows import (
    block_sums,
    running_sums,
    with_rank,
    with_trailing_window,
)
from tests.compare import assert_same_table, max_avg_groups_per_task

# From a single block to more blocks than rows.
BLOCK_COUNTS = [1, 7, 400]


@pytest.fixture(scope="module")
def table(spark):
    """Build a skewed DataFrame: about half the rows share a group and about half share a value."""
    rng, num_rows = random.Random(3), 150
    groups = [
        rng.choice(["hot", rng.choice([None, "", "a", "b"])]) for _ in range(num_rows)
    ]
    rare_values = [None, -0.0, 0.0, math.inf, -math.inf, 1.5, 2.5]
    values = [
        rng.choice([7.0, rng.choice([*rare_values, rng.random()])])
        for _ in range(num_rows)
    ]
    columns = {
        "id": rng.sample(range(num_rows), num_rows),
        "group": groups,
        "value": values,
    }
    return materialize(spark.createDataFrame(pa.table(columns)).repartition(3))


@pytest.mark.parametrize("count", BLOCK_COUNTS)
@pytest.mark.parametrize("groups", [["group"], []])
@pytest.mark.parametrize("top", [None, 30])
def test_rank(table, count, groups, top):
    (blocks,) = compute_range_blocks(
        table, OrderSpec([table.value], groups, [table.id]), count=count
    )
    native_rank = (
        F.rank().over(Window.partitionBy(*groups).orderBy("value")).cast("long")
    )
    expected = table.withColumn("rank", native_rank).filter(
        F.col("rank") <= (top or math.inf)
    )
    assert_same_table(with_rank(table, blocks, "rank", top), expected)


def test_nan_ranks_last_and_ties_with_itself(table):
    nan_df = table.withColumn(
        "value", F.when(table.id % 2 == 0, math.nan).otherwise(table.value)
    )
    (blocks,) = compute_range_blocks(
        nan_df, OrderSpec([F.col("value")], [], [F.col("id")]), count=9
    )
    expected = nan_df.withColumn(
        "rank", F.rank().over(Window.orderBy("value")).cast("long")
    )
    assert_same_table(
        with_rank(nan_df, blocks, "rank").drop("value"), expected.drop("value")
    )


@pytest.mark.parametrize("count", BLOCK_COUNTS)
@pytest.mark.parametrize(
    "groups, lookback", [(["group"], 3), ([], 2), ([], 0), ([], 60)]
)
def test_trailing_window(table, count, groups, lookback):
    def rolling_sum(window):
        return {"total": F.sum("id").over(window.rowsBetween(-lookback, 0))}

    (blocks,) = compute_range_blocks(
        table, OrderSpec([table.value, table.id], groups), count=count
    )
    expected = table.withColumns(
        rolling_sum(Window.partitionBy(*groups).orderBy("value", "id"))
    )
    assert_same_table(
        with_trailing_window(table, blocks, lookback, rolling_sum), expected
    )


@pytest.mark.parametrize("count", BLOCK_COUNTS)
def test_running_sums(table, count):
    (blocks,) = compute_range_blocks(
        table, OrderSpec([table.value], ["group"]), count=count
    )
    group_window = Window.partitionBy("group")
    expected = (
        table.groupBy("group", "value")
        .agg(F.sum("id").alias("id"))
        .withColumn("running_id", F.sum("id").over(group_window.orderBy("value")))
        .withColumn("total_id", F.sum("id").over(group_window))
    )
    assert_same_table(running_sums(table, blocks, "value", ["id"]), expected)


@pytest.mark.parametrize("count", BLOCK_COUNTS)
def test_running_sums_when_cardinality_exceeds_block_size(table, count, monkeypatch):
    nan_df = table.replace(2.5, math.nan, "value")
    (blocks,) = compute_range_blocks(
        nan_df, OrderSpec([F.col("value")], ["group"]), count=count
    )
    group_window = Window.partitionBy("group")
    histogram = nan_df.groupBy("group", "value").agg(F.sum("id").alias("id"))
    expected = histogram.withColumns(
        {
            "running_id": F.sum("id").over(group_window.orderBy("value")),
            "total_id": F.sum("id").over(group_window),
        }
    )
    assert blocks.has_few_keys()
    monkeypatch.setattr("logscope.operators.blocks.ROWS_PER_BLOCK", 2)
    assert not blocks.has_few_keys()
    actual = running_sums(nan_df, blocks, "value", ["id"])
    string_cast = {"value": F.col("value").cast("string")}
    assert_same_table(
        actual.withColumns(string_cast), expected.withColumns(string_cast)
    )


@pytest.mark.parametrize("count", BLOCK_COUNTS)
@pytest.mark.parametrize("has_repeats", [False, True])
def test_running_sums_give_ties_half_weight_across_block_boundaries(
    table, count, has_repeats
):
    points = table.select("group", F.struct("value", "id").alias("point"), "id")
    order = OrderSpec([F.col("point.value")], ["group"], [F.col("point.id")])
    (blocks,) = compute_range_blocks(points, order, count=count)
    group_window = Window.partitionBy("group")
    tied_sum = F.sum("id").over(Window.partitionBy("group", "value"))
    below_sum = F.sum("id").over(group_window.orderBy("value")) - tied_sum / 2
    total = F.sum("id").over(group_window)
    expected = table.select("id", total.alias("total_id"), below_sum.alias("below_id"))
    actual = running_sums(points, blocks, "point", ["id"], has_repeats)
    assert_same_table(actual.select(expected.columns), expected)


def test_aggregation_groups_per_task_are_bounded_by_block_size(spark, monkeypatch):
    num_rows, block_size = 120_000, 5000
    monkeypatch.setattr("logscope.operators.blocks.ROWS_PER_BLOCK", block_size)
    values_df = spark.range(num_rows, numPartitions=1).selectExpr(
        "id", "id * (id % 2) AS value"
    )
    (blocks,) = compute_range_blocks(values_df, OrderSpec([F.col("value")]))
    sums_df = block_sums(values_df, blocks, "value", ["id"])
    assert max_avg_groups_per_task(sums_df) <= block_size
    assert tuple(sums_df.agg(F.count("*"), F.sum("id")).first()) == (
        num_rows // 2 + 1,
        sum(range(num_rows)),
    )


def test_blocks_stay_balanced_when_most_rows_tie_in_one_group(spark):
    num_rows, num_blocks = 200_000, 20
    sparse_id = F.when(F.col("id") % 3 == 0, F.col("id"))
    skewed_df = spark.range(num_rows).withColumns(
        {"group": sparse_id % 1000, "value": sparse_id % 77}
    )
    order = OrderSpec([F.col("value")], ["group"], [F.col("id")])
    (blocks,) = compute_range_blocks(skewed_df, order, count=num_blocks)
    by_partition = blocks.one_per_task(blocks.assign(skewed_df)).groupBy(
        F.spark_partition_id()
    )
    partition_stats = by_partition.agg(
        F.count("*").alias("rows"), F.count_distinct(BLOCK).alias("blocks")
    ).collect()
    assert [stats.blocks for stats in partition_stats] == [1] * num_blocks
    assert max(stats.rows for stats in partition_stats) < 1.3 * num_rows / num_blocks


@pytest.mark.parametrize("size", [30_000_000, 240_000_000])
def test_block_size_stays_bounded_as_table_grows(spark, size):
    (blocks,) = compute_range_blocks(
        spark.range(size), OrderSpec([F.col("id")]), row_count=size
    )
    boundaries = [0, *(lower_bound for (lower_bound,) in blocks.cuts), size]
    assert max(end - start for start, end in pairwise(boundaries)) < 1_300_000
