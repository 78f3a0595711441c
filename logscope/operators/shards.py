"""Two-stage aggregation for merging sketches.

Each scan task builds a partial sketch per group. With hundreds of thousands of tasks, merging all
of a group's sketches in one reducer would be a bottleneck, so they are first merged per shard.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

TASKS_PER_SHARD = 1000


def group_in_shards(rows: DataFrame, *keys: Column | str) -> GroupedData:
    """Group by the keys plus a shard ID derived from the input partition ID."""
    shard_id = F.floor(F.spark_partition_id() / TASKS_PER_SHARD)
    return rows.withColumn("_shard", shard_id).groupBy(*keys, "_shard")
