"""Detect hot keys in skewed data.

Co-locating a key's rows takes one shuffle, while pre-aggregating them first takes two. Only hot
keys need pre-aggregation. They are detected in a sample and embedded as literals, so all rows of
a key take the same path. The sample affects performance but never the results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A group of this size uses a few megabytes of task memory.
HOT_ROWS = 20_000
# At this sampling rate, a key with 3 * HOT_ROWS rows is missed with probability below 1e-9.
SAMPLES_PER_HOT_KEY = 20
# Keys are hashed into this many slots, which bounds the IN list however many keys are hot.
SLOTS = 2**16


def has_hot_key(df: DataFrame, key: str) -> Column:
    """Build a predicate for keys with more than about HOT_ROWS rows, allowing false positives.

    It depends only on the key and is never null, so each row matches either it or its negation.
    """
    slot_sql = f"pmod(xxhash64({key}), {SLOTS})"
    sample_df = df.select(key).sample(SAMPLES_PER_HOT_KEY / HOT_ROWS, seed=0)
    hot_keys_df = (
        sample_df.groupBy(key).count().filter(F.col("count") >= SAMPLES_PER_HOT_KEY)
    )
    in_list = ", ".join(
        str(slot) for (slot,) in hot_keys_df.selectExpr(slot_sql).distinct().collect()
    )
    return F.expr(f"{slot_sql} IN ({in_list})") if in_list else F.lit(False)
