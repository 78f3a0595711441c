"""Run Arrow and NumPy code in Spark tasks on bounded-size batches."""

import math
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logscope.llm.common.ragged import lengths_to_offsets, run_starts
from logscope.shipping import ship_library

SLICE_SIZE = 2 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size if no limit is configured.

    The JVM and the Python worker each hold several off-heap copies of a batch and retain that
    memory. The limit is not restored afterwards because Spark only reads it at execution time.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_SIZE)


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD in a text column."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit("")))


def per_value(
    function: Callable[[pa.Array], pa.Array], result_type: str, values: Column
) -> Column:
    """Apply `function` to slices of a string or array column as a scalar Arrow UDF.

    Unlike iterator UDFs, several of these in one select share a Python worker.
    """

    def apply_to_slices(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(chunk) for chunk in slices(batch)])

    prepare_workers(SparkSession.active())
    # Marked nondeterministic only so the optimizer won't re-evaluate it for a filter on its result.
    return F.arrow_udf(apply_to_slices, result_type).asNondeterministic()(values)


def map_partition_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Stream each partition's record batches through `function`."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def map_partition_rows(
    rows: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through a generator as tuples, preserving their order."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_batches(batches: Batches) -> Batches:
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        buffer, buffer_bytes = [], 0
        for row in function(input_rows):
            buffer.append(row)
            buffer_bytes += sum(map(sys.getsizeof, row))
            if buffer_bytes >= SLICE_SIZE:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return map_partition_batches(rows, process_batches, schema)


def apply_per_group(
    rows: DataFrame,
    keys: list[str],
    function: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `function` to each group as one Arrow table. The keys must keep group sizes bounded."""

    def process_group(table: pa.Table) -> pa.Table:
        return function(table)

    prepare_workers(rows.sparkSession)
    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def shard_count(rows: int, rows_per_shard: int) -> int:
    """Return the number of shards needed for the given row count (at least one)."""
    return max(1, math.ceil(rows / rows_per_shard))


def shard_by_hash(shards: int | Column, *keys: Column | str) -> Column:
    """Hash the keys to a deterministic shard ID, so task retries assign rows to the same shards."""
    return F.pmod(F.xxhash64(*keys), F.lit(shards))


def slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about SLICE_SIZE text bytes or list elements, without splitting a value."""
    if pa.types.is_nested(values.type):
        sizes = pc.list_value_length(values)
    else:
        values = values.cast(pa.string())
        sizes = pc.binary_length(values)
    starts = run_starts(
        lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // SLICE_SIZE
    ).tolist()
    for start, stop in zip(starts, [*starts[1:], len(values)]):
        yield values.slice(start, stop - start)
