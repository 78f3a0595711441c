"""Index paths by frequency for use as a model feature.

MLlib's StringIndexer produces the same indices but keeps all labels in one JVM. Path cardinality
grows with the log, so this index is kept as a DataFrame.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.errors import require_columns
from logscope.operators.lookup import Lookup
from logscope.operators.numbering import with_row_index
from logscope.sources.prepare import drop_null_rows


def count_paths(logs: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the request count and any additional aggregates for each path."""
    require_columns(logs, "path")
    return logs.groupBy("path").agg(F.count("*").alias("count"), *aggregates)


def index_paths(counts_df: DataFrame) -> DataFrame:
    """Drop null paths and add a zero-based path_index, ordered by descending count, then path."""
    indexed_df = with_row_index(
        drop_null_rows(counts_df, "path"), "path_index", [F.desc("count"), "path"]
    )
    return indexed_df.withColumn("path_index", F.col("path_index").cast("double"))


class PathIndex:
    """A lookup that applies the output of index_paths to requests."""

    SCHEMA = "path string, count bigint, path_index double"

    def __init__(self, table: DataFrame):
        self.table = table.select("path", "count", "path_index")
        self._lookup = Lookup(self.table, "path", "path_index")
        self.size = self._lookup.entries

    def attach(self, logs: DataFrame) -> DataFrame:
        """Add path_index. Unseen paths share the next unused index; null paths get null."""
        unseen_index = F.when(F.col("path").isNotNull(), float(self.size))
        indexed_df = self._lookup.attach(logs)
        return indexed_df.withColumn(
            "path_index", F.coalesce("path_index", unseen_index)
        )
