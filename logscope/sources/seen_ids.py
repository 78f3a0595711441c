"""Deduplicate appends to a plain Parquet table at a cost independent of the table size."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope import folders
from logscope.operators.joins import unseen
from logscope.sources.batches import TieredBatchStore
from logscope.sources.partitioned import read_dataset

ID_SCHEMA = "log_id bigint"
# A range spans 2^24 consecutive ids. Buckets wrap around to cap the partition count for sparse ids.
RANGE_BITS = 24
NUM_RANGE_BUCKETS = 4096


@contextmanager
def requests_to_append(
    logs: DataFrame, folder: str, has_repeats: bool = True
) -> Iterator[DataFrame]:
    """Yield one row per log_id not yet in the table, to be appended inside the with block.

    The table is the source of truth. The id index is built from it on first use and rebuilt after
    an incomplete append, so a job interrupted at any point is safe to retry.
    """
    index = _IdIndex(logs.sparkSession, folder)
    with index.listed_once():
        if not index.committed() and not folders.list_visible_names(
            logs.sparkSession, folder
        ):
            yield unseen(logs, None, "log_id", has_repeats)
            return
        if not index.is_current():
            index.add(read_dataset(logs.sparkSession, folder, ID_SCHEMA))
        new_requests = unseen(logs, index.near(logs), "log_id", has_repeats)
        index.mark_outdated()
        yield new_requests
        index.add(logs)


class _IdIndex(TieredBatchStore):
    """Index of a table's ids in a hidden subfolder. Each batch is partitioned by id range."""

    def __init__(self, spark: SparkSession, table_folder: str):
        super().__init__(spark, f"{table_folder}/_ids")

    def is_current(self) -> bool:
        return bool(self.committed()) and not folders.exists(
            self.spark, self._outdated_marker()
        )

    def mark_outdated(self) -> None:
        """Mark the index as stale until the next batch is committed."""
        folders.write_bytes(self.spark, self._outdated_marker(), b"")

    def add(self, requests: DataFrame) -> None:
        ids = requests.select(F.col("log_id").cast("long"))
        if (
            ids_to_compact := self._ids_in(self._range_folders(self.absorbed_by_next()))
        ) is not None:
            ids = ids.union(ids_to_compact)
        bucketed_ids = _with_range_bucket(ids.distinct()).hint("rebalance", "range")
        with self.new_batch() as batch:
            bucketed_ids.sortWithinPartitions("range", "log_id").write.partitionBy(
                "range"
            ).parquet(batch)

    def near(self, requests: DataFrame) -> DataFrame | None:
        """Return indexed ids in the requests' range buckets, without listing other buckets."""
        buckets = (
            _with_range_bucket(requests.select("log_id"))
            .select("range")
            .distinct()
            .collect()
        )
        partition_names = {f"range={bucket}" for (bucket,) in buckets}
        paths = self._range_folders(self.covering())
        return self._ids_in(
            [path for path in paths if path.rpartition("/")[2] in partition_names]
        )

    def _range_folders(self, batches: list[str]) -> list[str]:
        listings = {
            batch: folders.list_visible_names(self.spark, batch) for batch in batches
        }
        return [
            f"{batch}/{name}" for batch, names in listings.items() for name in names
        ]

    def _ids_in(self, paths: list[str]) -> DataFrame | None:
        return self.spark.read.schema(ID_SCHEMA).parquet(*paths) if paths else None

    def _outdated_marker(self) -> str:
        return f"{self.root}/_begun/{self.next_number()}"


def _with_range_bucket(ids: DataFrame) -> DataFrame:
    return ids.withColumn(
        "range", F.pmod(F.shiftright("log_id", RANGE_BITS), NUM_RANGE_BUCKETS)
    )
