"""Result storage with atomic batch commits, so an interrupted job never exposes partial output."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logscope import folders
from logscope.operators.joins import join_null_safe

BATCHES_PER_MERGE = 8


class BatchStore:
    """A single-writer store of numbered batches of files.

    Each batch attempt writes to a unique folder and then creates an empty commit marker. Readers
    see only committed folders. Nothing is renamed or deleted, so this is safe on object stores.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._listing: dict[int, str] | None = None

    def committed(self) -> dict[int, str]:
        """Return the folder of each committed batch, keyed by batch ID in ascending order."""
        if self._listing is not None:
            return self._listing
        marker_names = folders.list_names(self.spark, f"{self.root}/_commits")
        return {int(name.split("-")[0]): f"{self.root}/{name}" for name in marker_names}

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache the commit listing for the duration of a with block. Intended for the writer."""
        previous_listing, self._listing = self._listing, self.committed()
        try:
            yield
        finally:
            self._listing = previous_listing

    def latest(self) -> str | None:
        """Return the folder of the latest committed batch, or None if there is none."""
        return next(reversed(self.committed().values()), None)

    def next_number(self) -> int:
        """Return the ID following the latest committed batch, or 0 if there is none."""
        return max(self.committed(), default=-1) + 1

    @contextmanager
    def new_batch(self, batch_id: int | None = None) -> Iterator[str]:
        """Yield an output folder and commit it if the with block succeeds."""
        batch_id = self.next_number() if batch_id is None else batch_id
        name = f"{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        yield f"{self.root}/{name}"
        folders.write_text(self.spark, f"{self.root}/_commits/{name}")
        if self._listing is not None:
            self._listing[batch_id] = f"{self.root}/{name}"

    def read(
        self, dataset: str, schema: StructType | str, batches: Iterable[str]
    ) -> DataFrame:
        """Read a dataset's Parquet subfolder from each of the given batches."""
        paths = [f"{batch}/{dataset}" for batch in batches]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)


class TieredBatchStore(BatchStore):
    """A store with consecutive batch IDs from 0 and tiered compaction, so reads open few batches.

    Every 8th batch compacts the last 8, every 64th the last 64, and so on.
    """

    def covering(self, since: int = 0) -> list[str]:
        """Return the fewest folders that cover all batches from ID `since` on, oldest first."""
        committed = self.committed()
        batch_folders = []
        batch_id = max(committed, default=-1)
        while batch_id >= since:
            batch_folders.append(committed[batch_id])
            batch_id = _first_covered_batch(batch_id) - 1
        return batch_folders[::-1]

    def read_all(self, dataset: str, schema: StructType | str) -> DataFrame:
        """Read all rows of a dataset. Every batch must have written it using with_absorbed."""
        return self.read(dataset, schema, self.covering())

    def absorbed_by_next(self) -> list[str]:
        """Return the folders that the next batch must compact, usually none."""
        return self.covering(since=_first_covered_batch(self.next_number()))

    def with_absorbed(self, dataset: str, new_rows: DataFrame) -> DataFrame:
        """Union new rows with any of the dataset's rows that the next batch must compact."""
        to_compact = self.absorbed_by_next()
        return (
            self.read(dataset, new_rows.schema, to_compact).unionByName(new_rows)
            if to_compact
            else new_rows
        )


class KeyedTable:
    """A merge-on-read table with one current row per key and optional append-only side tables.

    Each batch writes only the changed rows, and reads return the latest row per key. This provides
    upserts on plain Parquet, the only feature the jobs would otherwise need MERGE INTO for.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, keys: Sequence[str]
    ):
        self.batches = TieredBatchStore(spark, root)
        self.keys = list(keys)
        self._stored_schema = f"{schema}, removed boolean, batch bigint"

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        batch_folders = self.batches.covering()
        rows = self._rows(batch_folders[:1])
        if batch_folders[1:]:
            # The oldest folder holds most of the data and is not shuffled if the deltas are small.
            deltas = self._rows(batch_folders[1:])
            unchanged = join_null_safe(
                rows, deltas.select(self.keys), self.keys, "left_anti"
            )
            rows = unchanged.unionByName(
                self._latest(deltas) if batch_folders[2:] else deltas
            )
        return rows.filter("NOT removed").drop("removed", "batch")

    def upsert(self, changes: DataFrame, **side_tables: DataFrame) -> None:
        """Upsert rows as the next batch. A true in the optional removed column deletes the key.

        Rows in side_tables are appended in the same commit; batches.read_all reads them by name.
        """
        with self.batches.listed_once(), self.batches.new_batch() as folder:
            self._rows_to_store(changes).write.parquet(f"{folder}/rows")
            for name, new_rows in side_tables.items():
                self.batches.with_absorbed(name, new_rows).write.parquet(
                    f"{folder}/{name}"
                )

    def superseded_folders(self) -> list[str]:
        """Return the folders that new reads no longer use, so the caller can clean them up."""
        with self.batches.listed_once():
            return sorted(
                set(self.batches.committed().values()) - set(self.batches.covering())
            )

    def _rows_to_store(self, changes: DataFrame) -> DataFrame:
        batch_id = self.batches.next_number()
        if "removed" not in changes.columns:
            changes = changes.withColumn("removed", F.lit(False))
        rows = changes.withColumn("batch", F.lit(batch_id).cast("long"))
        if to_compact := self.batches.absorbed_by_next():
            rows = self._latest(self._rows(to_compact).unionByName(rows))
        # Retain tombstones as long as an older folder may still contain their keys.
        return rows if _first_covered_batch(batch_id) else rows.filter("NOT removed")

    def _rows(self, batches: Sequence[str]) -> DataFrame:
        return self.batches.read("rows", self._stored_schema, batches)

    def _latest(self, rows: DataFrame) -> DataFrame:
        value_columns = [name for name in rows.columns if name not in self.keys]
        latest_values = (F.max_by(name, "batch").alias(name) for name in value_columns)
        return rows.groupBy(*self.keys).agg(*latest_values).select(*rows.columns)


def _first_covered_batch(batch_id: int) -> int:
    """Return the ID of the earliest batch whose changes are included in the given batch."""
    span = 1
    while (batch_id + 1) % (span * BATCHES_PER_MERGE) == 0:
        span *= BATCHES_PER_MERGE
    return batch_id + 1 - span
