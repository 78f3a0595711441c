"""Ingest incoming request log CSV files exactly once into a typed, append-only table."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logscope.operators.joins import unseen
from logscope.operators.reuse import cached
from logscope.schemas import REQUEST_LOG_FIELDS, REQUEST_LOG_SCHEMA
from logscope.sources.batches import KeyedTable
from logscope.sources.csv_files import CsvFiles, has_all_columns
from logscope.sources.csv_folder import CsvFolder, file_keys
from logscope.sources.prepare import parse_logs
from logscope.sources.tables import FILES_PER_BATCH
from logscope.streaming.running import start_stream

REQUESTS_SCHEMA = f"file_id bigint, {REQUEST_LOG_SCHEMA}"
FILES_SCHEMA = "file_id bigint, file_name string, header string, missing_columns string"
LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class RequestCapture:
    """Captured requests and a manifest of processed files, committed together in each batch.

    Files already in the manifest are skipped, so retrying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._files = KeyedTable(spark, folder, FILES_SCHEMA, ["file_id"])

    def calls(self) -> DataFrame:
        """Return one parsed row per data line, with its file_id."""
        return self._files.batches.read_all("calls", REQUESTS_SCHEMA)

    def files(self) -> DataFrame:
        """Return every received file with its header."""
        return self._files.read()

    def set_aside(self) -> DataFrame:
        """Return the files rejected because their header is missing a required column."""
        return self.files().filter(~has_all_columns())

    def start_from_folder(
        self,
        landing_dir: str,
        interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Ingest from a landing folder. Files must appear atomically; later changes are ignored.

        Only file paths are streamed, so large files can be read in parallel.
        """
        reader = self._spark.readStream.format("binaryFile").schema(LISTING_SCHEMA)
        listing = reader.option("maxFilesPerTrigger", files_per_batch).load(landing_dir)

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with self._files.batches.listed_once():
                paths = [
                    _escape_glob(row.path)
                    for row in self._new_among(batch_df).collect()
                ]
                if paths:
                    self._store(CsvFolder(batch_df.sparkSession, paths))

        return start_stream(
            listing.select(*file_keys(), "path"), process_batch, self._folder, interval
        )

    def start_from_rows(
        self, files: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Ingest a stream of file_id, file_name and content, deduplicating redelivered files."""

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with self._files.batches.listed_once(), cached(
                self._new_among(batch_df)
            ) as new_files:
                self._store(CsvFiles(new_files))

        return start_stream(files, process_batch, self._folder, interval)

    def _new_among(self, files: DataFrame) -> DataFrame:
        return unseen(
            files, self.files() if self._files.batches.latest() else None, "file_id"
        )

    def _store(self, files: CsvFiles) -> None:
        requests = parse_logs(files.records(REQUEST_LOG_FIELDS)).drop("file_name")
        self._files.upsert(
            files.files(REQUEST_LOG_FIELDS).hint("rebalance"), calls=requests
        )


def _escape_glob(path: str) -> str:
    """Escape characters that Spark would interpret as glob syntax."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)
