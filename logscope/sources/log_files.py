"""Read and parse logs from Parquet or from CSV files with headers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.errors import MISSING_COLUMNS_MESSAGE, require_columns, assert_rows
from logscope.operators.numbering import with_row_index
from logscope.operators.reuse import materialize
from logscope.schemas import CSV_DIALECT, REQUEST_LOG_FIELDS, WEB_LOG_FIELDS
from logscope.sources.csv_folder import CsvFolder
from logscope.sources.partitioned import read_dataset
from logscope.sources.prepare import parse_logs
from logscope.sources.request_log import RequestLog

FILE_FORMATS = ("csv", "mixed-csv", "parquet")


@dataclass(frozen=True)
class LogFiles:
    """Reader for logs at a file path, folder or glob pattern.

    If file_format is not set, paths ending in .parquet are read as Parquet and all others as CSV.
    CSV files must share the same column order; with mixed-csv, the order may differ per file.

    A missing required column fails the job; other missing columns are filled with null.
    Unparseable values become null, or fail the job if strict is set. lenient_timestamps also
    accepts timestamps with a space separator, fractional seconds or a time zone.
    """

    spark: SparkSession
    path: str
    file_format: str | None = None
    strict: bool = False
    lenient_timestamps: bool = False

    def web_logs(self, required: Sequence[str] = WEB_LOG_FIELDS) -> DataFrame:
        """Return parsed web logs. log_id is null where the source does not provide one."""
        logs = self.typed(self.untyped(("log_id", *WEB_LOG_FIELDS), required))
        return logs.withColumn("log_id", F.col("log_id").try_cast("long"))

    def identified_web_logs(self) -> DataFrame:
        """Return parsed web logs for jobs keyed on the source log_id, failing if any is null."""
        logs = self.web_logs(("log_id", *WEB_LOG_FIELDS))
        message = F.lit(f"a request in {self.path} has no readable log_id")
        return assert_rows(logs, F.col("log_id").isNotNull(), message)

    def numbered_web_logs(self, required: Sequence[str] = WEB_LOG_FIELDS) -> DataFrame:
        """Return parsed web logs for multi-pass jobs that need a unique log_id.

        CSV is parsed once and materialized as Parquet. If any log_id is null, all rows get a
        surrogate id, ordered by timestamp and then the other fields, regardless of file layout.
        """
        logs = self.web_logs(required)
        if not self._is_parquet():
            logs = materialize(logs)
        if logs.filter("log_id IS NULL").isEmpty():
            return logs
        # Duplicate rows are interchangeable; the last sort key is only a salt to prevent skew.
        salted_df = logs.withColumn("log_id", F.col("_metadata.row_index"))
        return with_row_index(salted_df, "log_id", [*WEB_LOG_FIELDS, "log_id"])

    def request_logs(self, required: Sequence[str] = REQUEST_LOG_FIELDS) -> DataFrame:
        """Return parsed request logs. The path may also be a RequestLog folder."""
        request_log = RequestLog(self.spark, self.path)
        if request_log.exists():
            return self.typed(request_log.read())
        return self.typed(self.untyped(REQUEST_LOG_FIELDS, required))

    def csv_files(self) -> CsvFolder:
        """Return a per-file reader for jobs that quarantine invalid files instead of failing."""
        return CsvFolder(self.spark, self.path)

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Parse raw rows using this reader's options."""
        return parse_logs(
            raw_df, strict=self.strict, lenient_timestamps=self.lenient_timestamps
        )

    def untyped(
        self, columns: Sequence[str], required: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the given columns without type conversion. All are required by default."""
        required = columns if required is None else required
        if self.file_format == "mixed-csv":
            return self._from_mixed_csv(columns, required)
        if self._is_parquet():
            raw_df = read_dataset(self.spark, self.path)
        else:
            # With enforceSchema=False, Spark validates each file's header against the first one.
            raw_df = self.spark.read.csv(self.path, enforceSchema=False, **CSV_DIALECT)
        require_columns(raw_df, *required)
        missing = {
            name: F.lit(None).cast("string")
            for name in set(columns) - set(raw_df.columns)
        }
        return raw_df.withColumns(missing).select(*columns)

    def _from_mixed_csv(
        self, columns: Sequence[str], required: Sequence[str]
    ) -> DataFrame:
        missing = F.nullif("missing_columns", F.lit(""))
        message = F.format_string(
            f"{MISSING_COLUMNS_MESSAGE} in %s: %s", "file_name", missing
        )
        lines = self.csv_files().lines(columns, required)
        return assert_rows(lines, missing.isNull(), message).select(*columns)

    def _is_parquet(self) -> bool:
        suffix = self.path.rstrip("/").rpartition(".")[2]
        return (self.file_format or suffix) == "parquet"
