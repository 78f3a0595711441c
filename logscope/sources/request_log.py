"""Append-only CSV log of captured service requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope import folders
from logscope.errors import require_columns
from logscope.functions.fields import format_timestamp
from logscope.schemas import CSV_DIALECT, REQUEST_LOG_FIELDS
from logscope.sources.partitioned import with_isolated_append

# Tells readers that quoted fields in this folder may span lines.
MARKER_FILE = "_REQUEST_LOG"
CSV_OPTIONS = {**CSV_DIALECT, "lineSep": "\n"}
# Multiline CSV files cannot be split across tasks, so keep them small.
LINES_PER_FILE = 1_000_000


class RequestLog:
    """An append-only folder of CSV files, each with one header line."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder

    def exists(self) -> bool:
        """Return whether any batch, even an empty one, has been appended."""
        return folders.exists(self._spark, f"{self.folder}/{MARKER_FILE}")

    def append(self, requests: DataFrame) -> None:
        """Append raw or parsed requests, creating the log if needed. Strings are written as is."""
        require_columns(requests, *REQUEST_LOG_FIELDS)
        if dict(requests.dtypes)["timestamp"] == "timestamp":
            requests = requests.withColumn(
                "timestamp", format_timestamp(F.col("timestamp"))
            )
        if not self.exists():
            folders.write_text(self._spark, f"{self.folder}/{MARKER_FILE}")
        string_df = requests.select(
            [F.col(name).cast("string") for name in REQUEST_LOG_FIELDS]
        )
        with_isolated_append(string_df.write).options(
            **CSV_OPTIONS,
            quoteAll=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            maxRecordsPerFile=LINES_PER_FILE,
        ).csv(self.folder)

    def read(self) -> DataFrame:
        """Read all requests as string columns. Empty strings are read as null."""
        schema = ", ".join(f"{name} string" for name in REQUEST_LOG_FIELDS)
        reader = self._spark.read.schema(schema).options(**CSV_OPTIONS)
        return reader.csv(self.folder, multiLine=True, enforceSchema=False)
