"""Read delivered CSV files of any size from a file system."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscope.operators.joins import with_join_hint
from logscope.operators.reuse import materialize
from logscope.sources.csv_files import FILE_KEYS, CsvFiles, with_header_layout

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
MAX_WHOLE_FILE_BYTES = 8 * 2**20
# Estimated layout row size: file id and name, column positions and at most the required names.
LAYOUT_BYTES = 1024
SPLIT_KEYS = ["file_id", "file_block_start"]


class CsvFolder(CsvFiles):
    """CSV files at the given paths, folders or glob patterns. file_id is a hash of the file path.

    Files up to whole_file_bytes are read as a single value. Larger files are read in parallel
    splits, which costs two extra lightweight scans to find the header and any repeated headers.
    In both cases EOF terminates the last line, so a CRLF truncated after the CR is a line ending.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: str | list[str],
        whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    ):
        is_large = F.col("_metadata.file_size") > whole_file_bytes
        text = F.col("value")
        small_files_df = spark.read.text(paths, wholetext=True).filter(~is_large)
        content = F.when(
            text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))
        ).otherwise(text)
        terminated_content = F.concat(content, F.lit("\n"))
        super().__init__(
            small_files_df.select(*file_keys(), terminated_content.alias("content"))
        )

        large_files_df = spark.read.text(paths, lineSep="\n").filter(is_large)
        self._large = None if large_files_df.isEmpty() else _LargeFiles(large_files_df)

    def ids(self) -> DataFrame:
        """Return the file_id of every non-empty file."""
        ids = super().ids()
        return ids.union(self._large.headers.select("file_id")) if self._large else ids

    def _headers(self) -> DataFrame:
        headers = super()._headers()
        if self._large:
            headers = headers.unionByName(self._large.headers)
        # Spark lists zero-byte files as inputs but returns no rows for them.
        return _list_input_files(self._contents).join(
            headers.drop("file_name"), "file_id", "left"
        )

    def _lines_with_layout(
        self, columns: Sequence[str], required: Sequence[str], numbered: bool
    ) -> DataFrame:
        lines = super()._lines_with_layout(columns, required, numbered)
        if self._large:
            read_large_files = (
                self._large.numbered_lines if numbered else self._large.lines
            )
            lines = lines.unionByName(read_large_files(columns, required))
        return lines


class _LargeFiles:
    """Files read in input splits, where line numbers are not directly available."""

    def __init__(self, source_df: DataFrame):
        text = F.col("value")
        line = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
            text
        )
        non_empty_df = source_df.filter(~text.isin("", "\r"))
        self._lines = non_empty_df.select(
            *file_keys(), line.alias("line"), "_metadata.file_block_start"
        )
        self._placed = self._lines.withColumn(
            "place_in_task", F.monotonically_increasing_id()
        )
        self._splits = materialize(
            self._placed.groupBy(*SPLIT_KEYS, "file_name").agg(
                F.min_by("line", "place_in_task").alias("first_line"),
                F.count("*").alias("lines"),
            )
        )
        header = F.min_by("first_line", "file_block_start").alias("header")
        self.headers = self._splits.groupBy(*FILE_KEYS).agg(header)
        (self._size,) = self._splits.agg(
            F.sum(F.octet_length("first_line") + LAYOUT_BYTES)
        ).first()

    def lines(self, columns: Sequence[str], required: Sequence[str]) -> DataFrame:
        """Return all lines minus one header per file. Only lines equal to it are shuffled."""
        layouts = with_header_layout(self.headers, columns, required)
        lines = self._lines.select("file_id", "line").join(
            self._sized(layouts), "file_id"
        )
        header_lines = layouts.withColumn("line", F.col("header")).select(lines.columns)
        repeated_headers = lines.filter("line = header").exceptAll(header_lines)
        return (
            lines.filter("line != header").unionByName(repeated_headers).drop("header")
        )

    def numbered_lines(
        self, columns: Sequence[str], required: Sequence[str]
    ) -> DataFrame:
        """Return the rows of lines() with a line_number, which requires sorting each split."""
        running_total = F.sum("lines").over(
            Window.partitionBy("file_id").orderBy("file_block_start")
        )
        offsets = self._splits.select(
            *SPLIT_KEYS, (running_total - F.col("lines")).alias("lines_before")
        )
        row_in_split = F.row_number().over(
            Window.partitionBy(*SPLIT_KEYS).orderBy("place_in_task")
        )
        lines = self._placed.join(self._sized(offsets), SPLIT_KEYS).select(
            "file_id",
            "line",
            (F.col("lines_before") + row_in_split - 1).alias("line_number"),
        )
        layouts = with_header_layout(self.headers, columns, required).drop("header")
        return lines.filter("line_number > 0").join(self._sized(layouts), "file_id")

    def _sized(self, metadata_df: DataFrame) -> DataFrame:
        return with_join_hint(metadata_df, self._size or 0)


def file_keys(path: str = "_metadata.file_path") -> list[Column]:
    """Derive file_id and file_name from a URL column, by default the source file path."""
    url = F.replace(F.col(path), F.lit(":///"), F.lit(":/"))
    return [
        F.xxhash64(url).alias("file_id"),
        F.substring_index(url, "/", -1).alias("file_name"),
    ]


def _list_input_files(source_df: DataFrame) -> DataFrame:
    """Return the keys of a DataFrame's input files without copying the listing out of the JVM."""
    spark = source_df.sparkSession
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    urls = spark._jvm.scala.Predef.genericWrapArray(source_df._jdf.inputFiles()).toSeq()
    listing = DataFrame(
        spark._jsparkSession.createDataset(urls, string_encoder).toDF(), spark
    )
    return listing.select(*file_keys("value"))
