"""Validate and load web log CSV files, and apply corrections to quarantined records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.errors import require_columns
from logscope.operators.reuse import materialized
from logscope.schemas import WEB_LOG_FIELDS
from logscope.sources.batches import TieredBatchStore
from logscope.sources.csv_files import FILE_KEYS, CsvFiles, has_all_columns
from logscope.sources.prepare import parse_logs

LINE_KEYS = ["file_id", "line_number"]
TYPED_SCHEMA = (
    "file_id bigint, file_name string, line_number bigint, timestamp timestamp, user_id string, "
    "path string, status_code int, response_time_ms int"
)
RAW_TYPE = f"struct<{', '.join(f'{name}: string' for name in WEB_LOG_FIELDS)}>"
QUARANTINE_SCHEMA = f"{TYPED_SCHEMA}, raw {RAW_TYPE}"


class CsvLoad:
    """The output tables of load_csv_files, including any corrections replayed since.

    Each replay commits the recovered records and the remaining quarantine in a single batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder
        self._replays = TieredBatchStore(spark, f"{folder}/replays")

    def lines(self) -> DataFrame:
        """Return all parsed records with source location and state (accepted/recovered/quarantined)."""
        with self._replays.listed_once():
            dfs_by_state = {
                "accepted": self._as_loaded("accepted"),
                "recovered": self._replays.read_all("recovered", TYPED_SCHEMA),
                "quarantined": self._quarantine(),
            }
        labeled_dfs = (
            df.withColumn("state", F.lit(state)) for state, df in dfs_by_state.items()
        )
        return reduce(DataFrame.unionByName, (df.drop("raw") for df in labeled_dfs))

    def accepted(self) -> DataFrame:
        """Return the successfully parsed records, including those recovered by corrections."""
        return self.lines().filter("state != 'quarantined'").drop("state")

    def quarantined(self) -> DataFrame:
        """Return the quarantined records with their source location and raw values."""
        return self._quarantine().select(*FILE_KEYS, "line_number", "raw.*")

    def replay(
        self, corrections_df: DataFrame, lenient_timestamps: bool = False
    ) -> None:
        """Replace each quarantined record's values with its earliest valid correction, if any.

        No other records are updated or inserted, so a replay is idempotent and safe to retry.
        """
        require_columns(corrections_df, "correction_id", *LINE_KEYS, *WEB_LOG_FIELDS)
        earliest_df = (
            parse_logs(
                corrections_df,
                count_unreadable=True,
                lenient_timestamps=lenient_timestamps,
            )
            .filter("unreadable_fields = 0")
            .groupBy(*LINE_KEYS)
            .agg(
                F.min_by(F.struct(*WEB_LOG_FIELDS), "correction_id").alias("correction")
            )
        )
        with (
            self._replays.listed_once(),
            materialized(
                self._quarantine().join(earliest_df, LINE_KEYS, "left")
            ) as joined_df,
            self._replays.new_batch() as batch,
        ):
            has_correction = F.col("correction").isNotNull()
            recovered_df = joined_df.filter(has_correction).select(
                *FILE_KEYS, "line_number", "correction.*"
            )
            self._replays.with_absorbed("recovered", recovered_df).write.parquet(
                f"{batch}/recovered"
            )
            joined_df.filter(~has_correction).drop("correction").write.parquet(
                f"{batch}/quarantine"
            )

    def skipped_files(self) -> DataFrame:
        """Return the files skipped for an invalid header, along with their missing columns."""
        return self._spark.read.parquet(f"{self.folder}/skipped_files")

    def _quarantine(self) -> DataFrame:
        if latest_batch := self._replays.latest():
            return self._replays.read("quarantine", QUARANTINE_SCHEMA, [latest_batch])
        return self._as_loaded("quarantined")

    def _as_loaded(self, outcome: str) -> DataFrame:
        reader = self._spark.read.schema(f"{QUARANTINE_SCHEMA}, outcome string")
        lines_df = reader.parquet(f"{self.folder}/lines")
        return lines_df.filter(F.col("outcome") == outcome).drop("outcome")


def load_csv_files(
    files: CsvFiles, folder: str, lenient_timestamps: bool = False
) -> CsvLoad:
    """Load web logs into a new folder, quarantining malformed records and skipping invalid files.

    Accepted and quarantined records are two partitions of one write, so each line is parsed once.
    """
    raw_df = files.records(WEB_LOG_FIELDS, numbered=True)
    raw_df = raw_df.withColumn("raw", F.struct(*WEB_LOG_FIELDS))
    parsed_df = parse_logs(
        raw_df, count_unreadable=True, lenient_timestamps=lenient_timestamps
    )
    is_malformed = F.col("unreadable_fields") > 0
    classified_df = parsed_df.withColumns(
        {
            "raw": F.when(is_malformed, F.col("raw")),
            "outcome": F.when(is_malformed, "quarantined").otherwise("accepted"),
        }
    )
    classified_df.drop("unreadable_fields").write.partitionBy("outcome").parquet(
        f"{folder}/lines"
    )
    skipped_df = files.files(WEB_LOG_FIELDS).filter(~has_all_columns())
    skipped_df.hint("rebalance").write.parquet(f"{folder}/skipped_files")
    return CsvLoad(raw_df.sparkSession, folder)


def check_csv_files(files: CsvFiles, lenient_timestamps: bool = False) -> DataFrame:
    """Validate each file for strict loading and count its ragged and unparseable lines.

    The verdict is the first match among empty, missing_columns, bad_values and ok.
    """
    lines_df = files.lines(WEB_LOG_FIELDS)
    counts_df = (
        parse_logs(
            lines_df, count_unreadable=True, lenient_timestamps=lenient_timestamps
        )
        .groupBy(*FILE_KEYS)
        .agg(
            F.count("*").alias("data_lines"),
            F.count_if("is_ragged").alias("ragged_lines"),
            F.count_if(F.col("unreadable_fields") > 0).alias("bad_lines"),
        )
    )
    verdict = (
        F.when(F.col("header").isNull(), "empty")
        .when(~has_all_columns(), "missing_columns")
        .when(F.col("bad_lines") > 0, "bad_values")
        .otherwise("ok")
    )
    return (
        files.files(WEB_LOG_FIELDS)
        .join(counts_df, list(FILE_KEYS), "left")
        .fillna(0, ["data_lines", "ragged_lines", "bad_lines"])
        .select(
            *FILE_KEYS,
            verdict.alias("verdict"),
            "data_lines",
            "ragged_lines",
            F.when(has_all_columns(), F.col("bad_lines")).alias("bad_lines"),
        )
    )
