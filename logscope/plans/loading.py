"""Queries that parse, validate and load logs.

Queries that write data run their job in a new scratch directory and read the output back.
jobs.loading runs the same jobs from an input directory to a persistent output directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.analytics import deliveries
from logscope.analytics.quality import profile_fields
from logscope.folders import create_work_folder
from logscope.ingest import compaction, csv_load, status_store
from logscope.ingest.daily_summary import DailySummary
from logscope.plans.shared_sql import (
    ERROR_COUNT,
    MERGED_LOGS,
    REQUEST_LOG_LINES,
    WEB_LOG_LINES,
    WEB_LOGS,
    as_int,
    as_timestamp,
    closing_times,
    csv_files,
    csv_lines,
    typed,
)
from logscope.schemas import REQUEST_LOG_FIELDS, WEB_LOG_FIELDS, WEB_LOG_SCHEMA
from logscope.sources.csv_files import CsvFiles
from logscope.sources.prepare import parse_logs
from logscope.sources.request_log import RequestLog
from logscope.sources.tables import read_logs, read_table

LOG_FIELDS = {"web_logs": WEB_LOG_FIELDS, "request_logs": REQUEST_LOG_FIELDS}
FILE_TABLES = ("web_log_files", "request_log_files")
FIELD_PARSERS = {
    "timestamp": as_timestamp,
    "status_code": as_int,
    "response_time_ms": as_int,
}


def typed_web_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the web log's timestamps and integers, and count unparseable fields per row."""
    logs_df = parse_logs(read_table(spark, data_dir, "web_logs"), count_unreadable=True)
    return logs_df.select("log_id", *WEB_LOG_FIELDS, "unreadable_fields")


TYPED_WEB_LOGS_SQL = f"SELECT * FROM {WEB_LOGS}"


def log_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and unparseable values for each field of the web and request logs."""
    web_profile_df, request_profile_df = (
        profile_fields(read_table(spark, data_dir, name), name, fields)
        for name, fields in LOG_FIELDS.items()
    )
    return web_profile_df.unionByName(request_profile_df)


LOG_FIELD_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS log_name, '{field}' AS field, count(*) AS row_count,
           count(*) - count({field}) AS null_count,
           count({field}) - count({FIELD_PARSERS.get(field, str)(field)}) AS unreadable_count,
           count(DISTINCT {field}) AS distinct_count, max(length({field}))::INT AS max_length
    FROM {name}""" for name, fields in LOG_FIELDS.items() for field in fields)


def web_log_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each input CSV file would load in strict mode and report any problems."""
    files = CsvFiles(read_table(spark, data_dir, "web_log_files"))
    return csv_load.check_csv_files(files).drop("file_name")


WEB_LOG_FILE_CHECK_SQL = f"""
    WITH files AS (
        SELECT *, (SELECT count(*) FROM {WEB_LOG_LINES} line
                   WHERE line.file_id = file.file_id AND unreadable_fields > 0) AS bad
        FROM {csv_files("web_log_files", WEB_LOG_FIELDS)} file)
    SELECT file_id,
           CASE WHEN names IS NULL THEN 'empty' WHEN NOT usable THEN 'missing_columns'
                WHEN bad > 0 THEN 'bad_values' ELSE 'ok' END AS verdict,
           coalesce(len(data_rows), 0) AS data_lines,
           coalesce(len([1 FOR fields IN data_rows IF len(fields) <> len(names)]), 0) ragged_lines,
           CASE WHEN usable THEN bad END AS bad_lines
    FROM files"""


def web_log_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the web log CSV files and return each stored record with an accepted flag."""
    files = CsvFiles(read_table(spark, data_dir, "web_log_files"))
    load = csv_load.load_csv_files(files, create_work_folder(spark, "csv-load"))
    is_accepted = (F.col("state") == "accepted").alias("accepted")
    return load.lines().select("file_id", *WEB_LOG_FIELDS, is_accepted)


WEB_LOG_CSV_LOAD_SQL = f"""
    SELECT * EXCLUDE (unreadable_fields), unreadable_fields = 0 AS accepted FROM {WEB_LOG_LINES}"""


def web_log_quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the web log CSV files, then replay quarantined records with their corrections."""
    output_dir = create_work_folder(spark, "csv-load")
    csv_load.load_csv_files(
        CsvFiles(read_table(spark, data_dir, "web_log_files")), output_dir
    )
    load = csv_load.CsvLoad(spark, output_dir)
    load.replay(read_table(spark, data_dir, "web_log_corrections"))
    return load.lines().drop("file_name")


WEB_LOG_QUARANTINE_REPLAY_SQL = f"""
    WITH lines AS {typed(csv_lines("web_log_files", WEB_LOG_FIELDS, "line_number,"))},
    mended AS (
        SELECT file_id, line_number, {", ".join(WEB_LOG_FIELDS)}, 'recovered' AS state
        FROM {typed("web_log_corrections")}
        SEMI JOIN (FROM lines WHERE unreadable_fields > 0) USING (file_id, line_number)
        WHERE unreadable_fields = 0
        QUALIFY row_number() OVER (PARTITION BY file_id, line_number ORDER BY correction_id) = 1)
    FROM mended
    UNION ALL
    SELECT * EXCLUDE (unreadable_fields), if(unreadable_fields = 0, 'accepted', 'quarantined')
    FROM lines ANTI JOIN mended USING (file_id, line_number)"""


def lenient_log_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each correction's timestamp leniently and classify its format.

    Accepts a space separator, fractional seconds and time zone offsets.
    """
    corrections_df = read_table(spark, data_dir, "web_log_corrections").select(
        "correction_id", "timestamp"
    )
    return deliveries.with_timestamp_format(corrections_df.distinct())


LENIENT_LOG_TIMESTAMPS_SQL = rf"""
    WITH parts AS (
        SELECT DISTINCT correction_id, timestamp AS text, regexp_extract(timestamp,
            '^[\s\v]*(.{{10}})(?:[T ](\d\d:\d\d)(?:(:\d\d)(?:\.(\d{{1,9}}))?'
            || '(?:Z|([+-])(\d\d):([0-5]\d))?)?)?[\s\v]*$',
            ['day', 'minute', 'second', 'fraction', 'sign', 'hours', 'minutes']) AS p
        FROM web_log_corrections),
    instants AS (
        SELECT *,
               p.day || 'T' || left(p.minute || '00:00', 5) || left(p.second || ':00', 3) AS clock,
               (p.sign || '0' || p.hours)::INT * 60 + (p.sign || '0' || p.minutes)::INT AS zone,
               CASE WHEN abs(zone) <= 18 * 60 THEN {as_timestamp("clock")} - to_minutes(zone)
                    + to_microseconds(rpad(p.fraction, 6, '0')::INT) END AS timestamp
        FROM parts)
    SELECT correction_id, timestamp,
           CASE WHEN text IS NULL THEN 'missing' WHEN timestamp IS NULL THEN 'unreadable'
                WHEN text = clock THEN 'standard' ELSE 'other' END AS form
    FROM instants"""


def log_delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival delay statistics for the web and request logs, per arrival day."""
    web_files_df, request_files_df = (
        read_table(spark, data_dir, name) for name in FILE_TABLES
    )
    return deliveries.compute_arrival_delay_stats(
        dict(
            zip(
                FILE_TABLES,
                [web_files_df, request_files_df.dropDuplicates(["file_id"])],
            )
        )
    )


LOG_DELIVERY_LATENESS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS log_name, closed_at::DATE AS arrival_day, count(*) AS count,
           count(*) FILTER (delay < 0) AS early_count,
           count(*) FILTER (delay > 3600) AS over_hour_count,
           count(*) FILTER (delay > 86400) AS over_day_count,
           quantile_disc(delay, 0.50) AS p50_seconds, quantile_disc(delay, 0.95) AS p95_seconds,
           quantile_disc(delay, 0.99) AS p99_seconds
    FROM (SELECT closed_at, date_diff('second', {as_timestamp("timestamp")}, closed_at) AS delay
          FROM {csv_lines(name, ["timestamp"])} JOIN {closing_times(name)} USING (file_id))
    WHERE delay IS NOT NULL GROUP BY ALL""" for name in FILE_TABLES)


def web_log_dataset_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the web log, replace it with the new batch, and summarize each published version."""
    output_dir = create_work_folder(spark, "published")
    initial_summary_df, replacement_summary_df = (
        status_store.publish(read_logs(spark, data_dir, name), output_dir).select(
            F.lit(version).alias("publication"), "*"
        )
        for version, name in enumerate(("web_logs", "new_web_logs"), start=1)
    )
    return initial_summary_df.union(replacement_summary_df)


WEB_LOG_DATASET_REPLACE_SQL = " UNION ALL ".join(
    f"""
    SELECT {version} AS publication, status_code, count(*) AS count,
           count(DISTINCT path) AS distinct_paths, min(timestamp) AS first_timestamp,
           max(timestamp) AS last_timestamp, sum(response_time_ms)::BIGINT AS total_response_time_ms
    FROM {typed(name)} GROUP BY ALL"""
    for version, name in enumerate(("web_logs", "new_web_logs"), start=1)
)


def status_partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the web log partitioned by status, then count all rows and the status 200 partition."""
    output_dir = create_work_folder(spark, "by-status")
    benchmark_df = status_store.benchmark_partition_pruning(
        read_logs(spark, data_dir), output_dir
    )
    return benchmark_df.drop("elapsed_ms")


STATUS_PARTITION_REPORT_SQL = f"""
    SELECT 'full_read' AS read_kind, NULL::INT AS status_code, count(*) AS count FROM web_logs
    UNION ALL
    SELECT 'partition_read', 200, count(*) FROM {WEB_LOGS} WHERE status_code = 200"""


def web_log_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the web log, then merge the new batch; origin records which load wrote each row."""
    output_dir = create_work_folder(spark, "status-store")
    initial_df = read_logs(spark, data_dir).withColumn("origin", F.lit("stored"))
    status_store.merge_delivery(initial_df, output_dir, has_repeats=False)
    new_logs_df = read_logs(spark, data_dir, "new_web_logs").withColumn(
        "origin", F.lit("new")
    )
    status_store.merge_delivery(new_logs_df, output_dir)
    merged_df = status_store.read_store(
        spark, output_dir, f"{WEB_LOG_SCHEMA}, origin string"
    )
    return merged_df.select("log_id", *WEB_LOG_FIELDS, "origin")


WEB_LOG_INCREMENTAL_LOAD_SQL = (
    f"SELECT * EXCLUDE (unreadable_fields) FROM {MERGED_LOGS}"
)


def daily_path_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary per day and path, then upsert the new batch into it."""
    summary = DailySummary(spark, create_work_folder(spark, "daily-summary"))
    summary.create(read_logs(spark, data_dir))
    summary.apply(read_logs(spark, data_dir, "new_web_logs"))
    return summary.read()


DAILY_PATH_SUMMARY_UPSERT_SQL = f"""
    SELECT timestamp::DATE AS day, path, count(*) AS count, {ERROR_COUNT} AS error_count,
           avg(response_time_ms) AS avg_response_time_ms,
           CASE WHEN bool_and(origin = 'new') THEN 'inserted'
                WHEN bool_or(origin = 'new') THEN 'updated' ELSE 'unchanged' END AS change
    FROM {MERGED_LOGS} GROUP BY ALL"""


def request_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all captured service requests to a new CSV log in two batches, and read it back."""
    requests_df = read_table(spark, data_dir, "request_logs")
    request_log = RequestLog(spark, create_work_folder(spark, "request-log"))
    is_first_batch = F.xxhash64("timestamp") < 0
    request_log.append(requests_df.filter(is_first_batch))
    request_log.append(requests_df.filter(~is_first_batch))
    return request_log.read()


REQUEST_LOG_APPEND_SQL = (
    r"""SELECT nullif(COLUMNS('.*'), '') AS "\0" FROM request_logs"""
)


def request_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the request log CSV files into Parquet by day and summarize each compacted day."""
    files_df = read_table(spark, data_dir, "request_log_files").dropDuplicates(
        ["file_id"]
    )
    output_dir = create_work_folder(spark, "compacted")
    compaction.compact_request_logs(CsvFiles(files_df), output_dir)
    return compaction.summarize_compacted_days(spark, output_dir)


REQUEST_LOG_COMPACTION_SQL = f"""
    SELECT timestamp::DATE AS day, count(*) AS count, count(DISTINCT file_id) AS source_files,
           {ERROR_COUNT} AS error_count, sum(response_time_ms)::BIGINT AS total_response_time_ms
    FROM {REQUEST_LOG_LINES} GROUP BY ALL"""
