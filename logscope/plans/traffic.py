"""Traffic reports and response time grades.

jobs.reports runs the same reports on CSV files and measures their run time.
"""

from pyspark.sql import DataFrame, SparkSession

from logscope.analytics import grading, traffic
from logscope.analytics.sql_view import LogView
from logscope.functions.clock import utc_hour
from logscope.functions.grades import STANDARD_SCALE
from logscope.plans.shared_sql import (
    ERROR_COUNT,
    ERROR_RATE,
    GRADE,
    REQUEST_LOGS,
    WEB_LOG_LINES,
    WEB_LOGS,
    as_route,
    site_report,
)
from logscope.schemas import WEB_LOG_FIELDS
from logscope.sources.csv_files import CsvFiles
from logscope.sources.prepare import parse_logs
from logscope.sources.tables import read_logs, read_table

GRADED_COLUMNS = ["log_id", "path", "response_time_ms", "grade"]


def web_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report site requests by path and by status, with average response time and error rate."""
    return traffic.traffic_report(read_logs(spark, data_dir))


WEB_LOG_REPORT_SQL = site_report(WEB_LOGS)


def web_log_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the site traffic report using SQL on the web_logs view, which stays registered."""
    return LogView(read_logs(spark, data_dir)).traffic_report()


WEB_LOG_SQL_REPORT_SQL = WEB_LOG_REPORT_SQL


def web_log_cached_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the site traffic report from the delivered CSV files, reading and parsing them once."""
    files = CsvFiles(read_table(spark, data_dir, "web_log_files"))
    return traffic.traffic_report(parse_logs(files.records(WEB_LOG_FIELDS)))


WEB_LOG_CACHED_REPORT_SQL = site_report(WEB_LOG_LINES)


def request_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report service requests by method, path and status, with mean latency and error rate."""
    request_logs = read_logs(spark, data_dir, "request_logs")
    return traffic.traffic_report(request_logs, traffic.SERVICE_SECTIONS)


REQUEST_LOG_REPORT_SQL = f"""
    SELECT 'method' AS section, method, NULL AS path, NULL AS status_code, count(*) AS count,
           NULL AS average_response_time, NULL AS error_rate
    FROM request_logs GROUP BY method
    UNION ALL BY NAME ({site_report(REQUEST_LOGS)})"""


def endpoint_status_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up service requests by method, path and status, with subtotals and a grand total."""
    return traffic.compute_rollup(read_logs(spark, data_dir, "request_logs"))


ENDPOINT_STATUS_SUBTOTALS_SQL = f"""
    SELECT (3 - bit_count(grouping(method, path, status_code)))::INT AS level,
           method, path, status_code, count(*) AS count, {ERROR_COUNT} AS error_count,
           avg(response_time_ms) AS avg_response_time_ms
    FROM {REQUEST_LOGS} GROUP BY ROLLUP (method, path, status_code)"""


def requests_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count site requests per path, most frequent first."""
    return traffic.count_requests(read_logs(spark, data_dir), "path")


REQUESTS_BY_PATH_SQL = "SELECT path, count(*) AS count FROM web_logs GROUP BY ALL"


def requests_by_status_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count site requests per status code, most frequent first."""
    return traffic.count_requests(read_logs(spark, data_dir), "status_code")


REQUESTS_BY_STATUS_CODE_SQL = (
    f"SELECT status_code, count(*) AS count FROM {WEB_LOGS} GROUP BY ALL"
)


def requests_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count service requests per HTTP method, most frequent first."""
    return traffic.count_requests(read_logs(spark, data_dir, "request_logs"), "method")


REQUESTS_BY_METHOD_SQL = (
    "SELECT method, count(*) AS count FROM request_logs GROUP BY ALL"
)


def requests_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count site requests per hour of day, busiest first."""
    return traffic.count_requests(
        read_logs(spark, data_dir).withColumn("hour", utc_hour()), "hour"
    )


REQUESTS_BY_HOUR_SQL = f"""
    SELECT hour(timestamp)::INT AS hour, count(*) AS count FROM {WEB_LOGS} GROUP BY ALL"""


def average_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the site's mean response time."""
    return traffic.compute_mean_response_time(read_logs(spark, data_dir))


AVERAGE_RESPONSE_TIME_SQL = f"""
    SELECT avg(response_time_ms) AS average_response_time_ms FROM {WEB_LOGS}"""


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of site requests that failed."""
    return traffic.compute_overall_error_rate(read_logs(spark, data_dir))


ERROR_RATE_SQL = f"SELECT {ERROR_RATE} AS error_rate FROM {WEB_LOGS}"


def requests_by_path_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count site requests per path using SQL on the web_logs view."""
    return LogView(read_logs(spark, data_dir)).answer("requests_by_path")


def requests_by_status_code_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count site requests per status code using SQL on the web_logs view."""
    return LogView(read_logs(spark, data_dir)).answer("requests_by_status_code")


def average_response_time_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the site's mean response time using SQL on the web_logs view."""
    return LogView(read_logs(spark, data_dir)).answer("average_response_time")


def error_rate_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the site's error rate using SQL on the web_logs view."""
    return LogView(read_logs(spark, data_dir)).answer("error_rate")


def graded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request with its response time grade."""
    return grading.with_grade(read_logs(spark, data_dir)).select(GRADED_COLUMNS)


GRADED_REQUESTS_SQL = (
    f"SELECT log_id, path, response_time_ms, {GRADE} AS grade FROM {WEB_LOGS}"
)


def response_time_grade_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the standard grades with a Python UDF, the same way a custom rule is applied."""
    graded = grading.with_grade(read_logs(spark, data_dir), STANDARD_SCALE.as_rule())
    return graded.select(GRADED_COLUMNS)


RESPONSE_TIME_GRADE_UDF_SQL = GRADED_REQUESTS_SQL


def response_grade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per response time grade, most frequent first."""
    return grading.count_by_grade(read_logs(spark, data_dir))


RESPONSE_GRADE_REPORT_SQL = f"""
    SELECT {GRADE} AS grade, count(*) AS count FROM {WEB_LOGS} GROUP BY ALL"""


def route_grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by grade for each route, with numeric path segments normalized."""
    return grading.count_grades_by_route(read_logs(spark, data_dir))


ROUTE_GRADE_DISTRIBUTION_SQL = f"""
    SELECT {as_route("path")} AS route,
           count(DISTINCT path) AS paths, count(*) AS count,
           count(*) FILTER (response_time_ms <= 50) AS fast,
           count(*) FILTER (response_time_ms BETWEEN 51 AND 150) AS normal,
           count(*) FILTER (response_time_ms > 150) AS slow,
           count(*) FILTER (response_time_ms IS NULL) AS ungraded
    FROM {WEB_LOGS} GROUP BY ALL"""
