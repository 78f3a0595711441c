"""Spark SQL version of the site traffic report: a view of the typed log and four queries on it."""

from pyspark.sql import DataFrame

from logscope.errors import require_columns
from logscope.functions.requests import MIN_ERROR_STATUS

DEFAULT_VIEW = "web_logs"

COUNT_BY_PATH_SQL = "SELECT path, count(*) AS count FROM IDENTIFIER(:view) GROUP BY ALL"
COUNT_BY_STATUS_SQL = (
    "SELECT status_code, count(*) AS count FROM IDENTIFIER(:view) GROUP BY ALL"
)

STATEMENTS = {
    "requests_by_path": f"{COUNT_BY_PATH_SQL} ORDER BY count DESC, path",
    "requests_by_status_code": f"{COUNT_BY_STATUS_SQL} ORDER BY count DESC, status_code",
    "average_response_time": """
        SELECT avg(response_time_ms) AS average_response_time_ms FROM IDENTIFIER(:view)""",
    "error_rate": f"""
        SELECT try_divide(count_if(status_code >= {MIN_ERROR_STATUS}), count(*)) AS error_rate
        FROM IDENTIFIER(:view)""",
}

REPORT_STATEMENT = """
    SELECT 'path' AS section, path, CAST(NULL AS INT) AS status_code, count,
           CAST(NULL AS DOUBLE) AS average_response_time, CAST(NULL AS DOUBLE) AS error_rate
    FROM ({by_path})
    UNION ALL
    SELECT 'status_code', NULL, status_code, count, NULL, NULL FROM ({by_status})
    UNION ALL
    SELECT 'total', NULL, NULL, (SELECT count(*) FROM IDENTIFIER(:view)),
           ({average_response_time}), ({error_rate})
    ORDER BY section, count DESC, path, status_code
""".format(by_path=COUNT_BY_PATH_SQL, by_status=COUNT_BY_STATUS_SQL, **STATEMENTS)


class LogView:
    """A typed log registered as a temporary view. Concurrent callers need distinct view names."""

    def __init__(self, logs: DataFrame, name: str = DEFAULT_VIEW):
        require_columns(logs, "path", "status_code", "response_time_ms")
        logs.createOrReplaceTempView(name)
        self.name = name
        self._spark = logs.sparkSession

    def answer(self, query_name: str) -> DataFrame:
        """Run the named query from STATEMENTS. Each query reads a single column of the log."""
        return self._spark.sql(STATEMENTS[query_name], args={"view": self.name})

    def traffic_report(self) -> DataFrame:
        """Combine all four query results, in the same layout as traffic.traffic_report."""
        return self._spark.sql(REPORT_STATEMENT, args={"view": self.name})
