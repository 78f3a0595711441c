"""Shared DuckDB SQL fragments used to build each query's SQL statement."""

from collections.abc import Sequence

from logscope.schemas import REQUEST_LOG_FIELDS, WEB_LOG_FIELDS

IS_ERROR = "coalesce(status_code >= 400, false)"
ERROR_COUNT = f"count(*) FILTER ({IS_ERROR})"
ERROR_RATE = f"{ERROR_COUNT} / nullif(count(*), 0)"
GRADE = """CASE WHEN response_time_ms <= 50 THEN '빠름' WHEN response_time_ms <= 150 THEN '보통'
                WHEN response_time_ms > 150 THEN '느림' END"""
FIVE_MINUTE_BUCKET = "time_bucket(INTERVAL 5 MINUTE, timestamp)"


def as_int(text: str) -> str:
    """Return SQL that parses a string column as an integer, or null if it is invalid."""
    whitespace = r"[ \t\n\v\f\r]*"
    return f"try_cast(regexp_extract({text}, '^{whitespace}([+-]?[0-9]+){whitespace}$', 1) AS INTEGER)"


def as_timestamp(text: str) -> str:
    """Return SQL that parses a string column as a timestamp, or null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} >= '0001'
                    THEN try_cast({text} AS TIMESTAMP) END"""


def typed(source: str) -> str:
    """Build a subquery that casts the three typed fields and counts failures in unreadable_fields."""
    casts = {
        "timestamp": as_timestamp("raw.timestamp"),
        "status_code": as_int("raw.status_code"),
        "response_time_ms": as_int("raw.response_time_ms"),
    }
    replacements = ", ".join(f'{expr} AS "{name}"' for name, expr in casts.items())
    failure_flags = (
        f"(raw.{name} IS NOT NULL AND {expr} IS NULL)::INT"
        for name, expr in casts.items()
    )
    return f"""(SELECT * REPLACE ({replacements}), {" + ".join(failure_flags)} AS unreadable_fields
                FROM {source} raw)"""


def csv_files(table: str, fields: Sequence[str]) -> str:
    """Build a subquery with each distinct file's column names, data rows and usable flag."""
    return f"""(
        SELECT file_id, rows[1] AS names, rows[2:] AS data_rows,
               coalesce(list_has_all(rows[1], {list(fields)}), false) AS usable
        FROM (
            SELECT file_id, [
                [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
                 FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
                FOR line IN regexp_split_to_array(content, '\\r?\\n') IF line <> ''] AS rows
            FROM (SELECT DISTINCT file_id, content FROM {table})))"""


def csv_lines(table: str, fields: Sequence[str], extra_columns: str = "") -> str:
    """Build a subquery of the usable files' raw data rows; extra_columns can add line_number."""
    field_exprs = (
        f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
        for name in fields
    )
    return f"""(
        SELECT file_id, {extra_columns} {", ".join(field_exprs)}
        FROM (SELECT file_id, names, unnest(data_rows) AS fields,
                     generate_subscripts(data_rows, 1) AS line_number
              FROM {csv_files(table, fields)} WHERE usable))"""


def closing_times(table: str) -> str:
    """Build a subquery with each distinct file's closed_at in UTC, truncated to the second."""
    return f"""(SELECT DISTINCT file_id, date_trunc('second', make_timestamp(epoch_us(closed_at)))
                       AS closed_at FROM {table})"""


def as_route(path: str) -> str:
    """Return SQL that normalizes a path to a route by replacing numeric segments with {id}."""
    return f"""array_to_string([if(regexp_full_match(part, '[0-9]+'), '{{id}}', part)
                                FOR part IN string_split({path}, '/')], '/')"""


def site_report(source: str) -> str:
    """Build the site traffic report query over a typed source."""
    return f"""
        WITH logs AS {source}
        SELECT 'path' AS section, path, NULL::INT AS status_code, count(*) AS count,
               NULL::DOUBLE AS average_response_time, NULL::DOUBLE AS error_rate
        FROM logs GROUP BY path
        UNION ALL
        SELECT 'status_code', NULL, status_code, count(*), NULL, NULL FROM logs GROUP BY status_code
        UNION ALL
        SELECT 'total', NULL, NULL, count(*), avg(response_time_ms), {ERROR_RATE} FROM logs"""


WEB_LOGS = typed("web_logs")
REQUEST_LOGS = typed("request_logs")
DELIVERED_LOGS = typed("(SELECT DISTINCT * FROM new_web_logs)")
MERGED_LOGS = f"""(
    SELECT *, 'stored' AS origin FROM {WEB_LOGS}
    UNION ALL
    SELECT *, 'new' FROM {DELIVERED_LOGS} WHERE log_id NOT IN (SELECT log_id FROM web_logs))"""
WEB_LOG_LINES = typed(csv_lines("web_log_files", WEB_LOG_FIELDS))
REQUEST_LOG_LINES = typed(csv_lines("request_log_files", REQUEST_LOG_FIELDS))
SCORES = f"(SELECT *, {IS_ERROR} AS failed FROM scored_requests WHERE NOT isnan(score))"
