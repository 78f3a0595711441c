"""Schemas and CSV dialect for the site's web log and the service's request log."""

WEB_LOG_FIELDS = ("timestamp", "user_id", "path", "status_code", "response_time_ms")
REQUEST_LOG_FIELDS = ("timestamp", "method", "path", "status_code", "response_time_ms")
# Columns common to both logs that most analyses require.
OUTCOME_FIELDS = ("path", "status_code", "response_time_ms")
TIMED_OUTCOME_FIELDS = ("timestamp", *OUTCOME_FIELDS)

WEB_LOG_SCHEMA = (
    "log_id bigint, timestamp timestamp, user_id string, path string, "
    "status_code int, response_time_ms int"
)
REQUEST_LOG_SCHEMA = "timestamp timestamp, method string, path string, status_code int, response_time_ms int"

# Quotes are escaped by doubling and backslashes are literal. If unset, charToEscapeQuoteEscaping
# defaults to NUL, which makes Spark's reader drop NUL characters from the text.
CSV_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
