"""Parse integers and timestamps from log text. Invalid values become null.

Spark's casts are more permissive than the log format, so each cast is guarded by a format check.
The guards use byte comparisons where possible: a regex is several times as expensive as the cast
itself, and parsing runs on every row of every analysis.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A\s*+[+-]?+\d++\s*+\z"
# Capture groups: date, hours and minutes, seconds, fraction (truncated to microseconds), offset.
LENIENT_TIMESTAMP_PATTERN = (
    r"\A\s*+(?!0000)(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(?::(\d\d)(?:\.(\d{1,6})\d{0,3})?"
    r"(Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?)?)?\s*+\z"
)


def parse_int(name: str) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit int, ignoring surrounding ASCII whitespace.

    The cast also trims control characters, so the fast path requires a digit at both ends.
    Decimals are filtered out by the regex because the cast rejects them with a slow exception.
    """
    digit_at_both_ends = (
        f"{_starts_with_digit(name)} AND {_starts_with_digit(f'reverse({name})')}"
    )
    guard = f"{digit_at_both_ends} AND NOT contains({name}, '.') OR {name} RLIKE r'{INTEGER_PATTERN}'"
    return F.expr(f"CASE WHEN {guard} THEN try_cast({name} AS INT) END")


def parse_timestamp(name: str) -> Column:
    """Parse a timestamp in strict yyyy-MM-ddTHH:mm:ss format as UTC.

    The cast validates digits and dates, but also accepts padding, signs, short fields, fractions
    and time zones. Checking the length, both ends and three separators rules those out.
    """

    def byte_at(position: int) -> str:
        return f"string(substr(binary({name}), {position}, 1))"

    guard = (
        f"octet_length({name}) = 19 AND {name} >= '0001' AND {name} < ':' AND {byte_at(5)} = '-' "
        f"AND {byte_at(11)} = 'T' AND {byte_at(17)} = ':' AND {_starts_with_digit(byte_at(19))}"
    )
    return as_utc(
        F.expr(f"CASE WHEN {guard} THEN try_cast({name} AS TIMESTAMP_NTZ) END")
    )


def parse_lenient_timestamp(name: str) -> Column:
    """Parse a timestamp, allowing a space for the T, omitted seconds or time, fractions and offsets.

    Missing parts default to zero and the time zone to UTC. Surrounding ASCII whitespace is ignored.
    """

    def extract(group: int, default: str) -> Column:
        matched = F.regexp_extract(name, LENIENT_TIMESTAMP_PATTERN, group)
        return F.coalesce(F.nullif(matched, F.lit("")), F.lit(default))

    parts = (
        extract(1, ""),
        extract(2, "00:00"),
        extract(3, "00"),
        extract(4, "0"),
        extract(5, "Z"),
    )
    normalized = F.format_string("%sT%s:%s.%s%s", *parts)
    fallback = F.when(
        F.col(name).rlike(LENIENT_TIMESTAMP_PATTERN),
        normalized.try_cast("timestamp_ltz"),
    )
    return F.coalesce(parse_timestamp(name), fallback)


def as_utc(timestamp_ntz: Column) -> Column:
    """Interpret a TIMESTAMP_NTZ column as UTC, truncated to seconds."""
    return F.timestamp_seconds(F.unix_timestamp(timestamp_ntz))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM-ddTHH:mm:ss in UTC, as expected by parse_timestamp."""
    seconds = F.unix_seconds(timestamp)
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).cast("string")
    hour = F.pmod(F.floor(seconds / 3600), 24)
    minute = F.pmod(F.floor(seconds / 60), 60)
    formatted = F.format_string(
        "%sT%02d:%02d:%02d", day, hour, minute, F.pmod(seconds, 60)
    )
    return F.when(timestamp.isNotNull(), formatted)


def _starts_with_digit(expr: str) -> str:
    """Build a SQL predicate for a leading ASCII digit. ':' follows '9' in code-point order."""
    return f"{expr} >= '0' AND {expr} < ':'"
