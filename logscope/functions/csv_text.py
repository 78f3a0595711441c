"""Parse CSV text with built-in string functions. Each helper takes and returns a SQL expression.

Spark's CSV reader applies one column order to all files, but the order varies between input files.
"""

# Possessive quantifiers prevent a regex stack overflow on very long fields.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
FIRST_LINE_PATTERN = r"\A(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)"


def split_lines(content: str) -> str:
    """Split file content on LF or CRLF and drop empty lines."""
    return rf"array_remove(split(replace({content}, '\r\n', '\n'), '\n'), '')"


def first_line(content: str) -> str:
    """Extract the first non-empty line, or null, without splitting the rest of the file."""
    return f"nullif(regexp_extract({content}, r'{FIRST_LINE_PATTERN}', 1), '')"


def split_fields(line: str) -> str:
    """Split a line into fields, preserving quotes. Only lines with quotes use the slower regex."""
    regex_split = f"regexp_extract_all({line} || ',', r'{FIELD_PATTERN}', 1)"
    return f"""if(contains({line}, '"'), {regex_split}, split({line}, ','))"""


def unquote_field(field: str) -> str:
    """Unquote and unescape a field. Empty fields become null."""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL
                    WHEN startswith({field}, '"') AND {field} LIKE '"%"' THEN {unquoted}
                    ELSE {field} END"""


def column_names(header: str) -> str:
    """Parse a header line into column names."""
    return f"transform({split_fields(header)}, name -> {unquote_field('name')})"
