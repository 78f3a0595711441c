"""Parse delivered CSV files, each with its own header and column order.

Lines end in LF or CRLF, empty lines are skipped and the first line is the header. Multiline fields
are not supported; request_log reads the only log type that allows them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.errors import require_columns
from logscope.functions.csv_text import (
    column_names,
    unquote_field,
    first_line,
    split_fields,
    split_lines,
)
from logscope.operators.reuse import prevent_inlining

FILE_KEYS = ("file_id", "file_name")


class CsvFiles:
    """A parser for CSV files stored as rows with file_id, file_name and content.

    Each file is parsed by the task that reads it, so no text is shuffled. Files too large for one
    task do not fit in a table cell either; CsvFolder splits those across tasks. The `carried`
    columns are passed through to each line.
    """

    def __init__(self, contents: DataFrame, carried: Sequence[str] = ()):
        self._keys = (*FILE_KEYS, *carried)
        require_columns(contents, *self._keys, "content")
        self.spark = contents.sparkSession
        self._contents = contents

    def ids(self) -> DataFrame:
        """Return the file_id of every file."""
        return self._contents.select("file_id")

    def files(self, required: Sequence[str]) -> DataFrame:
        """Return each file's header and missing required columns, both null for an empty file."""
        with_layout = with_header_layout(self._headers(), (), required)
        return with_layout.select(*FILE_KEYS, "header", "missing_columns")

    def lines(
        self,
        columns: Sequence[str],
        required: Sequence[str] | None = None,
        numbered: bool = False,
    ) -> DataFrame:
        """Return one row per data line, with its file keys and the given columns as strings.

        Fields that are empty, missing from the line or not in the header are null. missing_columns
        lists the required columns (all by default) absent from the header. is_ragged flags lines
        whose field count differs from the header's. numbered adds a 1-based line_number per file.
        """
        lines = self._lines_with_layout(
            columns, columns if required is None else required, numbered
        )
        projected = lines.selectExpr(
            "*", f"{split_fields('line')} AS fields"
        ).selectExpr(
            *self._keys,
            *(["line_number"] if numbered else []),
            "missing_columns",
            "size(fields) != width AS is_ragged",
            *(f"get(fields, {name}_place) AS {name}" for name in columns),
        )
        return projected.withColumns(
            {name: F.expr(unquote_field(name)) for name in columns}
        )

    def records(self, columns: Sequence[str], numbered: bool = False) -> DataFrame:
        """Return the data lines of files whose header contains all the given columns."""
        valid_lines = self.lines(columns, numbered=numbered).filter(has_all_columns())
        return valid_lines.drop("missing_columns", "is_ragged")

    def _headers(self) -> DataFrame:
        return self._contents.selectExpr(
            *FILE_KEYS, f"{first_line('content')} AS header"
        )

    def _lines_with_layout(
        self, columns: Sequence[str], required: Sequence[str], numbered: bool
    ) -> DataFrame:
        split_files = self._contents.selectExpr(
            *self._keys, f"{split_lines('content')} AS lines"
        )
        files = with_header_layout(
            split_files.selectExpr("*", "get(lines, 0) AS header"), columns, required
        )
        layout_columns = files.drop("lines", "header").columns
        lines = files.selectExpr(
            *layout_columns, "posexplode(lines) AS (line_number, line)"
        )
        line_number = F.col("line_number")
        data_lines = lines.filter(line_number > 0).withColumn(
            "line_number", line_number.cast("long")
        )
        return data_lines if numbered else data_lines.drop("line_number")


def has_all_columns() -> Column:
    """Match rows of CsvFiles.files or CsvFiles.lines that have a header with all required columns."""
    return F.col("missing_columns").eqNullSafe("")


def with_header_layout(
    files: DataFrame, columns: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Parse each file's header once, adding column positions and missing required columns."""
    required_array_sql = f"array({', '.join(map(repr, required))})"
    with_layout = files.selectExpr(
        "*", f"{column_names('header')} AS names"
    ).selectExpr(
        *files.columns,
        "size(names) AS width",
        f"array_join(array_except({required_array_sql}, names), ', ') AS missing_columns",
        *(
            f"int(array_position(names, '{name}')) - 1 AS {name}_place"
            for name in columns
        ),
    )
    return prevent_inlining(with_layout, "missing_columns")
