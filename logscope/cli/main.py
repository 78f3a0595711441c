"""Run one job or named query and print its results as JSON."""

import json
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from logscope.cli.arguments import build_parser, build_job_kwargs
from logscope.cli.output import render_result
from logscope.errors import InputError, plain_input_errors
from logscope.session import build_session

EXIT_INPUT_ERROR = 2
PATH_ERROR_CONDITIONS = (
    "PATH_NOT_FOUND",
    "PATH_ALREADY_EXISTS",
    "UNABLE_TO_INFER_SCHEMA",
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the CLI and return the exit code. Input errors print one line, not a stack trace."""
    options = build_parser().parse_args(argv)
    spark = spark or build_session()
    try:
        with plain_input_errors():
            result = options.job(**build_job_kwargs(options, spark))
            rendered = render_result(result, options.rows, options.output)
    except InputError as exc:
        return _report_input_error(str(exc))
    except AnalysisException as exc:
        if exc.getCondition() not in PATH_ERROR_CONDITIONS:
            raise
        return _report_input_error(exc.getMessage())
    print(json.dumps(rendered, ensure_ascii=False, indent=2))
    return 0


def _report_input_error(message: str) -> int:
    print(f"logscope: {message}", file=sys.stderr)
    return EXIT_INPUT_ERROR
