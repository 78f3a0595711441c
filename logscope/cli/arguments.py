"""CLI arguments, derived from job signatures to keep the two in sync.

Parameters without defaults become positional arguments; those with scalar defaults become options.
"""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from logscope.discovery import get_public_functions
from logscope.jobs import loading, models, reports, streams
from logscope.plans.catalog import QUERIES
from logscope.sources.log_files import FILE_FORMATS, LogFiles

DEFAULT_DISPLAY_ROWS = 20

COMMAND_GROUPS = {
    "report": ("analyse a log", get_public_functions(reports)),
    "load": ("check deliveries and update stored logs", get_public_functions(loading)),
    "model": ("train, choose and apply models", get_public_functions(models)),
    "stream": ("follow a landing folder", get_public_functions(streams)),
    "query": ("run a named query over a folder of Parquet tables", QUERIES),
}


def build_parser() -> ArgumentParser:
    """Build the parser for GROUP JOB ARGUMENTS. The selected function is stored in options.job."""
    parser = ArgumentParser(
        prog="logscope", description="Access-log analytics on Spark."
    )
    group_subparsers = parser.add_subparsers(metavar="GROUP", required=True)
    for group, (help_text, jobs) in COMMAND_GROUPS.items():
        group_parser = group_subparsers.add_parser(group, help=help_text)
        job_subparsers = group_parser.add_subparsers(metavar="JOB", required=True)
        for name, job in jobs.items():
            description = inspect.getdoc(job)
            summary = description.splitlines()[0].replace("%", "%%")
            _add_arguments(
                job_subparsers.add_parser(name, help=summary, description=description),
                job,
            )
    return parser


def build_job_kwargs(options: Namespace, spark: SparkSession) -> dict[str, object]:
    """Build the keyword arguments for options.job."""
    kwargs = {}
    for name, parameter in inspect.signature(options.job).parameters.items():
        if parameter.annotation is SparkSession:
            kwargs[name] = spark
        elif parameter.annotation is LogFiles:
            parse_options = options.strict, options.lenient_timestamps
            kwargs[name] = LogFiles(spark, options.log, options.format, *parse_options)
        elif name in options:
            kwargs[name] = getattr(options, name)
    return kwargs


def _add_arguments(parser: ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is LogFiles:
            _add_log_arguments(parser)
        elif isinstance(parameter.default, str | int | float | None):
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=(
                    parameter.annotation
                    if parameter.annotation in (int, float)
                    else str
                ),
                default=parameter.default,
                help="default: %(default)s",
            )
        elif (
            parameter.default is parameter.empty
            and parameter.annotation is not SparkSession
        ):
            parser.add_argument(name)
    parser.add_argument(
        "--rows", type=int, default=DEFAULT_DISPLAY_ROWS, help="rows to print per table"
    )
    parser.add_argument(
        "--output", help="write whole tables to this new folder as Parquet instead"
    )
    parser.set_defaults(job=job)


def _add_log_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("log", help="a file, folder or pattern of CSV or Parquet files")
    parser.add_argument(
        "--format", choices=FILE_FORMATS, help="default: by the path's ending"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on any unreadable value"
    )
    parser.add_argument(
        "--lenient-timestamps",
        action="store_true",
        help="also read spaces, fractions and zones",
    )
