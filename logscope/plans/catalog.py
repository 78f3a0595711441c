"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logscope.discovery import get_public_functions
from logscope.plans import (
    clusters,
    error_models,
    features,
    latency,
    loading,
    scorers,
    streams,
    traffic,
    trends,
    users,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = get_public_functions(
    traffic,
    latency,
    trends,
    users,
    loading,
    streams,
    features,
    clusters,
    error_models,
    scorers,
)


def get_reference_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, if any. NAME_sql uses the same reference as NAME."""
    constant_name = f"{name.removesuffix('_sql').upper()}_SQL"
    return getattr(inspect.getmodule(QUERIES[name]), constant_name, None)
