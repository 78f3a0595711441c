"""SparkSession setup. The library runs on any session; these settings only improve performance."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Only affects how timestamps are displayed: no result depends on the session time zone.
    "spark.sql.session.timeZone": "UTC",
    # Parsing log text is CPU-bound, so even a few megabytes benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Iterative jobs and streams reuse their plans; the default 100-class cache evicts their code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs about a millisecond per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Configure master and resources via spark-submit or settings."""
    conf = {**SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName("logscope").config(map=conf).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings for the duration of a with block, then restore the previous values."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
