"""Fit several models concurrently and select the best."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_FITS = 8


def run_fits_concurrently[Result](
    spark: SparkSession, fit_fns: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run fits in threads and return results in order. One fit's serial jobs leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_fn)) for fit_fn in fit_fns
        ]
        return [future.result() for future in futures]


def argmax_score(scores: Sequence[float | None]) -> int:
    """Return the first index of the highest score, ranking None lowest."""
    return max(
        range(len(scores)), key=lambda i: (scores[i] is not None, scores[i] or 0.0)
    )
