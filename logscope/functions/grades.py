"""Classify response times into speed grades."""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

GradeRule = Callable[[int], str | None]


@dataclass(frozen=True)
class GradeScale:
    """Three grade labels, with inclusive response time thresholds for fast and normal."""

    # Default thresholds, and the Korean labels for fast, normal and slow used in reports.
    fast_up_to_ms: int = 50
    normal_up_to_ms: int = 150
    names: tuple[str, str, str] = ("빠름", "보통", "느림")

    def level(self, response_time: Column) -> Column:
        """Return 0 for fast, 1 for normal, 2 for slow, or null if the response time is null."""
        return (
            F.when(response_time <= self.fast_up_to_ms, 0)
            .when(response_time <= self.normal_up_to_ms, 1)
            .when(response_time.isNotNull(), 2)
        )

    def grade(self, response_time: Column) -> Column:
        """Return the grade label for a response time."""
        return F.get(F.lit(list(self.names)), self.level(response_time))

    def as_rule(self) -> GradeRule:
        """Return the scale as a Python function that custom rules can wrap or extend."""
        bounds = (self.fast_up_to_ms, self.normal_up_to_ms)
        labels = self.names
        return lambda response_time_ms: labels[
            sum(response_time_ms > bound for bound in bounds)
        ]


STANDARD_SCALE = GradeScale()


def grade_by_rule(rule: GradeRule, response_time: Column) -> Column:
    """Grade response times by applying a custom Python rule in an Arrow UDF.

    The rule is called once per distinct non-null response time in each Arrow batch,
    so it must be a pure function.
    """

    @F.arrow_udf("string")
    def grade(response_times: pa.Array) -> pa.Array:
        encoded = response_times.dictionary_encode()
        grades = [rule(time_ms) for time_ms in encoded.dictionary.to_pylist()]
        return pa.array(grades, pa.string()).take(encoded.indices)

    return grade(response_time)
