"""Error labels, class weights and deterministic random splits."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from logscope.errors import MissingClassError, require_columns
from logscope.functions.requests import is_error

SEED = 42
TEST_FRACTION = 0.2


@dataclass(frozen=True)
class ClassCounts:
    """Request counts for the normal and error classes."""

    normal: int
    errors: int

    @classmethod
    def of(cls, rows: Sequence[Row]) -> "ClassCounts":
        """Sum the rows' `count` values by label."""
        return cls(
            *(
                sum(row["count"] for row in rows if row.label == label)
                for label in (0, 1)
            )
        )

    @property
    def total(self) -> int:
        return self.normal + self.errors

    def require_both(self) -> None:
        """Raise MissingClassError unless both classes are present."""
        if not (self.normal and self.errors):
            raise MissingClassError(
                "cannot train an error model, a class is missing: the training rows hold "
                f"{self.errors} errors and {self.normal} normal requests"
            )

    def own_count(self) -> Column:
        """Return the size of each labelled row's class."""
        return (
            F.when(F.col("label") == 1, self.errors).otherwise(self.normal).cast("long")
        )

    def balancing_weight(self) -> Column:
        """Return the sample weight that balances the two classes, or null if a class is missing."""
        if not (self.normal and self.errors):
            return F.lit(None).cast("double")
        return self.total / (2 * self.own_count())


def with_label(logs: DataFrame) -> DataFrame:
    """Add a label column: 1.0 for an error, otherwise 0.0."""
    return logs.withColumn("label", is_error().cast("double"))


def count_classes(logs: DataFrame) -> DataFrame:
    """Count requests per label."""
    return with_label(logs).groupBy("label").count()


def with_class_weight(logs: DataFrame) -> DataFrame:
    """Add label, class_count and a weight column that balances the two classes."""
    counts = ClassCounts.of(count_classes(logs).collect())
    return with_label(logs).withColumns(
        {"class_count": counts.own_count(), "weight": counts.balancing_weight()}
    )


def with_split(
    logs: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a train/test split column. Unlike randomSplit, it is independent of partitioning."""
    require_columns(logs, "log_id")
    return logs.withColumn(
        "split",
        F.when(_deterministic_uniform(seed) < test_fraction, "test").otherwise("train"),
    )


def with_fold(logs: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a deterministic fold column with values from 0 to num_folds - 1."""
    require_columns(logs, "log_id")
    return logs.withColumn(
        "fold", (_deterministic_uniform(seed) * num_folds).cast("int")
    )


def _deterministic_uniform(seed: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and log_id."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "log_id"), 11) / 2.0**53
