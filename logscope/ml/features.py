"""Numeric request features, their scaling, and aggregation into weighted training points."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from logscope.functions.clock import utc_hour
from logscope.ml.labels import ClassCounts
from logscope.ml.path_index import PathIndex, count_paths, index_paths
from logscope.operators.reuse import materialize, materialized, release
from logscope.sources.prepare import drop_null_rows

# Maps each feature (always an integer) to the log column it is derived from.
FEATURE_SOURCES = {
    "path_index": "path",
    "status_code": "status_code",
    "response_time_ms": "response_time_ms",
    "hour": "timestamp",
}


@dataclass(frozen=True)
class Scaling:
    """Mean and sample standard deviation of each feature."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def learn(
        cls, counts_df: DataFrame, features: Sequence[str], totals: Sequence[Row]
    ) -> "Scaling":
        """Fit the scaling on rows weighted by `count`, given their feature_totals.

        If a feature varies within a row's requests, the row holds its mean and <feature>_variance.
        Values are centred before squaring to avoid catastrophic cancellation with large numbers.
        """
        n = sum(row["count"] for row in totals)
        means = {
            name: sum(row[name] for row in totals) / max(n, 1) for name in features
        }

        def sum_squares_sql(name: str) -> str:
            within_var = (
                f"{name}_variance" if f"{name}_variance" in counts_df.columns else "0"
            )
            return f"sum(count * (pow({name} - {means[name]!r}D, 2) + {within_var})) AS {name}"

        sum_squares = counts_df.selectExpr(*map(sum_squares_sql, features)).first()
        variances = {
            name: (sum_squares[name] or 0.0) / max(n - 1, 1) for name in features
        }
        return cls(
            means, {name: math.sqrt(variance) for name, variance in variances.items()}
        )

    def standardize(self, name: str, value: float) -> float:
        """Return the z-score of a feature value, or 0 for a constant feature."""
        stddev = self.deviations[name]
        return (value - self.means[name]) / stddev if stddev else 0.0

    def scaled(self, name: str) -> Column:
        """Return the feature's z-score as a column expression, preserving nulls."""
        if not self.deviations[name]:
            return F.when(F.col(name).isNotNull(), 0.0)
        return (F.col(name) - self.means[name]) / self.deviations[name]

    def with_scaled(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add a standardized copy of each feature, named by scaled_name."""
        return df.withColumns(
            {scaled_name(name): self.scaled(name) for name in features}
        )


@dataclass(frozen=True)
class Points:
    """The distinct feature vectors in a log, each with its request count.

    Training with `count` as the sample weight is equivalent to training on individual requests. The
    log is scanned only once, and later passes run over a narrow, materialized numeric table.
    """

    table: DataFrame
    features: Sequence[str]
    paths: PathIndex
    scaling: Scaling
    parts: list[Row]

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
    ) -> "Points":
        """Aggregate complete rows by features and low-cardinality group_cols, e.g. label or fold.

        If group_cols includes split, the path index and scaling are fitted on training rows only.
        """
        has_split = "split" in group_cols
        is_train = F.col("split") == "train" if has_split else F.lit(True)
        with materialized(count_points(df, features, group_cols)) as points_df:
            counts_df = (
                points_df.filter(is_train)
                .groupBy("path")
                .agg(F.sum("count").alias("count"))
            )
            paths = PathIndex(index_paths(counts_df))
            table = materialize(paths.attach(points_df).drop("path"))

        totals = feature_totals(table, features, group_cols)
        train_totals = [
            row for row in totals if not has_split or row["split"] == "train"
        ]
        scaling = Scaling.learn(table.filter(is_train), features, train_totals)
        return cls(table, features, paths, scaling, totals)

    def having(self, column: str, *values: object) -> "Points":
        """Filter a grouping column to the given values, keeping the same path index and scaling."""
        totals = [row for row in self.parts if row[column] in values]
        return replace(
            self, table=self.table.filter(F.col(column).isin(*values)), parts=totals
        )

    def close(self) -> None:
        """Release the materialized table, which fitted models do not need. Keep the path index."""
        release(self.table)

    def size(self) -> int:
        """Return the number of rows in the table."""
        return sum(row["points"] for row in self.parts)

    def classes(self) -> ClassCounts:
        """Return the request count per class. The points must be grouped by label."""
        return ClassCounts.of(self.parts)

    def scaled(self) -> DataFrame:
        """Return the table with a standardized copy of each feature."""
        return self.scaling.with_scaled(self.table, self.features)


def scaled_name(feature: str) -> str:
    """Return the name of a feature's standardized column, without the unit suffix."""
    return f"{feature.removesuffix('_ms')}_scaled"


def filter_complete_rows(logs: DataFrame, features: Sequence[str]) -> DataFrame:
    """Drop requests with a null in any feature's source column."""
    return drop_null_rows(logs, *(FEATURE_SOURCES[name] for name in features))


def with_features(
    logs: DataFrame, paths: PathIndex, features: Sequence[str]
) -> DataFrame:
    """Add path_index and, if it is among the features, hour."""
    return paths.attach(_with_hour(logs, features))


def count_points(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Count requests by features and group_cols, using path in place of path_index."""
    keys = ["path", *_non_path_features(features), *group_cols]
    return _with_hour(df, features).groupBy(*keys).count()


def feature_totals(
    counts_df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> list[Row]:
    """Collect row counts, request counts and weighted feature sums by low-cardinality columns."""
    sum_exprs = (F.expr(f"sum(double({name}) * count) AS {name}") for name in features)
    count_exprs = F.count("*").alias("points"), F.sum("count").alias("count")
    totals_df = counts_df.groupBy(*by).agg(*count_exprs, *sum_exprs)
    return totals_df.filter("count > 0").collect()


def standardized_features(
    logs: DataFrame, features: Sequence[str] = tuple(FEATURE_SOURCES)
) -> DataFrame:
    """Return log_id and the standardized features for each request with no missing features.

    Path counts and the moments of the other features are computed in a single pass.
    """
    complete_df = _with_hour(filter_complete_rows(logs, features), features)
    other_features = _non_path_features(features)
    means = (F.avg(name).alias(name) for name in other_features)
    variances = (F.var_pop(name).alias(f"{name}_variance") for name in other_features)
    path_stats_df = index_paths(count_paths(complete_df, *means, *variances))
    scaling = Scaling.learn(
        path_stats_df, features, feature_totals(path_stats_df, features)
    )
    scaled_df = scaling.with_scaled(
        PathIndex(path_stats_df).attach(complete_df), features
    )
    return scaled_df.select("log_id", *map(scaled_name, features))


def _with_hour(logs: DataFrame, features: Sequence[str]) -> DataFrame:
    return logs.withColumn("hour", utc_hour()) if "hour" in features else logs


def _non_path_features(features: Sequence[str]) -> list[str]:
    return [name for name in features if name != "path_index"]
