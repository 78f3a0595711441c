"""Cluster requests by path, status and response time."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.errors import InputError
from logscope.functions.constants import array_literal
from logscope.functions.grades import STANDARD_SCALE
from logscope.ml.features import Points, Scaling, filter_complete_rows, with_features
from logscope.ml.kmeans import (
    MAX_ITERATIONS,
    Centres,
    KMeans,
    get_centres,
    request_weighted_mean,
    with_nearest_centre,
)
from logscope.ml.labels import SEED
from logscope.ml.path_index import PathIndex
from logscope.ml.saving import load_model, save_model
from logscope.ml.trials import argmax_score
from logscope.operators.small_tables import small_table

FEATURES = ("path_index", "status_code", "response_time_ms")
OUTLIER_DISTANCE = 3.0


@dataclass(frozen=True)
class ClusterModel:
    """Standardized cluster centres, with the path index and scaling used to featurize requests."""

    paths: PathIndex
    scaling: Scaling
    centres: Centres

    def assign(self, logs: DataFrame) -> DataFrame:
        """Return each complete request with its nearest cluster and distance to that centre."""
        df = with_features(filter_complete_rows(logs, FEATURES), self.paths, FEATURES)
        df = self.scaling.with_scaled(df, FEATURES).withColumn(
            "centres", self.centres_column()
        )
        nearest = with_nearest_centre(df, FEATURES, len(self.centres))
        return nearest.select(*logs.columns, "cluster", F.sqrt("gap").alias("distance"))

    def flag_outliers(
        self, logs: DataFrame, max_distance: float = OUTLIER_DISTANCE
    ) -> DataFrame:
        """Assign clusters and set is_outlier for requests beyond max_distance from every centre."""
        return self.assign(logs).withColumn(
            "is_outlier", F.col("distance") > max_distance
        )

    def centres_column(self) -> Column:
        """Return all centres as a nested array literal."""
        return array_literal(self.centres, "array<array<double>>")

    def save(self, model_dir: str) -> None:
        """Save this model as the current model in the directory."""
        parameters = {"scaling": asdict(self.scaling), "centres": self.centres}
        save_model(model_dir, "cluster_model", self.paths, parameters)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ClusterModel":
        """Load the current model from the directory."""
        paths, parameters = load_model(spark, model_dir, "cluster_model")
        return cls(paths, Scaling(**parameters["scaling"]), parameters["centres"])


class Clustering:
    """A k-means fit on typed logs, with its reports. Cluster 0 has the lowest response time."""

    def __init__(self, logs: DataFrame, k: int = 3, seed: int = SEED):
        if k < 1:
            raise InputError(f"cannot make {k} clusters")
        points = _points(logs)
        self._logs = logs
        self._kmeans = KMeans(points)
        (centres,) = self._kmeans.fit([k], seed)
        self.model = ClusterModel(
            points.paths, points.scaling, _sort_by_response_time(centres)
        )

    def assignments(self) -> DataFrame:
        """Return the cluster assignment of every request with complete features."""
        assigned = self.model.assign(self._logs)
        return assigned.select(
            "log_id", "path", "status_code", "response_time_ms", "cluster"
        )

    def samples(self, size: int = 10) -> DataFrame:
        """Return the first `size` requests, ordered by cluster and log_id."""
        return (
            self.assignments().orderBy("cluster", "log_id").limit(size).drop("log_id")
        )

    def summary(self) -> DataFrame:
        """Return the size, response time stats and centre of each non-empty cluster, in order."""
        time_col = "response_time_ms"
        return (
            self._kmeans.nearest({0: self.model.centres})
            .groupBy("cluster")
            .agg(
                F.sum("count").alias("count"),
                request_weighted_mean(time_col).alias("avg_response_time_ms"),
                F.max(time_col).alias("max_response_time_ms"),
                F.min(time_col).alias("min_response_time_ms"),
            )
            .withColumn("centre", F.get(self.model.centres_column(), F.col("cluster")))
            .orderBy("cluster")
        )


def compare_cluster_counts(
    logs: DataFrame, k_values: Sequence[int] = range(2, 9), seed: int = SEED
) -> DataFrame:
    """Fit k-means for each k and flag the fit with the best separation score.

    Let a and b be a request's squared distances to its nearest and second-nearest centres. Cost is
    the sum of a, and separation is the mean of 1 - a / b: a simplified silhouette score that avoids
    pairwise distances between requests.
    """
    points = _points(logs)
    kmeans = KMeans(points)
    fits = {
        len(centres): _sort_by_response_time(centres)
        for centres in kmeans.fit(k_values, seed)
    }
    metrics_df = (
        kmeans.nearest(fits)
        .groupBy("fit")
        .agg(
            F.sum("count"),
            F.sum(F.col("gap") * F.col("count")),
            request_weighted_mean("if(next_gap > 0, 1 - gap / next_gap, 0)"),
        )
    )
    metrics_by_k = {k: metrics for k, *metrics in metrics_df.collect()}
    points.close()
    results = []
    for k, centres in sorted(fits.items()):
        row_count, cost, separation = metrics_by_k.get(k, (0, 0.0, None))
        results.append((k, row_count, centres, cost, separation))
    best_index = argmax_score([separation for *_, separation in results])
    return small_table(
        logs.sparkSession,
        [(*result, index == best_index) for index, result in enumerate(results)],
        "k int, row_count bigint, centres array<array<double>>, cost double, "
        "separation double, chosen boolean",
    )


def clusters_from_grades(
    logs: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Run k-means initialized from the three speed grades, so cluster ids keep their meaning.

    Returns the size and unstandardized feature means of each non-empty cluster.
    """
    points = _points(logs)
    kmeans = KMeans(points)
    grades = kmeans.group(STANDARD_SCALE.level(F.col("response_time_ms")))
    initial_centres = get_centres(grades, len(STANDARD_SCALE.names))
    (clusters,) = kmeans.iterate([initial_centres], max_iterations, tolerance=0.0)
    points.close()
    schema = ", ".join(
        ["cluster int, count bigint", *(f"avg_{name} double" for name in FEATURES)]
    )
    rows = [(cluster.number, cluster.size, *cluster.means) for cluster in clusters]
    return small_table(logs.sparkSession, rows, schema)


def _points(logs: DataFrame) -> Points:
    return Points.of(filter_complete_rows(logs, FEATURES), FEATURES)


def _sort_by_response_time(centres: Centres) -> Centres:
    return sorted(centres, key=lambda centre: centre[::-1])
