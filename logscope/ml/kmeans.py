"""Weighted k-means, with one Spark aggregation per iteration for any number of fits.

MLlib's KMeans does not accept initial centres, and its own initialization ignores weights.
When one point represents a third of the log, it can converge to several times the attainable cost.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.ml.features import Points, scaled_name
from logscope.operators.small_tables import cross_join_settings

MAX_ITERATIONS = 20
TOLERANCE = 1e-3
RESTARTS = 8
NUM_INIT_CANDIDATES = 4
# The grid has 33 cells per feature: 0.25 standard deviations wide at the mean, wider in the tails.
CELLS_PER_STDDEV = 4
MAX_CELL_INDEX = 16

# Standardized centres indexed by cluster ID; None for an empty cluster.
type Centres = list[list[float] | None]


class Cluster(NamedTuple):
    """A non-empty cluster: its ID, request count, feature means and standardized centre."""

    number: int
    size: int
    means: list[float]
    centre: list[float]


class KMeans:
    """Clusters request-weighted points by Euclidean distance on standardized features."""

    def __init__(self, points: Points):
        self._scaling = points.scaling
        self._features = points.features
        self._scaled = points.scaled()

    def fit(self, k_values: Sequence[int], seed: int) -> list[Centres]:
        """Return the fitted centres for each value of k.

        Each fit is initialized from the best of several k-means++ runs on a coarse grid, which has
        a fixed number of cells and does not depend on how the points are partitioned.
        """
        cells = self.group(self._grid_cell())
        if not cells:
            return [np.zeros((k, len(self._features))).tolist() for k in k_values]
        initial_centres = [
            self._filled(_init_centres(cells, k, np.random.default_rng(seed)))
            for k in k_values
        ]
        fitted = self.iterate(initial_centres, MAX_ITERATIONS, TOLERANCE)
        return [
            self._filled(get_centres(clusters, k))
            for clusters, k in zip(fitted, k_values)
        ]

    def iterate(
        self, initial_centres: Sequence[Centres], max_iterations: int, tolerance: float
    ) -> list[list[Cluster]]:
        """Run Lloyd's algorithm from each set of initial centres.

        A fit converges once updating its centres lowers the cost per request by at most tolerance.
        """
        active_fits, results = dict(enumerate(initial_centres)), {}
        for _ in range(max_iterations):
            if not active_fits:
                break
            clusters_by_fit = self._clusters_by_fit(self.nearest(active_fits))
            results.update(clusters_by_fit)
            active_fits = {
                fit_id: get_centres(clusters, len(active_fits[fit_id]))
                for fit_id, clusters in clusters_by_fit.items()
                if _mean_squared_shift(clusters, active_fits[fit_id]) > tolerance
            }
        return [results.get(fit_id, []) for fit_id in range(len(initial_centres))]

    def nearest(self, fits: Mapping[int, Centres]) -> DataFrame:
        """Return one row per point and fit, with the columns added by with_nearest_centre."""
        df = cross_join_settings(
            self._scaled, fits.items(), "fit int, centres array<array<double>>"
        )
        return with_nearest_centre(df, self._features, max(map(len, fits.values())))

    def group(self, cluster_id: Column) -> list[Cluster]:
        """Group the points into clusters by a low-cardinality column."""
        assigned_df = self._scaled.withColumns({"fit": F.lit(0), "cluster": cluster_id})
        return self._clusters_by_fit(assigned_df).get(0, [])

    def _clusters_by_fit(self, assigned_df: DataFrame) -> dict[int, list[Cluster]]:
        feature_means = F.array(
            [request_weighted_mean(name) for name in self._features]
        )
        stats_df = assigned_df.groupBy("fit", "cluster").agg(
            F.sum("count"), feature_means
        )
        clusters_by_fit = {}
        for fit_id, cluster_id, size, means in sorted(stats_df.collect()):
            centre = list(map(self._scaling.standardize, self._features, means))
            clusters_by_fit.setdefault(fit_id, []).append(
                Cluster(cluster_id, size, means, centre)
            )
        return clusters_by_fit

    def _grid_cell(self) -> Column:
        bound, cell_id = F.lit(MAX_CELL_INDEX), F.lit(0)
        for name in self._features:
            bin_index = F.rint(F.asinh(scaled_name(name)) * CELLS_PER_STDDEV).cast(
                "int"
            )
            cell_id = cell_id * (2 * bound + 1) + F.least(
                F.greatest(bin_index, -bound), bound
            )
        return cell_id

    def _filled(self, centres: Centres) -> Centres:
        """Replace each missing centre with the point farthest from its nearest existing centre."""
        centres = list(centres)
        while None in centres:
            farthest = F.max(F.struct("gap", *map(scaled_name, self._features)))
            _, *coords = self.nearest({0: centres}).agg(farthest).first()[0]
            centres[centres.index(None)] = coords
        return centres


def with_nearest_centre(
    df: DataFrame, features: Sequence[str], max_k: int
) -> DataFrame:
    """Assign each standardized row to the nearest centre in its `centres` column.

    Adds `cluster`, the ID of the nearest centre (the lowest on a tie), as well as `gap` and
    `next_gap`, the squared distances to the nearest and second-nearest centres.
    """

    def squared_distance_sql(cluster_id: int) -> str:
        return " + ".join(
            f"pow({scaled_name(name)} - get(centres, {cluster_id})[{dim}], 2)"
            for dim, name in enumerate(features)
        )

    dist_cols = {i: f"_gap{i}" for i in range(max_k)}
    when_clauses = " ".join(f"WHEN {col} THEN {i}" for i, col in dist_cols.items())
    other_dists = ", ".join(
        f"if(cluster = {i}, NULL, {col})" for i, col in dist_cols.items()
    )
    return (
        df.selectExpr(
            "*",
            *(f"{squared_distance_sql(i)} AS {col}" for i, col in dist_cols.items()),
        )
        .selectExpr("*", f"least(NULL, {', '.join(dist_cols.values())}) AS gap")
        .selectExpr("*", f"CASE gap {when_clauses} END AS cluster")
        .selectExpr(
            *df.columns, "cluster", "gap", f"least(NULL, {other_dists}) AS next_gap"
        )
    )


def request_weighted_mean(expr: str) -> Column:
    """Return the mean of a SQL expression over points, weighted by request count."""
    return F.expr(f"sum(double({expr}) * count) / sum(count)")


def get_centres(clusters: Sequence[Cluster], k: int) -> Centres:
    """Return the centres of clusters 0 to k - 1, with None for empty clusters."""
    centres_by_id = {cluster.number: cluster.centre for cluster in clusters}
    return [centres_by_id.get(cluster_id) for cluster_id in range(k)]


def _mean_squared_shift(
    clusters: Sequence[Cluster], previous_centres: Centres
) -> float:
    shifts = np.array(
        [np.subtract(c.centre, previous_centres[c.number]) for c in clusters]
    )
    return np.average((shifts**2).sum(axis=1), weights=[c.size for c in clusters])


def _init_centres(
    cells: Sequence[Cluster], k: int, rng: np.random.Generator
) -> Centres:
    """Return the best of several runs of greedy k-means++ and Lloyd's algorithm on grid cells."""
    if len(cells) <= k:
        return [cell.centre for cell in cells] + [None] * (k - len(cells))
    coords = np.array([cell.centre for cell in cells])
    weights = np.array([cell.size for cell in cells], dtype=float)

    def compute_costs(centres: np.ndarray) -> np.ndarray:
        """Return weighted squared distances, with one row per centre and one column per cell."""
        return weights * sum(
            np.subtract.outer(*axis) ** 2 for axis in zip(centres.T, coords.T)
        )

    def run_kmeans() -> np.ndarray:
        centres = rng.choice(coords, 1, p=weights / weights.sum())
        while len(centres) < k:
            min_costs = compute_costs(centres).min(axis=0)
            candidates = rng.choice(
                coords, NUM_INIT_CANDIDATES, p=min_costs / min_costs.sum()
            )
            best_index = (
                np.minimum(compute_costs(candidates), min_costs).sum(axis=1).argmin()
            )
            centres = np.vstack([centres, candidates[best_index]])
        for _ in range(MAX_ITERATIONS):
            member_weights = (
                np.eye(k)[compute_costs(centres).argmin(axis=0)].T * weights
            )
            sizes = member_weights.sum(axis=1, keepdims=True)
            np.divide(member_weights @ coords, sizes, out=centres, where=sizes > 0)
        return centres

    runs = (run_kmeans() for _ in range(RESTARTS))
    return min(
        runs, key=lambda centres: compute_costs(centres).min(axis=0).sum()
    ).tolist()
