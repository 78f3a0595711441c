"""Logistic regression by Newton's method, with one Spark aggregation per iteration.

With few features, an iteration needs only a few sums, and a fit converges in about six iterations.
Any number of models share these passes without caching, whereas MLlib converts and caches the data
again for every model. That overhead dominates model comparison; the coefficients are the same.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from logscope.errors import NoConvergenceError
from logscope.ml.features import Points, Scaling, scaled_name
from logscope.operators.small_tables import cross_join_settings

MAX_STEPS = 100
INITIAL_STEP_LENGTH = 4.0
STEP_GROWTH = 8
# Once no request's log odds change by more than this in a step, the error is about its square.
LOG_ODDS_TOLERANCE = 0.05
# Smaller differences in mean loss are floating-point noise from the summation order.
LOSS_TOLERANCE = 1e-13
# Rounding error of the log odds relative to their largest term, since terms may nearly cancel.
ROUNDING_EPSILON = 1e-15
# A request classified correctly by this log-odds margin no longer affects the fit.
SATURATED_LOG_ODDS = 70


@dataclass(frozen=True)
class LogisticFit:
    """Intercept and coefficients on the standardized features."""

    intercept: float
    coefficients: dict[str, float]

    def log_odds(self, scaling: Scaling) -> Column:
        """Return the log odds of an error, or null if any feature is null."""
        terms = (
            scaling.scaled(name) * value for name, value in self.coefficients.items()
        )
        return sum(terms, F.lit(self.intercept))

    def with_probability(
        self, rows: DataFrame, scaling: Scaling, name: str
    ) -> DataFrame:
        """Add a column with the predicted error probability."""
        return rows.withColumn(name, 1 / (1 + F.exp(-self.log_odds(scaling))))


@dataclass(frozen=True)
class LogisticProblem:
    """An L2-regularized objective: mean log loss + penalty / 2 * sum of squared coefficients.

    Errors have weight error_weight and normal requests have weight 1. held_out_fold is excluded.
    """

    features: tuple[str, ...]
    penalty: float = 0.0
    error_weight: float = 1.0
    held_out_fold: int | None = None


def fit_logistic(
    points: Points,
    problems: Sequence[LogisticProblem],
    starts: Sequence[LogisticFit] | None = None,
) -> list[LogisticFit]:
    """Fit each problem on labelled points. Warm starts save passes without changing the results.

    Raises NoConvergenceError if any fit fails to converge within MAX_STEPS iterations.
    """
    if starts is None:
        odds = points.classes().errors / points.classes().normal
        starts = [
            LogisticFit(math.log(odds * problem.error_weight), {})
            for problem in problems
        ]
    states = [
        _OptimizerState(problem, points.features, start)
        for problem, start in zip(problems, starts)
    ]
    scaled_df = points.scaled()
    iteration = 0
    while active_states := {
        i: state for i, state in enumerate(states) if not state.finished
    }:
        if iteration == MAX_STEPS:
            raise NoConvergenceError(
                f"a logistic fit has not converged in {MAX_STEPS} steps"
            )
        iteration += 1
        for loss_stats in _slopes(scaled_df, points.features, active_states):
            active_states[loss_stats.search].advance(loss_stats)
    return [state.fit() for state in states]


class _OptimizerState:
    """Optimizer state for one problem. position holds the intercept, then all coefficients."""

    def __init__(
        self, problem: LogisticProblem, features: Sequence[str], start: LogisticFit
    ):
        self.problem = problem
        coefficients = (start.coefficients.get(name, 0.0) for name in features)
        self.position = np.array([start.intercept, *coefficients])
        self.finished = False
        self._free = [0, *(1 + features.index(name) for name in problem.features)]
        self._penalties = np.array([0.0] + [problem.penalty] * len(features))
        self._best_position = self.position
        self._best_loss = math.inf
        self._full_step = np.zeros_like(self.position)
        self._trusted_length = INITIAL_STEP_LENGTH
        self._stretch = 1

    def advance(self, loss_stats: Row) -> None:
        """Take a Newton step from the best position so far, clipped to the trust region.

        The region grows while steps lower the loss and shrinks when one overshoots. An outlier
        makes Newton's method repeat the same short step until that request is saturated, so
        repeated steps are scaled up.
        """
        loss = loss_stats.loss + self._penalties @ self.position**2 / 2
        distance_moved = np.linalg.norm(self.position - self._best_position)
        if loss <= self._best_loss + LOSS_TOLERANCE + ROUNDING_EPSILON * abs(
            self.position[0]
        ):
            self._best_position, self._best_loss = self.position, loss
            self._trusted_length = max(
                self._trusted_length, STEP_GROWTH * distance_moved
            )
            prev_step = self._full_step.copy()
            self._aim(loss_stats)
            delta_norm, prev_norm = map(
                np.linalg.norm, (self._full_step - prev_step, prev_step)
            )
            self._stretch = 2 * self._stretch if delta_norm < prev_norm / 10 else 1
        else:
            self._trusted_length, self._stretch = distance_moved / 4, 1
        step = self._full_step * (1 if self.finished else self._stretch)
        clip_ratio = max(np.linalg.norm(step) / self._trusted_length, 1)
        self.position = self._best_position + step / clip_ratio

    def fit(self) -> LogisticFit:
        """Return the fitted model at the final position."""
        intercept, *coefficients = self.position[self._free].tolist()
        return LogisticFit(intercept, dict(zip(self.problem.features, coefficients)))

    def _aim(self, loss_stats: Row) -> None:
        free = self._free
        gradient = loss_stats.gradient + self._penalties * self.position
        hessian = _build_symmetric_matrix(
            loss_stats.curvature, len(gradient)
        ) + np.diag(self._penalties)
        self._full_step[free] = _solve_min_norm(
            hessian[np.ix_(free, free)], -gradient[free]
        )
        if abs(gradient @ self._full_step) < LOSS_TOLERANCE:
            # The loss cannot improve further, e.g. when the classes are perfectly separated.
            self._full_step[:] = 0
        self.finished = np.abs(self._full_step) @ loss_stats.reach < LOG_ODDS_TOLERANCE


def _slopes(
    scaled: DataFrame, features: Sequence[str], searches: Mapping[int, _OptimizerState]
) -> list[Row]:
    """Compute each optimizer's mean loss, gradient, Hessian and per-term maximum absolute value.

    Uses a single pass. Saturated requests are excluded from the maxima.
    """
    df = cross_join_settings(
        scaled,
        [
            (
                i,
                state.position.tolist(),
                state.problem.error_weight,
                state.problem.held_out_fold,
            )
            for i, state in searches.items()
        ],
        "search int, position array<double>, error_weight double, held_out_fold int",
    )
    if "fold" in df.columns:
        df = df.filter("fold IS DISTINCT FROM held_out_fold")

    def build_means_sql(exprs: Sequence[str]) -> str:
        return f"array({', '.join(f'sum(weight * {expr}) / sum(weight)' for expr in exprs)})"

    # Use SQL strings: building these terms one JVM call at a time takes longer than a small pass.
    terms = ["1D", *map(scaled_name, features)]
    pairs = combinations_with_replacement(terms, 2)
    log_odds = " + ".join(f"position[{i}] * {term}" for i, term in enumerate(terms))
    agg_exprs = {
        "loss": "sum(weight * (log1p(tail) + greatest(z, 0) - label * z)) / sum(weight)",
        "gradient": build_means_sql([f"residual * {term}" for term in terms]),
        "curvature": build_means_sql(
            [f"spread * {left} * {right}" for left, right in pairs]
        ),
        "reach": f"array({', '.join(f'max(if(is_saturated, 0, abs({term})))' for term in terms)})",
    }
    # z is the log odds. Using exp(-|z|) avoids overflow, however large z gets.
    return (
        df.selectExpr(
            "*", f"{log_odds} AS z", "count * if(label = 1, error_weight, 1) AS weight"
        )
        .selectExpr("*", "exp(-abs(z)) AS tail")
        .selectExpr(
            "*",
            "if(z > 0, 1, tail) / (1 + tail) - label AS residual",
            "tail / pow(1 + tail, 2) AS spread",
            f"z * (2 * label - 1) > {SATURATED_LOG_ODDS} AS is_saturated",
        )
        .groupBy("search")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
        .collect()
    )


def _build_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _solve_min_norm(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution: constant features get 0 and duplicates share a weight."""
    scale = np.sqrt(np.diag(matrix))
    scale[scale == 0] = 1
    return (
        np.linalg.lstsq(matrix / np.outer(scale, scale), vector / scale, rcond=1e-13)[0]
        / scale
    )
