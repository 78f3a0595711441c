"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

The log-odds are a sum of lookup tables over binned features and feature pairs (Lou et al.,
"Accurate Intelligible Models with Pairwise Interactions", 2013). Each table is itself a sum of
shallow trees. Tables are updated round-robin with a low learning rate so that no term absorbs
another's effect.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np

from logscope.llm.common.numbers import sigmoid


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. `smoothing` is the L2 penalty added to each leaf's Hessian."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 8
    cycles: int = 100
    pair_cycles: int = 20
    tree_depth: int = 2
    learning_rate: float = 0.1
    smoothing: float = 2.0


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis per feature, and the bin edges of each axis."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, rows: np.ndarray, features: tuple[int, ...], num_bins: int) -> Self:
        """Create an all-zero term with bin edges computed from the rows."""
        bin_edges = tuple(
            _compute_bin_edges(rows[:, feature], num_bins) for feature in features
        )
        return cls(
            features, bin_edges, np.zeros([len(edges) + 1 for edges in bin_edges])
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, rows[:, f])
            for f, edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are an intercept plus a sum of terms."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        settings: BoostingConfig = BoostingConfig(),
    ) -> Self:
        """Fit the main effects, then the pairwise interactions that best explain the residuals.

        If either class is missing, return an intercept-only model of the smoothed positive rate.
        """
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if len(np.unique(labels)) < 2:
            return cls(intercept, ())
        booster = _Booster(rows, labels, intercept, settings)
        features = range(rows.shape[1])
        main_effects = [
            Term.blank(rows, (feature,), settings.bins) for feature in features
        ]
        booster.boost(main_effects, settings.cycles)
        all_pairs = combinations(features, 2)
        candidates = (Term.blank(rows, pair, settings.pair_bins) for pair in all_pairs)
        interactions = sorted(candidates, key=booster.gain, reverse=True)[
            : settings.pairs
        ]
        booster.boost(interactions, settings.pair_cycles)
        return cls(intercept, (*main_effects, *interactions))

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(rows))
        return sigmoid(log_odds)


class _Booster:
    """Grows trees on histograms of the logistic loss's negative gradient and Hessian."""

    def __init__(
        self,
        rows: np.ndarray,
        labels: np.ndarray,
        intercept: float,
        settings: BoostingConfig,
    ):
        self._rows = rows
        self._labels = labels
        self._settings = settings
        self._log_odds = np.zeros(len(rows))
        self._advance(intercept)

    def boost(self, terms: list[Term], cycles: int) -> None:
        """Run `cycles` boosting rounds, each adding one tree to every term's table in place."""
        cells_by_term = [term.cells(self._rows) for term in terms]
        for _ in range(cycles):
            for term, cells in zip(terms, cells_by_term):
                tree = self._tree(
                    self._histogram(term, cells), self._settings.tree_depth
                )
                step = self._settings.learning_rate * tree
                term.table[...] += step
                self._advance(step.take(cells))

    def gain(self, term: Term) -> float:
        """Estimate the loss reduction from adding one tree to the term."""
        histogram = self._histogram(term, term.cells(self._rows))
        return float(
            np.sum(histogram[0] * self._tree(histogram, self._settings.tree_depth))
        )

    def _advance(self, delta: np.ndarray | float) -> None:
        self._log_odds += delta
        probabilities = sigmoid(self._log_odds)
        self._moments = self._labels - probabilities, probabilities * (
            1 - probabilities
        )

    def _histogram(self, term: Term, cells: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(cells, weights, term.table.size) for weights in self._moments
        ]
        return np.reshape(sums, (2, *term.table.shape))

    def _tree(self, histogram: np.ndarray, depth: int) -> np.ndarray:
        """Grow a greedy tree of the given depth and return each cell's Newton step."""
        axes = [axis for axis in range(1, histogram.ndim) if histogram.shape[axis] > 1]
        if depth == 0 or not axes:
            leaf_value = histogram[0].sum() / (
                histogram[1].sum() + self._settings.smoothing
            )
            return np.full(histogram.shape[1:], leaf_value)
        gain_fn = (
            self._quadrant_gains if len(axes) == 2 and depth > 1 else self._half_gains
        )
        gains = {axis: gain_fn(histogram.swapaxes(1, axis)) for axis in axes}
        axis = max(axes, key=lambda axis: gains[axis].max())
        split_index = gains[axis].argmax() + 1
        subtrees = [
            self._tree(side, depth - 1)
            for side in np.split(histogram, [split_index], axis)
        ]
        return np.concatenate(subtrees, axis - 1)

    def _half_gains(self, histogram: np.ndarray) -> np.ndarray:
        """Return the gain of each split on the first feature."""
        return self._split_gains(
            histogram.reshape(*histogram.shape[:2], -1).sum(axis=2)
        )

    def _quadrant_gains(self, histogram: np.ndarray) -> np.ndarray:
        """Return the gain of each first-feature split when both halves then split on the second.

        An interaction is only detectable after the second split.
        """
        cumulative = histogram.cumsum(axis=1)
        halves = cumulative[:, :-1], cumulative[:, -1:] - cumulative[:, :-1]
        return sum(self._split_gains(half).max(axis=1) for half in halves)

    def _split_gains(self, histogram: np.ndarray) -> np.ndarray:
        cumulative = histogram.cumsum(axis=-1)
        sides = cumulative[..., :-1], cumulative[..., -1:] - cumulative[..., :-1]
        return sum(
            gradient**2 / (hessian + self._settings.smoothing)
            for gradient, hessian in sides
        )


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Place half the bin edges at quantiles and the rest in the widest gaps between values."""
    sorted_values = np.sort(values)
    quantile_indices = np.linspace(0, len(sorted_values) - 2, num_bins // 2 + 1)[
        1:-1
    ].astype(int)
    gap_indices = np.argsort(np.diff(sorted_values), kind="stable")[-(num_bins // 2) :]
    edge_indices = np.concatenate([quantile_indices, gap_indices])
    return np.unique(
        (sorted_values[edge_indices] + sorted_values[edge_indices + 1]) / 2
    )
