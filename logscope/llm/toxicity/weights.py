"""Fit the grammar's weights to the matches in a bounded sample of labelled texts."""

import math

import numpy as np

from logscope.llm.common.numbers import sigmoid
from logscope.llm.toxicity.grammar import PRIOR_FACTORS
from logscope.llm.toxicity.matching import FACTOR_BITS, Matches
from logscope.llm.toxicity.model import (
    PRIOR_BIAS,
    PRIOR_TERM_WEIGHT,
    PRIOR_TERMS,
    ToxicityModel,
    path_weights,
)

# Minimum share of toxic texts and maximum p-value for a term to count as attested.
ATTESTED_SHARE, ATTESTED_CHANCE = 0.8, 2e-5
NUM_SWEEPS = 40
# Sparsity penalty: the log-likelihood gain required per unit of a new term's weight. It halves
# at a weight of COST_HALVED_AT, so well-supported terms get little shrinkage.
TERM_COST, COST_HALVED_AT = 1.2, 0.2
# L2 regularization strengths towards the priors. Factors are regularized in log space.
TERM_STIFFNESS = 0.02
BIAS_STIFFNESS = 0.5
FACTOR_STIFFNESS = 2.0


class WeightFit:
    """Coordinate descent on the logistic loss, with non-negative term weights."""

    def __init__(
        self, terms: list[str], matches: Matches, counts: np.ndarray, labels: np.ndarray
    ):
        self._terms = terms
        self._matches = matches
        self._counts = counts
        self._labels = labels
        self._priors = np.array([PRIOR_TERMS.get(term, 0.0) for term in terms])
        self._weights = self._priors.copy()
        self._bias = PRIOR_BIAS
        self._factors = dict(PRIOR_FACTORS)
        # Group matches into the cells of a sparse term-document matrix, sorted by term.
        text_count = max(len(labels), 1)
        keys = matches.terms * text_count + matches.owners
        cells, self._cell_of_match = np.unique(keys, return_inverse=True)
        self._cell_terms, self._cell_texts = np.divmod(cells, text_count)

    def trust_attested_terms(self, families: np.ndarray) -> None:
        """Give terms that occur in many unrelated toxic texts the same prior as seed slurs.

        The sparse fit alone would drop a slur whose texts are already explained by other slurs.
        Texts in the same family are near-duplicates and count as roughly one observation.
        """
        term_count = len(self._terms)
        is_toxic = self._labels[self._cell_texts] == 1
        pairs = np.column_stack([self._cell_terms, families[self._cell_texts]])[
            is_toxic
        ]
        groups, sizes = np.unique(pairs, axis=0, return_counts=True)
        toxic_counts, sum_squares = (
            np.bincount(groups[:, 0], sizes**power, term_count) for power in (1, 2)
        )
        base_rate = (self._labels.sum() + 1) / (len(self._labels) + 2)
        is_significant = (
            base_rate ** (toxic_counts**2 / np.maximum(sum_squares, 1))
            <= ATTESTED_CHANCE
        )
        is_predictive = toxic_counts >= ATTESTED_SHARE * np.bincount(
            self._cell_terms, minlength=term_count
        )
        self._priors[is_significant & is_predictive] = PRIOR_TERM_WEIGHT
        self._weights = self._priors.copy()

    def run(self) -> ToxicityModel:
        """Fit and return the model, keeping only terms with a positive weight."""
        for _ in range(NUM_SWEEPS):
            self._improve_terms()
            self._improve_factors()
            penalty_grad = BIAS_STIFFNESS * (self._bias - PRIOR_BIAS)
            self._bias += _newton_step(
                1.0, self._log_odds(), self._labels, penalty_grad, BIAS_STIFFNESS
            )
        terms = {
            term: w for term, w in zip(self._terms, self._weights.tolist()) if w > 0
        }
        return ToxicityModel(self._bias, terms, self._factors)

    def _improve_terms(self) -> None:
        log_odds = self._log_odds()
        labels = self._labels
        weights = self._weights
        features = np.bincount(self._cell_of_match, self._path_weights())
        residuals = (labels - sigmoid(log_odds))[self._cell_texts]
        gradients = np.bincount(self._cell_terms, features * residuals, len(weights))
        penalties = np.where(
            self._priors > 0, 0.0, TERM_COST / (1 + weights / COST_HALVED_AT)
        )
        offsets = np.searchsorted(self._cell_terms, np.arange(len(weights) + 1))
        for term in np.flatnonzero((weights > 0) | (gradients >= penalties)):
            cells = slice(offsets[term], offsets[term + 1])
            texts = self._cell_texts[cells]
            slopes = features[cells]
            penalty_grad = penalties[term] + TERM_STIFFNESS * (
                weights[term] - self._priors[term]
            )
            step = _newton_step(
                slopes, log_odds[texts], labels[texts], penalty_grad, TERM_STIFFNESS
            )
            step = max(step, -weights[term])
            weights[term] += step
            log_odds[texts] += step * slopes

    def _improve_factors(self) -> None:
        for name, bit in FACTOR_BITS.items():
            slopes = self._evidence(self._matches.patterns & bit > 0)
            penalty_grad = FACTOR_STIFFNESS * math.log(
                self._factors[name] / PRIOR_FACTORS[name]
            )
            step = _newton_step(
                slopes, self._log_odds(), self._labels, penalty_grad, FACTOR_STIFFNESS
            )
            self._factors[name] *= math.exp(step / 2)

    def _path_weights(self) -> np.ndarray:
        return self._counts * path_weights(self._factors)[self._matches.patterns]

    def _evidence(self, mask: np.ndarray | bool = True) -> np.ndarray:
        weights = self._weights[self._matches.terms] * self._path_weights() * mask
        return np.bincount(self._matches.owners, weights, len(self._labels))

    def _log_odds(self) -> np.ndarray:
        return self._bias + self._evidence()


def _newton_step(
    slopes: np.ndarray | float,
    log_odds: np.ndarray,
    labels: np.ndarray,
    penalty_grad: float,
    l2_strength: float,
) -> float:
    """Return a parameter's Newton step, clipped to [-1, 1]. Slopes are the log-odds derivatives."""
    probabilities = sigmoid(log_odds)
    gradient = np.sum(slopes * (labels - probabilities)) - penalty_grad
    curvature = (
        np.sum(slopes * slopes * probabilities * (1 - probabilities)) + l2_strength
    )
    return float(np.clip(gradient / curvature, -1, 1))
