"""Toxicity model weights and document scoring."""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from logscope.errors import require_columns
from logscope.llm.common import tasks
from logscope.llm.common.numbers import sigmoid
from logscope.llm.toxicity.grammar import PRIOR_FACTORS
from logscope.llm.toxicity.lexicon import SEED_SLURS
from logscope.llm.toxicity.matching import FACTOR_BITS, THREAT_TERM, find_matches

TOXICITY_THRESHOLD = 0.5
# A single plain insult scores below the threshold; a targeted insult or a threat scores above it.
PRIOR_BIAS, PRIOR_TERM_WEIGHT = -4.0, 3.0
PRIOR_TERMS = dict.fromkeys([THREAT_TERM, *SEED_SLURS], PRIOR_TERM_WEIGHT)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model in which a text's log-odds are the bias plus the sum of its clause weights.

    Each match adds its term weight times its path factors to the clause weight. The defaults
    can be used without training.
    """

    bias: float = PRIOR_BIAS
    terms: Mapping[str, float] = field(default_factory=PRIOR_TERMS.copy)
    factors: Mapping[str, float] = field(default_factory=PRIOR_FACTORS.copy)

    def score(self, column_name: str = "text") -> Column:
        """Return the toxicity probability. Null or empty text is scored on the bias alone."""
        return tasks.per_value(
            self.score_texts, "double", tasks.sanitize_text(column_name)
        )

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Return toxicity probabilities for an Arrow array of non-null texts."""
        matches = find_matches(texts, pa.array(list(self.terms), pa.string()))
        weights = np.array(list(self.terms.values()))[matches.terms]
        weights = weights * path_weights(self.factors)[matches.patterns]
        return pa.array(
            sigmoid(self.bias + np.bincount(matches.owners, weights, len(texts)))
        )


def path_weights(factors: Mapping[str, float]) -> np.ndarray:
    """Return the product of the active factors for every possible bitmask."""
    bitmasks = np.arange(2 ** len(FACTOR_BITS))
    multipliers = [
        np.where(bitmasks & bit, factors[name], 1.0)
        for name, bit in FACTOR_BITS.items()
    ]
    return np.prod(multipliers, axis=0)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows that score below the threshold, preserving all columns. Does not shuffle."""
    require_columns(docs, "text")
    return docs.filter(model.score() < threshold)
