"""Train the quality classifier on labelled documents and score texts at scale."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from logscope.llm.common import tasks
from logscope.llm.common.labels import sample_training_examples
from logscope.llm.quality.additive import AdditiveModel, BoostingConfig
from logscope.llm.quality.features import FEATURES, extract_features

QUALITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """An additive model over FEATURES. Its lookup tables total a few kilobytes."""

    model: AdditiveModel

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that a text is high quality. Null texts are scored as empty."""
        return tasks.per_value(
            self.score_texts, "double", tasks.sanitize_text(text_col)
        )

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Return quality scores for an Arrow array of non-null texts."""
        return pa.array(self.model.predict(extract_features(texts)))

    def reach_of_terms(self) -> dict[tuple[str, ...], float]:
        """Return the log-odds range (max - min) of each main effect and selected interaction."""
        return {
            tuple(FEATURES[feature] for feature in term.features): float(
                np.ptp(term.table)
            )
            for term in self.model.terms
        }


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 50_000,
    settings: BoostingConfig = BoostingConfig(),
) -> QualityClassifier:
    """Fit a classifier on at most max_examples labelled documents, excluding the holdout set.

    Features are extracted on the executors, so the texts are never collected to the driver. If
    either class is missing, every text gets the same score: 0.5 if there are no examples at all.
    """
    examples = sample_training_examples(docs, labels, label_col, max_examples)
    features = tasks.per_value(
        _extract_feature_lists, "array<double>", tasks.sanitize_text()
    )
    table = (
        examples.select("doc_id", "label", features.alias("figures"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        table["figures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return QualityClassifier(
        AdditiveModel.fit(feature_matrix, table["label"].to_numpy(), settings)
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
    return pa.ListArray.from_arrays(offsets, extract_features(texts).ravel())
