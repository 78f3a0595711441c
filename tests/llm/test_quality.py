"""Tests for text features, the additive model, and the quality classifier built on them."""

import numpy as np
import pyarrow as pa
import pytest

from logscope.llm import queries
from logscope.llm.common.labels import is_held_out, predictions
from logscope.llm.quality.additive import AdditiveModel, BoostingConfig
from logscope.llm.quality.classifier import fit_quality
from logscope.llm.quality.features import FEATURES, extract_features
from logscope.sources.tables import read_table
from tests.compare import to_pandas, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose, table

LABEL_SCHEMA = "doc_id long, quality int"


def test_features_match_hand_computed_values():
    empty_features, features, _ = extract_features(
        pa.array(["", "Go go go 4$\nÉté.\nÉté.", "Été."])
    )
    assert not empty_features.any()
    assert dict(zip(FEATURES, features, strict=True)) == pytest.approx(
        {
            "characters": 21,
            "upper_case_share": 3 / 21,
            "other_letter_share": 9 / 21,
            "digit_share": 1 / 21,
            "space_share": 5 / 21,
            "sentence_mark_share": 2 / 21,
            "symbol_share": 1 / 21,
            "word_length": 16 / 6,
            "short_word_share": 4 / 6,
            "plain_word_share": 5 / 6,
            "distinct_word_share": 4 / 6,
            "top_word_share": 2 / 6,
            "echoed_word_share": 2 / 6,
            "words_per_line": 2,
            "distinct_line_share": 2 / 3,
            "closed_line_share": 2 / 3,
        }
    )


def test_main_effect_terms_recover_nonlinear_effects():
    rng = np.random.default_rng(0)
    features = rng.uniform(-3, 3, (20_000, 2))
    true_probs = 1 / (
        1 + np.exp(-2 * np.sin(features[:, 0]) - np.abs(features[:, 1]) + 1.5)
    )
    labels = rng.random(15_000) < true_probs[5000:]
    model = AdditiveModel.fit(features[5000:], labels, BoostingConfig(pairs=0))
    assert np.abs(model.predict(features[:5000]) - true_probs[:5000]).mean() < 0.03


def test_learning_xor_requires_interaction_term():
    features = np.random.default_rng(1).normal(size=(6000, 5))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)
    models = [
        AdditiveModel.fit(features[:5000], labels[:5000], BoostingConfig(pairs=n))
        for n in (0, 1)
    ]
    assert models[1].terms[-1].features == (1, 3)
    accuracies = [
        np.mean((model.predict(features[5000:]) > 0.5) == labels[5000:])
        for model in models
    ]
    assert accuracies[0] < 0.6 and accuracies[1] > 0.95


def test_held_out_documents_are_classified_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = queries.quality_scores(spark, data_dir)
    result = to_pandas(
        scores.join(read_table(spark, data_dir, "labels"), "doc_id", "left")
    )
    assert len(result) == read_table(spark, data_dir, "documents").count()
    assert (result.predicted == (result.score >= 0.3)).all()
    positive_rates = result[result.held_out].groupby("quality").predicted.mean()
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.99


def test_edge_case_rows_are_scored_and_held_out_labels_do_not_leak(spark):
    # Synthetic low-quality text: uppercase prose with exclamation marks between words.
    low_quality_texts = [prose(n).upper().replace(" ", "!! ") for n in range(60)]
    docs = make_documents(
        spark, [*map(prose, range(60)), *low_quality_texts, *EDGE_CASE_TEXTS]
    )
    labels = table(spark, [(n, int(n < 60)) for n in range(140)] * 2, LABEL_SCHEMA)
    first, second = (
        sorted(rows(predictions(docs, fit_quality(docs, input_labels).score(), 0.3)))
        for input_labels in (labels, labels.where(~is_held_out()))
    )
    assert first == second
    assert all(0 < row[2] < 1 for row in first)
    assert [row[3] for row in first[:120]] == [1] * 60 + [0] * 60
    assert first[120][2] == first[121][2]


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(1, 1)], 2 / 3)])
def test_scores_are_constant_when_a_class_is_missing(spark, labels, expected):
    classifier = fit_quality(
        make_documents(spark, ["a", "b"]), table(spark, labels, LABEL_SCHEMA)
    )
    assert classifier.reach_of_terms() == {}
    assert classifier.score_texts(pa.array(["", "c"])).to_pylist() == pytest.approx(
        [expected] * 2
    )
    assert rows(predictions(make_documents(spark, []), classifier.score(), 0.3)) == []
