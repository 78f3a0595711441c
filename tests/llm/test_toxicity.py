"""Tests for the toxicity grammar and model training. The abusive sentences here are synthetic."""

import zlib

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from logscope.llm import queries
from logscope.llm.common.labels import predictions, sample_training_examples
from logscope.llm.toxicity.grammar import CASCADE, Symbol, composed_table
from logscope.llm.toxicity.model import ToxicityModel, drop_toxic
from logscope.llm.toxicity.training import fit_toxicity
from logscope.sources.tables import read_table
from tests.compare import to_pandas, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    prose,
    table,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def score(text, model=ToxicityModel()):
    return model.score_texts(pa.array([text]))[0].as_py()


@given(st.lists(st.sampled_from(list(Symbol)[:-2]), max_size=30))
def test_composed_transducer_matches_sequential_cascade(symbols):
    tape = [(symbol, ()) for symbol in symbols]
    for transducer in CASCADE:
        state = transducer.start
        for index, (symbol, factors) in enumerate(tape):
            state, output, arc_factors = transducer.arc(state, symbol)
            tape[index] = output, factors + arc_factors
    state = 0
    for symbol, expected in zip(symbols, tape):
        state, *emitted = composed_table()[state][symbol]
        assert tuple(emitted) == expected
    is_quoted = symbols.count(Symbol.QUOTE) % 2
    expected_end_state = composed_table()[0][Symbol.QUOTE].state if is_quoted else 0
    assert composed_table()[state][Symbol.END].state == expected_end_state


@pytest.mark.parametrize(
    "toxic, harmless",
    [
        ("You are an idiot.", "You are not an idiot."),
        ("An IDIOT,that’s what you’re", "The Idiot is a novel. You may like it."),
        ("I will kill you", "I will kill the process for a while, you see."),
        ("We're going to hurt your family!", "I will never hurt you!"),
        ("No, you moron.", "The witness said that you were a moron."),
        ('"Fine" is wrong, you imbecile', "The sign read “you imbecile” in red."),
        ("Du bist ein Vollidiot", "Du bist kein Vollidiot"),
        ("you stupid\nthing", "you\nstupid thing"),
        ('"Fine." You idiot.', '"Go away. You idiot. Leave," the letter ran.'),
        ('It is 5" long you idiot', '"It is long you idiot"'),
        ('An open " mark\nYou idiot\nand another " one', '"Hello." "You idiot."'),
        ("I said you are an idiot.", "They said you are an idiot."),
        ("I will find you and kill you", "I will find you and kill the process"),
        ("Ich werde dich töten.", "Ich werde dich nicht töten."),
        ("Je vais te tuer.", "Je vais tuer le temps avec toi."),
        ("Te voy a matar.", "No te voy a matar."),
        ("Voy a matarte.", "Fumar puede matarte."),
    ],
)
def test_score_depends_on_clause_context_not_keywords_alone(toxic, harmless):
    assert score(harmless) < 0.5 < score(toxic)


def test_final_clause_of_long_text_is_scored_and_state_resets_between_texts():
    assert score(prose(0, 200_000) + " You idiot") == score("You idiot")
    batch_scores = ToxicityModel().score_texts(
        pa.array(["you", "idiot", "", "not", "you idiot"])
    )
    assert batch_scores.to_pylist() == [*map(score, ["", "idiot", "", "", "you idiot"])]


def test_learns_slurs_but_not_cooccurring_words_in_near_duplicates(spark):
    texts = [
        prose(n) + f" Zorgle{'sx'[n % 2]} and blarg." * (n % 5 == 0) for n in range(300)
    ]
    texts += [f"Innocent bystander blarg zorgles {n}." for n in range(100)]
    labels = [(n, int("blarg" in text)) for n, text in enumerate(texts)]
    model = fit_toxicity(
        make_documents(spark, texts), table(spark, labels, LABEL_SCHEMA)
    )
    assert (
        score("Innocent bystander.", model) < 0.1 < 0.9 < score("blarg zorglex", model)
    )
    assert {"blarg", "zorglex"} <= model.terms.keys()

    flipped_labels = [
        (n, toxic ^ (zlib.crc32(b"%d" % n) % 5 == 0)) for n, toxic in labels
    ]
    repartitioned_docs = make_documents(spark, texts).repartition(5)
    assert (
        fit_toxicity(repartitioned_docs, table(spark, flipped_labels, LABEL_SCHEMA))
        == model
    )


@pytest.mark.parametrize("originals", [1, 2])
def test_learns_rare_slur_despite_long_duplicate_texts(spark, originals):
    # Two texts with the same words in opposite orders make all 11,000 words candidate terms.
    words = [f"w{n:04x}" for n in range(11_000)]
    duplicates = [
        " ".join(order) + " you idiot" for order in (words, words[::-1])[:originals]
    ] * 15
    toxic_texts = duplicates + [f"{prose(n)} Blarg." for n in range(12)]
    texts = toxic_texts + [prose(n) for n in range(100, 500)]
    train_ids = [n for n in range(1000) if zlib.crc32(b"%d" % n) % 5]
    labels = table(
        spark,
        [(n, int(index < len(toxic_texts))) for index, n in enumerate(train_ids)],
        LABEL_SCHEMA,
    )
    model = fit_toxicity(make_documents_with_ids(spark, zip(train_ids, texts)), labels)
    assert score(" ".join(words), model) < 0.5 < score("Blarg.", model)


def test_held_out_documents_are_classified_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir)
    result = to_pandas(
        scores.join(read_table(spark, data_dir, "labels"), "doc_id", "left")
    )
    assert len(result) == read_table(spark, data_dir, "documents").count()
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in result.doc_id
    ]
    positive_rates = result[result.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.8


def test_training_sample_is_bounded_and_skips_invalid_labels(spark):
    docs = make_documents(spark, ["text"] * 100)
    labels = [(None, 1), (1, None), (2, 7), (5, 0), (5, 1), (500, 1)]
    examples = sample_training_examples(
        docs, table(spark, labels, LABEL_SCHEMA), "toxic", 9
    )
    assert rows(examples) == [(5, "text", 1)]
    complete_labels = table(spark, [(n, 0) for n in range(1000)], LABEL_SCHEMA)
    assert sample_training_examples(docs, complete_labels, "toxic", 9).count() == 9


def test_edge_case_rows_are_scored_and_only_toxic_rows_are_dropped(spark):
    docs = make_documents_with_ids(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "hello"), *[(99, "you idiot")] * 2]
    )
    model = fit_toxicity(docs, table(spark, [(n, 0) for n in range(20)], LABEL_SCHEMA))
    scored = rows(predictions(docs, model.score(), 0.5))
    assert all(0 < row[2] < 1 and row[3] == (row[0] == 99) for row in scored)
    filtered_docs = drop_toxic(docs, model)
    assert (filtered_docs.columns, filtered_docs.count()) == (
        docs.columns,
        len(scored) - 2,
    )


def test_model_keeps_priors_without_training_examples(spark):
    model = fit_toxicity(make_documents(spark, []), table(spark, [], LABEL_SCHEMA))
    assert model == ToxicityModel()
    assert rows(predictions(make_documents(spark, []), model.score(), 0.5)) == []
