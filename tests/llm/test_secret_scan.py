"""Tests for secret scanning. All passwords, tokens and keys here are synthetic."""

import hashlib
import random
import re
from string import ascii_letters, digits

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logscope.llm import queries
from logscope.llm.secret_scan import battery, discoveries
from logscope.llm.secret_scan.scanner import SecretScanner, find_secrets, redact_secrets
from tests.compare import physical_plan, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose, table

SECRET_KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
SECRET_PATTERNS = [
    (
        "assign",
        rf"""(?ai)({SECRET_KEYWORD_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [*"=: \"'\n😀é", "token", "API_KEY", "PassWd=", "to\N{KELVIN SIGN}en:"]
FRAGMENTS += ["AKIA", "B7" * 4, "0f" * 6, "xyz"]
PATTERN_ONLY_SCANNER = SecretScanner(20, {})


def reference_spans(text, whole_matches=False):
    matches = [
        (match.start(0 if whole_matches else group), rank, kind, match.end(group))
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def reference_redact(text):
    characters = list(text)
    for _, start, end in reference_spans(text):
        characters[start:end] = "\ue000" * (end - start)
    return re.sub("\ue000+", "[REDACTED]", "".join(characters))


def collect_spans(df):
    return [[tuple(span.values()) for span in spans] for _, spans in sorted(rows(df))]


@pytest.fixture(scope="module")
def awkward_texts():
    rng = random.Random(0)
    fuzzed = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(400)]
    many_secrets_text = "".join(f"😀 token={number:06d} " for number in range(5000))
    boundary_cases = [
        "token=token = abcdef",
        "a" * 23,
        "a" * 24,
        "AKIA" + "A" * 15,
        "AKIA" * 5 + "f" * 24,
    ]
    return [
        *EDGE_CASE_TEXTS,
        *boundary_cases,
        *boundary_cases,
        many_secrets_text,
        *fuzzed,
    ]


def test_known_format_spans_match_regex_reference(spark, awkward_texts):
    detected_spans = collect_spans(find_secrets(make_documents(spark, awkward_texts)))
    pattern_spans = [
        [span for span in spans if span[0] != "random"] for spans in detected_spans
    ]
    assert pattern_spans == [reference_spans(text) for text in awkward_texts]


def test_redaction_replaces_exactly_the_matched_spans(spark, awkward_texts):
    docs = make_documents(spark, awkward_texts)
    redacted = redact_secrets(docs, PATTERN_ONLY_SCANNER)
    assert redacted.columns == docs.columns
    texts = [text for _, text in sorted(rows(redacted.select("doc_id", "text")))]
    assert texts == [text and reference_redact(text) for text in awkward_texts]


def test_query_hashes_known_format_spans_without_python_udfs_or_shuffle(
    spark, medium_dir
):
    result = queries.secret_scan(spark, medium_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(result))
    expected = []
    for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        spans = reference_spans(row["text"], whole_matches=True)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [
            sum(span[0] == pattern[0] for span in spans) for pattern in SECRET_PATTERNS
        ]
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append((row["doc_id"], *counts, digest, serialized))
    assert sorted(rows(result)) == sorted(expected)


def test_query_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = ["😀 PassWord': 'hunter22'", "token=" + "0f" * 12, "password = short", None]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (1, 0, "assign:2:22"),
        (1, 1, "assign:0:30,hex:6:30"),
        (0, 0, ""),
        (0, 0, ""),
    ]
    assert [
        row[1:] for row in sorted(rows(queries.secret_scan(spark, str(tmp_path))))
    ] == [
        (
            n_assign,
            0,
            n_hex,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )
        for n_assign, n_hex, serialized in expected
    ]


def test_whole_match_spans_match_regex_reference(spark, awkward_texts):
    result = find_secrets(
        make_documents(spark, awkward_texts), PATTERN_ONLY_SCANNER, whole_matches=True
    )
    assert collect_spans(result) == [
        reference_spans(text, whole_matches=True) for text in awkward_texts
    ]


def test_z_scores_match_reference_formulas(spark):
    token = "00112233deadbeef0123456789"
    classes = battery.detect_encoding(F.lit(token))["classes"]
    z_scores = battery.battery_z_scores(F.lit(token), classes)
    codes = np.array([int(symbol, 16) for symbol in token])

    def chi_squared_z_score(observed, probabilities):
        expected = len(token) * np.array(probabilities)
        dof = len(probabilities) - 1
        chi_squared = np.sum((observed - expected) ** 2 / expected)
        variance = 2 / (9 * dof)
        return (np.cbrt(chi_squared / dof) - 1 + variance) / np.sqrt(variance)

    standardized = (codes - 7.5) / np.arange(16).std()
    transitions = np.count_nonzero(np.diff(codes // 8))
    assert tuple(spark.range(1).select(z_scores).first()[0]) == pytest.approx(
        (
            chi_squared_z_score(np.bincount(codes), [1 / 16] * 16),
            chi_squared_z_score(np.bincount(codes > 9), [10 / 16, 6 / 16]),
            (25 - 2 * transitions) / 5,
            standardized[1:] @ standardized[:-1] / 5,
        )
    )


def test_p_values_of_random_tokens_are_approximately_uniform(spark):
    rng = random.Random(1)
    alphabets = ["".join(encoding.classes) for encoding in battery.ENCODINGS]
    tokens = [
        "".join(rng.choices(a, k=n)) for a in alphabets for n in (24, 40, 90) * 100
    ]
    token = F.col("text")
    p_value = battery.randomness_p_value(
        token, battery.detect_encoding(token)["classes"]
    )
    p_values = np.array(rows(make_documents(spark, tokens).select(p_value)))
    assert np.mean(p_values < 0.004) < 0.01
    for quantile in (0.05, 0.25, 0.5):
        assert np.mean(p_values < quantile) == pytest.approx(quantile, abs=0.04)


def test_random_keys_are_reported_and_long_words_are_not(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(ascii_letters + digits, k=n)) for n in (22, 32, 48) * 60
    ]
    parts = "get user account handler factory service config request value index builder".split()
    names = [rng.sample(parts, 5) for _ in range(300)]
    non_secrets = [
        separator.join(name) for name in names for separator in ("", "_", "/")
    ]
    non_secrets += ["".join(map(str.title, name)) for name in names] + [
        "A1" * 15,
        digits * 2 + "12",
    ]
    detected_spans = collect_spans(
        find_secrets(
            make_documents(spark, (f"é {t} {prose(0)}" for t in keys + non_secrets))
        )
    )
    true_positives = sum(
        spans == [("random", 2, 2 + len(key))]
        for key, spans in zip(keys, detected_spans)
    )
    assert true_positives >= 0.9 * len(keys)
    assert sum(map(bool, detected_spans[len(keys) :])) <= 0.1 * true_positives


@pytest.mark.parametrize(
    "prefix, separator, length",
    [
        ("example.com/api-v2/", "", 32),
        ("example.com/api-v2/", "_", 28),
        ("sk_live_", "/", 28),
        ("", "", 16),
        ("", "", 19),
    ],
)
def test_short_keys_and_keys_embedded_in_longer_tokens_are_redacted(
    spark, prefix, separator, length
):
    rng = random.Random(3)
    raw_keys = [
        "".join(rng.choices(ascii_letters + digits, k=length)) for _ in range(100)
    ]
    keys = [key[:14] + separator + key[14:] for key in raw_keys]
    non_secrets = [
        "example.com/user-guide/getting_started/configuration",
        "internationalization",
    ] * 20
    docs = make_documents(spark, [f"é {prefix}{key} end" for key in keys] + non_secrets)
    scanner = SecretScanner.calibrate(docs)
    redacted = redact_secrets(
        docs.withColumn("spans", scanner.spans(F.col("text"))), scanner, "#"
    )
    _, texts, span_counts = zip(
        *sorted(rows(redacted.select("doc_id", "text", F.size("spans"))))
    )
    valid_redactions = {
        f"é {prefix[:prefix_length]}# end" for prefix_length in range(len(prefix) + 1)
    }
    assert sum(text in valid_redactions for text in texts) >= 0.9 * len(keys)
    assert list(texts[len(keys) :]) == non_secrets and max(span_counts) == 1


def test_words_and_numbers_as_long_as_a_short_key_are_not_reported(spark):
    texts = ["Underlichungkeit", "Enbepfschverungtz", "4185071859736308"]
    assert collect_spans(find_secrets(make_documents(spark, texts))) == [[], [], []]


def test_stratum_with_many_low_p_values_gets_stricter_threshold(spark):
    uniform = [(n + 0.5) / 400 for n in range(400)]
    tokens = [("long", p) for p in uniform] + [
        ("short", p) for p in uniform + [0.02] * 200
    ]
    levels = table(spark, tokens, "stratum string, p double")
    levels = levels.withColumn("level", discoveries.p_value_level("p"))
    accepted = discoveries.accepted_levels(levels, 0.05).items()
    thresholds = {
        stratum: 2 ** (-level / discoveries.LEVELS_PER_HALVING)
        for stratum, level in accepted
    }
    assert thresholds["long"] < 0.01 < 0.02 < thresholds["short"] < 0.03


def test_empty_table_returns_no_secrets(spark):
    assert rows(find_secrets(make_documents(spark, []))) == []
