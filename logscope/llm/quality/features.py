"""Language-agnostic, document-level text features."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logscope.llm.common.ragged import run_starts
from logscope.llm.common.words import TokenizedTexts

CHARACTER_KINDS = (
    "upper_case",
    "other_letter",
    "digit",
    "space",
    "sentence_mark",
    "symbol",
)
FEATURES = (
    "characters",
    *(f"{kind}_share" for kind in CHARACTER_KINDS),
    "word_length",
    "short_word_share",
    "plain_word_share",
    "distinct_word_share",
    "top_word_share",
    "echoed_word_share",
    "words_per_line",
    "distinct_line_share",
    "closed_line_share",
)
SENTENCE_PUNCTUATION = ".,;:?'\"’“”-()。，、"
SHORT_WORD_LENGTH = 3


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row of FEATURES per non-null text. An empty text produces all zeros."""
    kind_counts = np.array(
        [_count_character_kinds(text) for text in texts.to_pylist()]
    ).reshape(len(texts), -1)
    char_counts = kind_counts.sum(axis=1)
    words = TokenizedTexts.words(texts)
    lines = TokenizedTexts.lines(texts)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    is_consecutive_repeat = (np.diff(words.numbers) == 0) & (np.diff(words.owners) == 0)
    word_totals = [
        words.totals(word_lengths),
        words.totals(word_lengths <= SHORT_WORD_LENGTH),
        words.totals(
            pc.utf8_is_alpha(pc.utf8_trim(words.distinct, SENTENCE_PUNCTUATION))
        ),
        *_compute_diversity(words),
        np.bincount(words.owners[1:][is_consecutive_repeat], minlength=len(texts)),
    ]
    line_totals = [
        words.counts(),
        _compute_diversity(lines)[0],
        lines.totals(pc.match_substring_regex(lines.distinct, r"[.?!。][\"”)]?\s*$")),
    ]
    return np.vstack(
        [
            char_counts,
            kind_counts.T / np.maximum(char_counts, 1),
            word_totals / np.maximum(words.counts(), 1),
            line_totals / np.maximum(lines.counts(), 1),
        ]
    ).T


def _compute_diversity(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct token count and the count of its most frequent token."""
    vocab_size = max(len(tokens.distinct), 1)
    text_token_keys = np.sort(tokens.owners * vocab_size + tokens.numbers)
    starts = run_starts(text_token_keys)
    text_indices = text_token_keys[starts] // vocab_size
    max_counts = np.zeros(tokens.text_count, dtype=np.int64)
    np.maximum.at(
        max_counts, text_indices, np.diff(starts, append=len(text_token_keys))
    )
    return np.bincount(text_indices, minlength=tokens.text_count), max_counts


def _count_character_kinds(text: str) -> np.ndarray:
    kinds = _build_character_kind_table().take(
        np.frombuffer(text.encode("utf-32-le"), "<u4")
    )
    return np.bincount(kinds, minlength=len(CHARACTER_KINDS))


@cache
def _build_character_kind_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    categories = np.fromiter(map(unicodedata.category, characters), "S2")
    major_categories = categories.astype("S1")
    code_points_by_kind = {
        "other_letter": np.isin(major_categories, [b"L", b"M"]),
        "upper_case": categories == b"Lu",
        "digit": major_categories == b"N",
        "space": [*np.flatnonzero(major_categories == b"Z"), *b"\t\n\v\f\r"],
        "sentence_mark": list(map(ord, SENTENCE_PUNCTUATION)),
    }
    table = np.full(len(categories), CHARACTER_KINDS.index("symbol"), dtype=np.uint8)
    for kind, code_points in code_points_by_kind.items():
        table[code_points] = CHARACTER_KINDS.index(kind)
    return table
