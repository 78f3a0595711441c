"""Run the grammar over batches of texts.

A lexicon term is a word, a stem (a prefix followed by "*"), or THREAT_TERM.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logscope.llm.common.ragged import concatenated_ranges, lengths_to_offsets
from logscope.llm.common.words import TokenizedTexts
from logscope.llm.toxicity.grammar import (
    CUES,
    PRIOR_FACTORS,
    THREAT_FINAL_SYMBOLS,
    Symbol,
    find_weighted_matches,
)
from logscope.llm.toxicity.lexicon import CLASS_BY_WORD, LINE_END

THREAT_TERM = "<threat>"
STEM_LENGTHS = (5, 7)
TOKEN_PATTERN = r"[\pL\pN\pM]+(?:'[\pL\pM]+)*|\S"
FACTOR_BITS = {name: 1 << index for index, name in enumerate(PRIOR_FACTORS)}


class Matches(NamedTuple):
    """Parallel arrays of the text index, term index and factor bitmask per (match, term) pair."""

    owners: np.ndarray
    terms: np.ndarray
    patterns: np.ndarray


@dataclass(frozen=True)
class Tokens(TokenizedTexts):
    """Lowercased words and single punctuation marks. Every line ends with LINE_END."""

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize texts. Split on whitespace first so the regex only runs on distinct chunks."""
        marked = pc.replace_substring(texts, "\n", f" {LINE_END} ")
        chunks = TokenizedTexts.words(
            pc.binary_join_element_wise(marked, LINE_END, " ")
        )
        chunk_tokens = TokenizedTexts.words(
            _pad_punctuation(pc.utf8_lower(chunks.distinct))
        )
        sizes = chunk_tokens.counts()
        token_indices = concatenated_ranges(
            lengths_to_offsets(sizes)[chunks.numbers], sizes[chunks.numbers]
        )
        text_indices = np.repeat(chunks.owners, sizes[chunks.numbers])
        return cls(
            len(texts),
            chunk_tokens.distinct,
            chunk_tokens.numbers[token_indices],
            text_indices,
        )

    def term_forms(self) -> list[pa.Array]:
        """Return the distinct tokens and their stems of each length (null if too short to stem)."""
        lengths = pc.utf8_length(self.distinct)
        stems = [
            pc.if_else(
                pc.greater(lengths, length),
                pc.utf8_replace_slice(self.distinct, length, 2**31 - 1, "*"),
                None,
            )
            for length in STEM_LENGTHS
        ]
        return [self.distinct, *stems]


def find_matches(texts: pa.Array, terms: pa.Array) -> Matches:
    """Return all matches in text order. Clauses without a cue skip the transducer."""
    tokens = Tokens.of(texts)
    term_lookup = np.stack(
        [_index_in(form, terms) for form in tokens.term_forms()], axis=1
    )
    classes = np.array([*CLASS_BY_WORD.values(), Symbol.WORD], dtype=np.int8)
    symbol_lookup = classes[_index_in(tokens.distinct, pa.array(list(CLASS_BY_WORD)))]
    symbol_lookup[(symbol_lookup == Symbol.WORD) & (term_lookup >= 0).any(axis=1)] = (
        Symbol.SLUR
    )
    # A threat is matched at its last word.
    ends_threat = np.isin(symbol_lookup, THREAT_FINAL_SYMBOLS)
    term_lookup[ends_threat, 0], term_lookup[ends_threat, 1:] = (
        terms.index(THREAT_TERM).as_py(),
        -1,
    )

    symbols = symbol_lookup[tokens.numbers]
    line_ends = np.flatnonzero(
        tokens.numbers == tokens.distinct.index(LINE_END).as_py()
    )
    symbols[_find_unbalanced_quotes(symbols, line_ends)] = Symbol.WORD
    cue_indices = np.flatnonzero(np.isin(symbol_lookup, CUES)[tokens.numbers])
    # Keep only the quotation marks of skipped clauses, since they affect later clauses.
    scan_indices = np.union1d(
        _enclosing_clause_indices(cue_indices, symbols),
        np.flatnonzero(symbols == Symbol.QUOTE),
    )
    matches = [
        (position, sum(map(FACTOR_BITS.get, factors)))
        for position, factors in find_weighted_matches(symbols[scan_indices].tolist())
    ]
    positions, bitmasks = np.array(matches, dtype=np.int64).reshape(-1, 2).T
    matched_terms = term_lookup[tokens.numbers[scan_indices[positions]]]
    match, form = np.nonzero(matched_terms >= 0)
    text_indices = tokens.owners[scan_indices[positions]]
    return Matches(text_indices[match], matched_terms[match, form], bitmasks[match])


def _pad_punctuation(chunks: pa.Array) -> pa.Array:
    has_punctuation = pc.invert(pc.utf8_is_alnum(chunks))
    normalized = pc.replace_substring(chunks.filter(has_punctuation), "’", "'")
    padded = pc.replace_substring_regex(normalized, TOKEN_PATTERN, r"\0 ")
    return pc.replace_with_mask(chunks, has_punctuation, padded)


def _find_unbalanced_quotes(symbols: np.ndarray, line_ends: np.ndarray) -> np.ndarray:
    """Find quotes on lines with an odd quote count. These do not indicate reported speech."""
    quote_indices = np.flatnonzero(symbols == Symbol.QUOTE)
    line_indices = np.searchsorted(line_ends, quote_indices)
    return quote_indices[np.bincount(line_indices)[line_indices] % 2 == 1]


def _enclosing_clause_indices(
    cue_indices: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    offsets = np.concatenate([[0], np.flatnonzero(symbols == Symbol.END) + 1])
    clauses = np.unique(np.searchsorted(offsets, cue_indices, "right")) - 1
    return concatenated_ranges(offsets[clauses], np.diff(offsets)[clauses])


def _index_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()
