"""Split texts into dictionary-encoded words or lines, so each distinct token is processed once."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class TokenizedTexts:
    """The non-empty tokens of a batch of texts, in their original order.

    distinct: the dictionary of unique tokens.
    numbers: each token's index in the dictionary.
    owners: the index of each token's source text.
    """

    text_count: int
    distinct: pa.Array
    numbers: np.ndarray
    owners: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> Self:
        """Split texts on whitespace."""
        return cls._of(pc.utf8_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> Self:
        """Split texts on line feeds."""
        return cls._of(pc.split_pattern(texts, "\n"))

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.bincount(self.owners, minlength=self.text_count)

    def totals(self, token_weights: pa.Array | np.ndarray) -> np.ndarray:
        """Sum the token weights for each text, given one weight per dictionary entry."""
        weights = np.asarray(token_weights, dtype=np.float64)[self.numbers]
        return np.bincount(self.owners, weights, self.text_count)

    @classmethod
    def _of(cls, token_lists: pa.ListArray) -> Self:
        encoded = token_lists.flatten().dictionary_encode()
        token_ids = encoded.indices.to_numpy().astype(np.intp)
        is_nonempty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[token_ids]
        text_ids = np.repeat(
            np.arange(len(token_lists)), pc.list_value_length(token_lists).to_numpy()
        )
        return cls(
            len(token_lists),
            encoded.dictionary,
            token_ids[is_nonempty],
            text_ids[is_nonempty],
        )
