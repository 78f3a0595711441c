"""Exact byte-pair encoding by backtracking instead of applying merges.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent
pair (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder therefore picks
the longest token compatible with the previous one, and backtracks when there is none.
"""

import numpy as np

from logscope.llm.bpe.automaton import (
    NO_TOKEN,
    LongestMatchAutomaton,
    longest_proper_prefix,
)
from logscope.llm.bpe.vocabulary import Vocabulary

PAIR_CACHE_SLOTS = 1_048_573
# Below this many unfinished pieces, a vectorized step is slower than a scalar step per piece.
MIN_VECTORIZED_PIECES = 48


class TokenPairCache:
    """Caches recent token pair compatibility checks, as a full table has billions of entries."""

    def __init__(self, vocabulary: Vocabulary):
        self._halves = vocabulary.halves
        self._size = len(vocabulary.tokens)
        self._merge_of = {pair: rank for rank, pair in vocabulary.halves.items()}
        self._cells = np.full(PAIR_CACHE_SLOTS, -1, dtype=np.int64)

    def are_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check a batch of pairs. Each cache entry packs the pair's key with a result bit."""
        keys = left.astype(np.int64) * self._size + right
        entries = self._cells[keys % PAIR_CACHE_SLOTS]
        misses = np.flatnonzero(entries >> 1 != keys)
        new_keys, inverse = np.unique(keys[misses], return_inverse=True)
        bits = [self.stay_apart(*divmod(key, self._size)) for key in new_keys.tolist()]
        self._cells[new_keys % PAIR_CACHE_SLOTS] = packed = new_keys << 1 | np.array(
            bits, dtype=bool
        )
        entries[misses] = packed[inverse]
        return (entries & 1).astype(bool)

    def stay_apart(self, left: int, right: int, until: int | None = None) -> bool:
        """Return True if no merge ranked before `until` crosses the boundary between two tokens.

        Undoing their merges in reverse order visits every pair that was adjacent at the boundary.
        Merges of equal rank are applied from left to right.
        """
        until = self._size if until is None else until
        while self._merge_of.get((left, right), until) >= until:
            if max(left, right) not in self._halves:
                return True
            if left > right:
                until, left = left, self._halves[left][1]
            else:
                until, right = right + 1, self._halves[right][0]
        return False

    def producible_ranks(self) -> set[int]:
        """Return the ranks that BPE can emit. Earlier merges can make a later one unreachable."""
        ranks = set(range(self._size)) - self._halves.keys()
        for rank, (left, right) in self._halves.items():
            if (
                left in ranks
                and right in ranks
                and self.stay_apart(left, right, until=rank)
            ):
                ranks.add(rank)
        return ranks


class BacktrackingEncoder:
    """Encodes byte pieces to the same token ranks as applying the merges in order."""

    def __init__(self, vocabulary: Vocabulary):
        self.pairs = TokenPairCache(vocabulary)
        ranks = {
            vocabulary.tokens[rank]: rank for rank in self.pairs.producible_ranks()
        }
        self.matches = LongestMatchAutomaton(ranks)
        # Both arrays end with a sentinel entry for NO_TOKEN.
        self.lengths = np.array([*map(len, vocabulary.tokens), 0], dtype=np.int32)
        prefixes = [
            longest_proper_prefix(token, ranks, NO_TOKEN) for token in vocabulary.tokens
        ]
        self.next_shorter = np.array([*prefixes, NO_TOKEN], dtype=np.int32)

    def encode(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty pieces, returning a flat array of token ranks and per-piece offsets."""
        search = _BatchSearchState(self, content, offsets)
        search.run()
        ends = np.flatnonzero(search.ending_at != NO_TOKEN)
        return search.ending_at[ends], np.searchsorted(ends, offsets, "right")


class _BatchSearchState:
    """State for depth-first searches that run in lockstep over a batch of pieces.

    Dead-end positions are never revisited, so the search runs in linear time.
    """

    def __init__(
        self, encoder: BacktrackingEncoder, content: np.ndarray, offsets: np.ndarray
    ):
        self._encoder = encoder
        self._offsets = offsets.astype(np.int64)
        self._longest = encoder.matches.scan(content, self._offsets)
        self._is_dead_end = np.zeros(len(content) + 1, dtype=bool)
        self.ending_at = np.full(len(content) + 1, NO_TOKEN, dtype=np.int32)

    def run(self) -> None:
        starts = self._offsets[:-1]
        stops = self._offsets[1:]
        positions, tokens = starts, self._longest[starts]
        while len(positions) >= MIN_VECTORIZED_PIECES:
            positions, tokens = self._step(starts, positions, tokens)
            active = np.flatnonzero(positions < stops)
            starts, stops = starts[active], stops[active]
            positions = positions[active]
            tokens = tokens[active]
        for piece_state in np.column_stack([starts, stops, positions, tokens]).tolist():
            self._finish(*piece_state)

    def _step(self, starts: np.ndarray, positions: np.ndarray, tokens: np.ndarray):
        """Advance each search one step: accept the token, try a shorter one, or backtrack."""
        lengths = self._encoder.lengths
        next_shorter = self._encoder.next_shorter
        ends = positions + lengths[tokens]
        is_valid = (tokens != NO_TOKEN) & ~self._is_dead_end[ends]
        non_initial = np.flatnonzero(is_valid & (positions > starts))
        previous = self.ending_at[positions[non_initial]]
        is_valid[non_initial] = self._encoder.pairs.are_compatible(
            previous, tokens[non_initial]
        )
        accepted = np.flatnonzero(is_valid)
        self.ending_at[ends[accepted]] = tokens[accepted]
        positions = np.where(is_valid, ends, positions)
        tokens = np.where(is_valid, self._longest[ends], next_shorter[tokens])

        exhausted = np.flatnonzero(~is_valid & (tokens == NO_TOKEN))
        dead_ends = positions[exhausted]
        popped = self.ending_at[dead_ends]
        self._is_dead_end[dead_ends], self.ending_at[dead_ends] = True, NO_TOKEN
        positions[exhausted], tokens[exhausted] = (
            dead_ends - lengths[popped],
            next_shorter[popped],
        )
        return positions, tokens

    def _finish(self, start: int, stop: int, position: int, token: int) -> None:
        """Finish a single piece using the scalar equivalent of `_step`."""
        lengths = self._encoder.lengths.data
        next_shorter = self._encoder.next_shorter.data
        ending_at = self.ending_at.data
        is_dead_end = self._is_dead_end.data
        longest = self._longest.data
        is_compatible = self._encoder.pairs.stay_apart
        while position < stop:
            end = position + lengths[token]
            previous = ending_at[position]
            if token == NO_TOKEN:
                is_dead_end[position], ending_at[position] = True, NO_TOKEN
                position = position - lengths[previous]
                token = next_shorter[previous]
            elif not is_dead_end[end] and (
                position == start or is_compatible(previous, token)
            ):
                ending_at[end] = token
                position, token = end, longest[end]
            else:
                token = next_shorter[token]
