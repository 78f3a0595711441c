"""A vectorized Aho-Corasick automaton that finds the longest token starting at each byte."""

from collections.abc import Mapping

import numpy as np

from logscope.llm.common.ragged import concatenated_ranges, run_starts

NO_TOKEN = -1
SCAN_BYTES = 256


class LongestMatchAutomaton:
    """An automaton that scans from right to left, with one state per token suffix.

    Failure links are folded into the transition table, so each byte costs one lookup.
    """

    def __init__(self, token_to_rank: Mapping[bytes, int]):
        suffixes = {
            token[start:] for token in token_to_rank for start in range(len(token))
        }
        states = [b"", *sorted(suffixes, key=len)]
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        depths = np.array([len(state) for state in states])
        self._levels = np.split(np.arange(len(states)), run_starts(depths)[1:])[1:]
        self._entry_bytes = np.array([state[0] if state else -1 for state in states])
        self._parents = np.array([state_ids[state[1:]] for state in states])
        self._failures = np.array(
            [longest_proper_prefix(state, state_ids, 0) for state in states]
        )
        self._outputs = np.array(
            [token_to_rank.get(state, NO_TOKEN) for state in states], np.int32
        )
        for level in self._levels:
            without_output = level[self._outputs[level] == NO_TOKEN]
            self._outputs[without_output] = self._outputs[
                self._failures[without_output]
            ]
        # Rows are filled lazily, so a byte's row uses no memory until that byte is first seen.
        self._transitions = np.zeros((256, len(states)), dtype=np.int32)
        self._is_filled = np.zeros(256, dtype=bool)

    def scan(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token that starts at each byte and ends within the same piece.

        All pieces are scanned in lockstep. Long pieces are split into chunks that overlap by the
        maximum token length; matches in the overlap are overwritten by the adjacent chunk's scan.
        """
        for byte in np.flatnonzero(
            np.bincount(content, minlength=256) * ~self._is_filled
        ):
            self._fill(byte)
        n_chunks = -(-np.diff(offsets) // SCAN_BYTES)
        starts = np.repeat(offsets[:-1], n_chunks) + SCAN_BYTES * concatenated_ranges(
            0, n_chunks
        )
        overlap_ends = starts + SCAN_BYTES + len(self._levels)
        positions = np.minimum(overlap_ends, np.repeat(offsets[1:], n_chunks))
        lengths = (positions - starts).astype(np.int16)
        positions = positions[np.argsort(-lengths, kind="stable")]

        longest = np.full(len(content) + 1, NO_TOKEN, dtype=np.int32)
        states = np.zeros(len(positions), dtype=np.int32)
        for n_active in len(lengths) - np.cumsum(np.bincount(lengths))[:-1]:
            positions = positions[:n_active] - 1
            states = self._transitions[content[positions], states[:n_active]]
            longest[positions] = self._outputs[states]
        return longest

    def _fill(self, byte: int) -> None:
        row = self._transitions[byte]
        target_states = np.flatnonzero(self._entry_bytes == byte)
        row[self._parents[target_states]] = target_states
        for level in self._levels:
            without_transition = level[row[level] == 0]
            row[without_transition] = row[self._failures[without_transition]]
        self._is_filled[byte] = True


def longest_proper_prefix(
    text: bytes, lookup: Mapping[bytes, int], default: int
) -> int:
    """Return the value for the longest proper prefix of `text` in `lookup`, or `default`."""
    for length in range(len(text) - 1, 0, -1):
        if (value := lookup.get(text[:length])) is not None:
            return value
    return default
