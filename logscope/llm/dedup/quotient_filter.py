"""A counting quotient filter with vectorized build, read and merge operations."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

from logscope.llm.common.ragged import (
    concatenated_ranges,
    lengths_to_offsets,
    run_starts,
)

MAX_LOAD_FACTOR = 0.95


@dataclass(frozen=True)
class CountingQuotientFilter:
    """An exact multiset of fingerprints.

    A fingerprint's high bits (the quotient) index its home slot, and only the remainder is stored.
    Remainders with the same quotient form a sorted run, which starts at the home slot or right after
    the previous run. A count above one uses an extra slot after its remainder. Three metadata bits
    per slot mark whether it is a run's home slot, ends a run, or holds a count.
    """

    fingerprint_bits: int
    quotient_bits: int
    slots: np.ndarray
    is_home: np.ndarray
    is_run_end: np.ndarray
    is_count: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, fingerprint_bits: int) -> Self:
        """Build a filter from non-negative int64 fingerprints of the given bit width."""
        return cls._from_sorted(
            *np.unique(fingerprints, return_counts=True), fingerprint_bits
        )

    @classmethod
    def merge(cls, filters: Iterable[Self]) -> Self:
        """Losslessly merge one or more filters of any size, summing their counts.

        Each filter returns its items in order, so this is a merge of sorted runs. The result is
        resized by moving bits from the remainder to the quotient, without rehashing any text.
        """
        filters = list(filters)
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.items() for cqf in filters))
        )
        order = np.argsort(fingerprints, kind="stable")
        starts = run_starts(fingerprints[order])
        totals = np.add.reduceat(counts[order], starts)
        return cls._from_sorted(
            fingerprints[order[starts]], totals, filters[0].fingerprint_bits
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        quotients = np.flatnonzero(self.is_home)
        stops = np.flatnonzero(self.is_run_end) + 1
        starts = np.maximum(quotients, np.concatenate([[0], stops])[:-1])
        used_slots = concatenated_ranges(starts, stops - starts)
        is_count = self.is_count[used_slots]
        values = self.slots[used_slots]
        high_bits = np.repeat(quotients, stops - starts) << (
            self.fingerprint_bits - self.quotient_bits
        )
        counts = np.where(np.roll(is_count, -1), np.roll(values, -1), 1)
        return (high_bits | values)[~is_count], counts[~is_count]

    def to_bytes(self) -> bytes:
        """Serialize the filter for transfer between tasks."""
        header = np.array([self.fingerprint_bits, self.quotient_bits, len(self.slots)])
        flags = np.packbits([self.is_home, self.is_run_end, self.is_count])
        return (
            np.concatenate([header, self.slots]).astype("<i8").tobytes()
            + flags.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a filter produced by to_bytes."""
        header = np.frombuffer(data, "<i8", 3)
        fingerprint_bits, quotient_bits, num_slots = header.tolist()
        slots = np.frombuffer(data, "<i8", num_slots, header.nbytes)
        packed_flags = np.frombuffer(
            data, np.uint8, offset=header.nbytes + slots.nbytes
        )
        flags = (
            np.unpackbits(packed_flags, count=3 * num_slots)
            .reshape(3, num_slots)
            .astype(bool)
        )
        return cls(fingerprint_bits, quotient_bits, slots, *flags)

    @classmethod
    def _from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> Self:
        is_repeated = counts > 1
        offsets = lengths_to_offsets(1 + is_repeated)
        quotient_bits = min(bits, int(offsets[-1] / MAX_LOAD_FACTOR).bit_length())
        remainder_bits = bits - quotient_bits
        quotients = fingerprints >> remainder_bits
        # An entry occupies its home slot unless earlier entries have shifted it to the right.
        first_slots = offsets[:-1] + np.maximum.accumulate(quotients - offsets[:-1])
        last_slots = first_slots + is_repeated

        slots = np.zeros(
            max(1 << quotient_bits, last_slots.max(initial=0) + 1), dtype=np.int64
        )
        is_home, is_run_end, is_count = np.zeros((3, len(slots)), dtype=bool)
        slots[first_slots] = fingerprints & ((1 << remainder_bits) - 1)
        slots[last_slots[is_repeated]] = counts[is_repeated]
        is_count[last_slots[is_repeated]] = True
        is_home[quotients] = True
        is_run_end[last_slots[np.diff(quotients, append=-1) != 0]] = True
        return cls(bits, quotient_bits, slots, is_home, is_run_end, is_count)
