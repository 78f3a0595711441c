"""Best-fit bin packing with conflict constraints."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field


@dataclass(slots=True)
class Bin:
    """A sequence being filled, with bitmasks of the sources and clusters it no longer accepts."""

    number: int
    residual: int
    closed_sources: int = 0
    clusters: int = 0
    items_of_source: Counter = field(default_factory=Counter)


@dataclass(slots=True)
class _ResidualBucket:
    """Bins with equal residual capacity, and cached bitmasks of the conflicts they all share."""

    bins: list[Bin] = field(default_factory=list)
    closed_sources: int = 0
    clusters: int = 0

    def take(self, source_bit: int, cluster_bit: int) -> Bin | None:
        if self.closed_sources & source_bit or self.clusters & cluster_bit:
            return None
        common_sources = common_clusters = -1
        for index in reversed(range(len(self.bins))):
            candidate = self.bins[index]
            if not (
                candidate.closed_sources & source_bit
                or candidate.clusters & cluster_bit
            ):
                return self.bins.pop(index)
            common_sources &= candidate.closed_sources
            common_clusters &= candidate.clusters
        self.closed_sources, self.clusters = common_sources, common_clusters
        return None

    def put(self, open_bin: Bin) -> None:
        self.bins.append(open_bin)
        self.closed_sources &= open_bin.closed_sources
        self.clusters &= open_bin.clusters


class BestFitPacker:
    """Indexes open bins by residual capacity. Sources and clusters are passed as one-bit masks."""

    def __init__(self, capacity: int, max_per_source: int):
        self._capacity = capacity
        self._max_per_source = max_per_source
        self._shelves: dict[int, _ResidualBucket] = {}
        self._residuals = 0
        self._opened = 0

    def place(self, size: int, source_bit: int, cluster_bit: int) -> tuple[int, int]:
        """Add an item to the best-fitting conflict-free bin and return (bin number, offset)."""
        target_bin = self._take_tightest(size, source_bit, cluster_bit) or self._open()
        offset = self._capacity - target_bin.residual
        target_bin.residual -= size
        target_bin.clusters |= cluster_bit
        target_bin.items_of_source[source_bit.bit_length()] += 1
        if target_bin.items_of_source[source_bit.bit_length()] == self._max_per_source:
            target_bin.closed_sources |= source_bit
        if target_bin.residual:
            self._shelves.setdefault(target_bin.residual, _ResidualBucket()).put(
                target_bin
            )
            self._residuals |= 1 << target_bin.residual
        return target_bin.number, offset

    def _take_tightest(
        self, size: int, source_bit: int, cluster_bit: int
    ) -> Bin | None:
        for residual in self._successors(size):
            bucket = self._shelves[residual]
            if best_bin := bucket.take(source_bit, cluster_bit):
                if not bucket.bins:
                    del self._shelves[residual]
                    self._residuals ^= 1 << residual
                return best_bin
        return None

    def _successors(self, size: int) -> Iterator[int]:
        """Yield the open bins' residual capacities that are at least `size`, in ascending order."""
        residual_mask = self._residuals >> size
        while residual_mask:
            yield size + (residual_mask & -residual_mask).bit_length() - 1
            residual_mask &= residual_mask - 1

    def _open(self) -> Bin:
        self._opened += 1
        return Bin(self._opened - 1, self._capacity)
