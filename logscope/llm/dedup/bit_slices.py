"""Bit-sliced Hamming distance search: one machine word holds the same bit of 64 fingerprints."""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np

from logscope.llm.common.ragged import (
    concatenated_ranges,
    lengths_to_offsets,
    run_starts,
)

LANES = 64
ALL_LANES = np.uint64(2**LANES - 1)
PLANES_BETWEEN_CHECKS = 8
BLOCKS_PER_BATCH = 2**14


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose uint64 values: lane i of planes[bit, block] is that bit of value 64 * block + i."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    radius: int,
    bits: Sequence[int] = range(64),
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs (i, j) of fingerprints within Hamming distance `radius` over `bits`.

    Only pairs with starts[i] <= j < stops[i] are considered. Results are yielded in bounded-size
    chunks regardless of the number of matches.
    """
    planes = to_bit_planes(fingerprints)
    first_blocks = starts // LANES
    block_counts = np.where(stops > starts, (stops - 1) // LANES - first_blocks + 1, 0)
    chunk_starts = run_starts(lengths_to_offsets(block_counts)[:-1] // BLOCKS_PER_BATCH)
    for chunk in np.split(np.arange(len(fingerprints)), chunk_starts[1:]):
        probes = np.repeat(chunk, block_counts[chunk])
        blocks = concatenated_ranges(first_blocks[chunk], block_counts[chunk])
        lane_masks = _lane_mask_from(starts[probes] - blocks * LANES)
        lane_masks &= ~_lane_mask_from(stops[probes] - blocks * LANES)
        active, match_masks = _compare_blocks(
            planes, fingerprints[probes], blocks, lane_masks, radius, bits
        )
        match_indices, lanes = np.divmod(
            np.flatnonzero(
                np.unpackbits(match_masks.view(np.uint8), bitorder="little")
            ),
            LANES,
        )
        yield probes[active[match_indices]], blocks[
            active[match_indices]
        ] * LANES + lanes


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    shifted = ALL_LANES << np.clip(first_lane, 0, LANES - 1).astype(np.uint64)
    return np.where(first_lane < LANES, shifted, np.uint64(0))


def _compare_blocks(
    planes: np.ndarray,
    values: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
    bits: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each value with its block; return indices and lane masks of matches within `radius`.

    Distances are stored in vertical counters, one word per binary digit. The counters are biased to
    overflow when the distance exceeds the radius, and a block is pruned once all its lanes overflow.
    """
    counter_bits = max(1, radius.bit_length())
    bias = 2**counter_bits - 1 - radius
    counters = np.zeros((counter_bits, len(values)), dtype=np.uint64)
    counters[[digit for digit in range(counter_bits) if bias >> digit & 1]] = ALL_LANES
    active = np.arange(len(values))
    overflowed = ~lane_masks

    for bit_batch in batched(bits, PLANES_BETWEEN_CHECKS):
        differences = [
            planes[bit][blocks] ^ (values >> bit & 1) * ALL_LANES for bit in bit_batch
        ]
        for addends in batched(differences, 2):
            overflowed |= _carry_save_add(counters, *addends)
        is_active = overflowed != ALL_LANES
        active, values, blocks = active[is_active], values[is_active], blocks[is_active]
        counters = counters[:, is_active]
        overflowed = overflowed[is_active]
    return active, ~overflowed


def _carry_save_add(
    counters: np.ndarray, first: np.ndarray, second: np.ndarray | int = 0
) -> np.ndarray:
    """Add two bits per lane to the counters with a full adder and return the overflow mask."""
    partial_sum = first ^ second
    carry = (first & second) | (counters[0] & partial_sum)
    counters[0] ^= partial_sum
    for digit in counters[1:]:
        digit ^= carry
        carry &= ~digit
    return carry
