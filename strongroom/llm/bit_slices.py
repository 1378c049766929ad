"""Bit-sliced Hamming distance: compare one fingerprint with 64 others per machine word.

Targets are transposed into bit planes: plane ``p`` of a block holds bit ``p`` of its 64
fingerprints, one per *lane*. The distance counters are also bit-sliced, one word per counter bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from strongroom.llm.hamming import BITS

LANES = 64
ALL_LANES = np.uint64(2**LANES - 1)
EARLY_EXIT_INTERVAL = 8
PROBE_BATCH_SIZE = 1_024

Pairs = tuple[np.ndarray, np.ndarray]


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64-bit words indexed by plane and block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    planes = np.packbits(_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(planes).view(np.uint64)


def find_pairs_within_radius(
    probes: np.ndarray,
    targets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    radius: int,
) -> Iterator[Pairs]:
    """Yield pairs within the radius, comparing probe ``i`` with ``targets[starts[i]:ends[i]]``."""
    planes = bit_planes(targets)
    for offset in range(0, len(probes), PROBE_BATCH_SIZE):
        batch_idx = np.arange(offset, min(offset + PROBE_BATCH_SIZE, len(probes)))
        batch_idx = batch_idx[starts[batch_idx] < ends[batch_idx]]
        first_block = starts[batch_idx] // LANES
        block_counts = (ends[batch_idx] - 1) // LANES - first_block + 1
        probe_idx = np.repeat(batch_idx, block_counts)
        block_idx = np.repeat(
            first_block - (np.cumsum(block_counts) - block_counts), block_counts
        ) + np.arange(len(probe_idx))
        skip_low = np.maximum(starts[probe_idx] - block_idx * LANES, 0).astype(
            np.uint64
        )
        skip_high = np.maximum((block_idx + 1) * LANES - ends[probe_idx], 0).astype(
            np.uint64
        )
        lane_masks = (ALL_LANES << skip_low) & (ALL_LANES >> skip_high)
        matched_probes, block_idx, lane_masks = _find_lanes_within_radius(
            probes[probe_idx], planes, block_idx, lane_masks, radius
        )
        match_idx, lane_idx = np.nonzero(_bits(lane_masks))
        yield matched_probes[match_idx], targets[
            block_idx[match_idx] * LANES + lane_idx
        ]


def _find_lanes_within_radius(
    probes: np.ndarray,
    planes: np.ndarray,
    block_idx: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the probes that have lanes within the radius, with their blocks and matching lanes.

    Counters are initialized to overflow once the distance exceeds the radius, clearing the lane.
    """
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counter_bits = [
        np.full(len(probes), ALL_LANES * np.uint64(bias >> d & 1)) for d in range(width)
    ]
    for plane in range(0, BITS, 2):
        a, b = (
            planes[p][block_idx] ^ (-(probes >> p & 1)).view(np.uint64)
            for p in (plane, plane + 1)
        )
        # A carry-save adder adds both planes to the lowest counter bit in one step.
        partial_sum = a ^ b
        carry = a & b | partial_sum & counter_bits[0]
        counter_bits[0] ^= partial_sum
        for d in range(1, width):
            counter_bits[d], carry = counter_bits[d] ^ carry, counter_bits[d] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % EARLY_EXIT_INTERVAL == 0:
            active = np.flatnonzero(lane_masks)
            probes, block_idx, lane_masks = (
                probes[active],
                block_idx[active],
                lane_masks[active],
            )
            counter_bits = [bit[active] for bit in counter_bits]
            if not len(active):
                break
    return probes, block_idx, lane_masks


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
