"""Split 64-bit fingerprints into blocks so that similar ones nearly match in at least one block."""

from __future__ import annotations

from collections.abc import Iterable

BITS = 64


def bit_blocks(n_blocks: int) -> list[range]:
    """Split the bit positions into ``n_blocks`` ranges of roughly equal size."""
    if not 1 <= n_blocks <= BITS:
        raise ValueError(f"cannot cut {BITS} bits into {n_blocks} blocks")
    return [
        range(BITS * i // n_blocks, BITS * (i + 1) // n_blocks) for i in range(n_blocks)
    ]


def bit_mask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    mask = sum(1 << bit for bit in bits)
    return mask - (mask >> (BITS - 1) << BITS)
