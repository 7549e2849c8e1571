"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom filter language models", 2007).

A key with count c is inserted once per level from 1 to 1 + floor(log2 c). A lookup probes successive levels until
one is absent. It never underestimates the level, and overestimates by one level in about 1 in 250
lookups.
"""

from typing import NamedTuple

import numpy as np

from nextshelf.llm.batches import combine

_NUM_HASHES = 8
_BITS_PER_ENTRY = 11.6
_MAX_LEVEL = 63


class LogFrequencyFilter(NamedTuple):
    """Bloom filter that stores quantised counts for unsigned 64-bit keys."""

    bits: bytes

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> "LogFrequencyFilter":
        """Build a filter sized for the given keys and their counts, which must be positive."""
        levels = np.frexp(counts)[1]
        bits = np.zeros(8 * (int(levels.sum() * _BITS_PER_ENTRY / 8) + 64), bool)
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            entries = combine(keys, level)
            for hash_idx in range(_NUM_HASHES):
                bits[_bit_positions(entries, hash_idx, len(bits))] = True
        return cls(np.packbits(bits, bitorder="little").tobytes())

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the highest consecutive level, starting from 1, at which each key is present, or 0 if absent."""
        bits = np.frombuffer(self.bits, np.uint8)
        hash_indices = np.arange(_NUM_HASHES, dtype=np.uint32)[:, None]
        levels = np.zeros(len(keys), np.uint8)
        present_idx = np.arange(len(keys))
        for level in range(1, _MAX_LEVEL + 1):
            positions = _bit_positions(
                combine(keys[present_idx], level), hash_indices, 8 * len(bits)
            )
            present_idx = present_idx[
                (bits[positions >> 3] >> (positions & 7).astype(np.uint8) & 1).all(
                    axis=0
                )
            ]
            if not present_idx.size:
                break
            levels[present_idx] = level
        return levels


def levels_to_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the geometric mean of each level's lower and upper count bounds."""
    return np.sqrt(2.0 ** (levels - 1.0) * (2.0**levels - 1))


def _bit_positions(
    entries: np.ndarray, hash_indices: np.ndarray | int, num_bits: int
) -> np.ndarray:
    """Compute bit positions in [0, `num_bits`) by double hashing with each entry's two 32-bit halves."""
    hashes = (
        entries.astype(np.uint32) + (entries >> 32).astype(np.uint32) * hash_indices
    )
    return (hashes * np.uint64(num_bits) >> 32).view(np.int64)
