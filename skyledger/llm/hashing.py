"""Vectorized substring hashing."""

import numpy as np

# 2^64 divided by the golden ratio: odd, so it has an inverse modulo 2^64.
MULTIPLIER = 0x9E3779B97F4A7C15


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of each hash. The mapping is bijective, so it adds no collisions."""
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(MULTIPLIER)


class RollingHash:
    """Position-independent polynomial hashes of substrings.

    Crafted inputs can collide, so use these for partitioning and indexing, never to prove equality.
    """

    def __init__(self, max_bytes: int):
        self._powers = np.cumprod(np.full(max_bytes, MULTIPLIER, np.uint64))
        self._inverses = np.cumprod(
            np.full(max_bytes, pow(MULTIPLIER, -1, 2**64), np.uint64)
        )

    def of_windows(self, data: np.ndarray, length: int) -> np.ndarray:
        """Hash every sliding window of `length` bytes."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        window_sums = prefix_sums[length:] - prefix_sums[:-length]
        return mix_hashes(window_sums * self._inverses[: len(window_sums)])

    def of_pieces(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash each segment from one start offset to the next."""
        segment_sums = np.add.reduceat(data * self._powers[: len(data)], starts)
        return mix_hashes(segment_sums * self._inverses[starts])
