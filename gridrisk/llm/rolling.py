"""Hashes of many substrings at once: polynomial prefix sums over byte buffers.

A substring's hash is the difference of two prefix sums, shifted to a common power, so the
hash of any substring costs the same. Every byte value stands for a random 64-bit number;
arithmetic wraps at 64 bits.
"""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20240229)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(int(_random.integers(1 << 40, 1 << 60)) * 8 + 5)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can serve as an order."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Substrings:
    """Hashes of substrings of one byte buffer."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        n = len(data)
        power = np.full(n + 1, BASE, np.uint64)
        power[0] = 1
        np.multiply.accumulate(power, out=power)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data] * power[:n], out=self.sums[1:])
        self.back = np.full(n + 1, INVERSE, np.uint64)
        self.back[0] = 1
        np.multiply.accumulate(self.back, out=self.back)

    def hashes(self, start, end) -> np.ndarray:
        """Hashes of the substrings from ``start`` to ``end`` (excluded); slices or index arrays."""
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])
