"""Polynomial hashes of any stretch of a byte array, from prefix sums.

The hash of a stretch is ``sum(code[i] * BASE ** i)`` modulo 2**64, shifted
back to start at power 0, so equal stretches have equal hashes wherever they
lie.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
_BACK = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.ones(n, dtype=np.uint64)
    powers[1:] = base
    return np.cumprod(powers, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes, so that any part of them can be compared."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


# Each byte value gets a code of its own, so that zeros and small values count.
CODES = mixed(np.arange(1, 257, dtype=np.uint64))


class PrefixHashes:
    """Hashes of stretches of ``data`` (unsigned bytes)."""

    def __init__(self, data: np.ndarray):
        room = 1 << max(len(data), 1 << 20).bit_length()
        self._back = _powers(_BACK, room)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(CODES[data] * _powers(BASE, room)[: len(data)], out=self.sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self._back[start]
