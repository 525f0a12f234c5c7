"""64-bit fingerprints of byte strings, computed for many strings at once."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20)
_BYTE = _RANDOM.integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = int(_RANDOM.integers(0, 1 << 62)) * 8 + 5


#: Powers kept for the whole process at most; longer data makes its own.
KEPT = 1 << 22
#: The powers of each base, as many as were asked for so far.
_kept: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers, out=powers)


def _some_powers(base: int, n: int) -> np.ndarray:
    if n > KEPT + 1:
        return _powers(base, n)
    if base not in _kept or len(_kept[base]) < n:
        _kept[base] = _powers(base, min(2 * n, KEPT + 1))
    return _kept[base][:n]


class Fingerprints:
    """Fingerprints of any stretch of some bytes, from one running sum over them."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        self.sums = np.zeros(n, dtype=np.uint64)
        np.cumsum(_BYTE[data] * _some_powers(_BASE, n)[:-1], out=self.sums[1:])
        self.inverse = _some_powers(pow(_BASE, -1, 1 << 64), n)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.inverse[start]
        value = (value ^ (value >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        return value ^ (value >> np.uint64(29))
