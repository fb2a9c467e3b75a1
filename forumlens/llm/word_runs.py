"""64-bit hashes of stretches of a text, all at once, from sums over its bytes."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(42).integers(1, 1 << 63, size=256, dtype=np.uint64)


class _Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, as far as texts were long."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, length: int) -> None:
        if len(self.up) < length:
            steps = np.ones(length + length // 2, dtype=np.uint64)
            steps[1:] = BASE
            self.up = np.cumprod(steps)
            steps[1:] = pow(BASE, -1, 1 << 64)
            self.down = np.cumprod(steps)


_powers = _Powers()


class ByteSums:
    """Equal stretches of bytes get equal hashes, wherever they stand and in whatever text.

    A stretch's hash is a difference of two sums over the bytes before its end and before its
    start, moved to a common place.
    """

    def __init__(self, data: np.ndarray):
        _powers.reach(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        sums = self._sums[1:]
        np.take(_BYTES, data, out=sums, mode="clip")
        sums *= _powers.up[: len(data)]
        np.cumsum(sums, out=sums)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = (self._sums[ends] - self._sums[starts]) * _powers.down[starts]
        return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(BASE)
