"""64-bit hashes of many slices of one byte buffer at once.

The hash of a slice is a polynomial over its bytes, taken from running sums, so
thousands of words or word windows cost a few vector operations.  Equal slices
have equal hashes wherever they stand, in every process and on every machine.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
#: A random 64-bit value for each byte, the same in every process.
_BYTE_VALUES = np.random.Generator(np.random.PCG64(2026)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class SliceHasher:
    """Keeps the powers that it has needed so far."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._powers) < n:
            steps = np.full(n, _BASE, np.uint64)
            steps[0] = 1
            self._powers = np.multiply.accumulate(steps)
            steps[1:] = _INVERSE
            self._inverses = np.multiply.accumulate(steps)

    def hash_slices(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hashes of ``data[start:end]`` (bytes) for all pairs of starts and ends."""
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._powers[: len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self._inverses[starts])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the entropy of unsigned 64-bit values over all their bits; one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
