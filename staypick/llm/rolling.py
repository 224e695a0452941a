"""Rolling hashes over long sequences of numbers, and places that equal stretches choose alike."""

from __future__ import annotations

import numpy as np

_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BACK = pow(_STEP, -1, 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, np.uint64)
    if n:
        found[0] = 1
    return np.multiply.accumulate(found, dtype=np.uint64)


class Rolling:
    """Hashes of stretches of a sequence of 64-bit numbers, of any lengths."""

    def __init__(self, values: np.ndarray):
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * _powers(_STEP, len(values)), dtype=np.uint64)))
        self.back = _powers(_BACK, len(values) + 1)

    def windows(self, length: int) -> np.ndarray:
        """Hash of every stretch of ``length`` numbers, by start."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mixed((self.sums[length:] - self.sums[:n]) * self.back[:n])

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stops] - self.sums[starts]) * self.back[starts])


def chosen_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` hashes, by start: the place of its smallest, the first among equals.

    Equal runs choose the same place relative to their start, wherever they stand.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    low = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach * 2 <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    return (np.minimum(low[:n], low[width - reach: width - reach + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def joined_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of half-open spans; touching spans become one."""
    if not len(starts):
        return starts, stops
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    first = np.concatenate(([True], starts[1:] > reach[:-1]))
    return starts[first], reach[np.concatenate((np.flatnonzero(first)[1:] - 1, [len(reach) - 1]))]
