"""Encode a batch of texts as a single code point array for vectorised NumPy operations."""

from collections.abc import Callable

import numpy as np
import pandas as pd

from skyledger.llm.batches import offsets

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class CodePoints:
    """Concatenated code points of a batch of texts, with a newline before and after each text."""

    def __init__(self, strings: list[str]):
        joined = "\n".join(["", *strings, ""])
        self.points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self.bounds = offsets(self.lengths + 1) + 1
        self._present = np.flatnonzero(np.bincount(self.points))

    def mapped(self, func: Callable[[str], int], dtype) -> np.ndarray:
        """Map every character through `func`, calling it once per distinct character."""
        lookup_table = np.zeros(self._present[-1] + 1, dtype)
        lookup_table[self._present] = [
            func(chr(point)) for point in self._present.tolist()
        ]
        return lookup_table.take(self.points)

    def texts_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. Positions must be ascending."""
        counts = np.diff(np.searchsorted(positions, self.bounds))
        return np.repeat(np.arange(len(counts)), counts)


class SpanHasher:
    """Position-independent polynomial hash of any array span, computed in constant time."""

    def __init__(self, values: np.ndarray):
        size = len(values)
        powers = np.cumprod(np.full(size + 1, HASH_MULTIPLIER, np.uint64))
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values.view(np.uint64) * powers[:-1], out=self._sums[1:])
        self._shifts = powers[::-1]
        self._scale = np.uint64(pow(HASH_MULTIPLIER, -size, 1 << 64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            (self._sums[ends] - self._sums[starts]) * self._shifts[starts] * self._scale
        )


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize `keys`, returning each key's integer code and one index into `keys` per code."""
    codes, uniques = pd.factorize(keys)
    positions = np.empty(len(uniques), np.intp)
    positions[codes] = np.arange(len(keys))
    return codes, positions
