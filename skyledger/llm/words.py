"""Words as UTF-8 byte spans, so numpy can split and hash them without allocating strings."""

import string

import numpy as np
import pyarrow as pa

from skyledger.llm.characters import HASH_MULTIPLIER

_SPACE, _BREAK = b" \n"
_MODULUS = 1 << 64
_WINDOW_BYTES = 1 << 15


def build_translation_table(spaces: bytes, breaks: bytes = b"") -> bytes:
    """Build a `bytes.translate` table that normalizes text for `Words`.

    The table lowercases A-Z, and maps the ASCII characters in `spaces` to spaces and those in
    `breaks` to newlines.
    """
    return bytes.maketrans(
        string.ascii_uppercase.encode() + spaces + breaks,
        string.ascii_lowercase.encode() + b" " * len(spaces) + b"\n" * len(breaks),
    )


def encoded(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to 64-bit hashes so that each output bit depends on all input bits."""
    shift = np.uint64(32)
    hashes = (hashes ^ (hashes >> shift)) * np.uint64(HASH_MULTIPLIER)
    return hashes ^ (hashes >> shift)


class Words:
    """The word spans of a text, delimited by spaces and newlines."""

    def __init__(self, text: bytes):
        self._bytes = np.frombuffer(text, np.uint8)
        is_word_byte = (self._bytes != _SPACE) & (self._bytes != _BREAK)
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))

    def __len__(self) -> int:
        return len(self._edges) // 2

    def per_line(self) -> np.ndarray:
        """Return the word count of each line."""
        cumulative_counts = np.searchsorted(
            self._edges[::2], np.flatnonzero(self._bytes == _BREAK)
        )
        return np.diff(cumulative_counts, prepend=0, append=len(self))

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at `indices` (all words by default) as a string array."""
        offsets = np.append(self._edges, len(self._bytes))
        words_and_separators = pa.LargeStringArray.from_buffers(
            len(self._edges), pa.py_buffer(offsets), pa.py_buffer(self._bytes)
        )
        word_indices = np.arange(len(self)) if indices is None else indices
        return words_and_separators.take(2 * word_indices).cast(pa.string())

    def hashes(self) -> np.ndarray:
        """Hash each word using the difference of the polynomial prefix hashes at its boundaries.

        Prefix hashes are computed one window at a time and stored only at word boundaries, so
        memory scales with the number of words rather than bytes.
        """
        powers = _powers(HASH_MULTIPLIER)
        inverses = _powers(pow(HASH_MULTIPLIER, -1, _MODULUS))
        prefixes, shifts = np.empty((2, len(self._edges)), np.uint64)
        sums = np.zeros(_WINDOW_BYTES + 1, np.uint64)
        carry = 0
        for start in range(0, len(self._bytes) + 1, _WINDOW_BYTES):
            window = self._bytes[start : start + _WINDOW_BYTES]
            np.cumsum(window * powers[: len(window)], out=sums[1 : len(window) + 1])
            edge_slice = slice(
                *np.searchsorted(self._edges, [start, start + _WINDOW_BYTES])
            )
            offsets = self._edges[edge_slice] - start
            scale = pow(HASH_MULTIPLIER, start, _MODULUS)
            prefixes[edge_slice] = sums[offsets] * np.uint64(scale) + np.uint64(carry)
            shifts[edge_slice] = inverses[offsets] * np.uint64(pow(scale, -1, _MODULUS))
            carry = (carry + int(sums[len(window)]) * scale) % _MODULUS
        lengths = (self._edges[1::2] - self._edges[::2]).view(np.uint64)
        return mix_hashes(
            (prefixes[1::2] - prefixes[::2]) * shifts[::2] * powers[0] + lengths
        )


def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(_WINDOW_BYTES, base, np.uint64))
