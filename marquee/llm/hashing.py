"""Word hashes of whole batches of texts in numpy.

Texts are read as UTF-8 bytes. A word is a maximal run of word bytes; its 64-bit hash is a
polynomial over its bytes, so one pass over the bytes hashes every word of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_CHUNK_BYTES = 1 << 20

#: Words between white space (space and the control characters tab to carriage return).
SPACE_SEPARATED = np.array([b != 0x20 and not 9 <= b <= 13 for b in range(256)])
#: Words of ASCII letters and digits and any non-ASCII character.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of consecutive texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on; the last ``size - 1`` words of a
        text start no window, which callers leave out by ``first``."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        out = np.full(n, size, np.uint64)
        for k in range(size):
            out = (out + self.hashes[k : k + n]) * np.uint64(_BASE)
            out ^= out >> np.uint64(29)
        return mix(out)


class WordHasher:
    """Hashes the words of texts, letters A-Z read as a-z; made once in each task."""

    def __init__(self, word_bytes: np.ndarray):
        self.word_bytes = word_bytes
        self.values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
        self.values[65:91] = self.values[97:123]
        self.values[~word_bytes] = 0
        self.power = self.inverse = np.zeros(0, np.uint64)

    def _reach(self, n: int) -> None:
        """Hold powers of the base, and of its inverse modulo 2**64, for ``n`` positions."""
        if len(self.power) < n:
            tables = []
            for base in (_BASE, pow(_BASE, -1, 1 << 64)):
                table = np.full(max(n, 2 * _CHUNK_BYTES), base, np.uint64)
                table[0] = 1
                tables.append(np.multiply.accumulate(table))
            self.power, self.inverse = tables

    def __call__(self, texts: list[str | None]) -> Words:
        """The words of ``texts``; a null text has none."""
        encoded = [(t or "").encode("utf-8", "replace") for t in texts]
        data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
        self._reach(len(data))
        ends = np.cumsum([len(e) + 1 for e in encoded])
        inside = self.word_bytes[data]
        starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        hashes = np.zeros(0, np.uint64)
        if len(starts):
            sums = np.add.reduceat(self.values[data] * self.power[: len(data)], starts)
            hashes = mix(sums * self.inverse[starts])
        return Words(data, starts, hashes, np.searchsorted(starts, np.concatenate(([0], ends))))


def chunks(texts: list[str | None], limit: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Slices of consecutive texts of about ``limit`` characters, at least one text each."""
    begin, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= limit:
            yield slice(begin, i + 1)
            begin, size = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))
