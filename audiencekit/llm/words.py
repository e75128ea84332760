"""Words of whole texts as 64-bit hashes, computed for many texts at once.

Texts arrive as Arrow columns; the bytes of a few hundred texts are hashed together with
array operations, so the cost is a few nanoseconds per byte whatever the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed together. A longer text is hashed alone.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_STEP = 0xBF58476D1CE4E5B9


def white_space() -> np.ndarray:
    """Which bytes separate words: the space and the ASCII control spaces."""
    table = np.zeros(256, dtype=bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    return table


def punctuation_and_space() -> np.ndarray:
    """Which bytes separate words of letters and digits: every other ASCII character.

    Upper-case letters are not listed: texts are lower-cased first."""
    table = np.zeros(256, dtype=bool)
    table[:0x80] = True
    for first, last in ("09", "az", "AZ"):
        table[ord(first):ord(last) + 1] = False
    return table


def lower_ascii() -> np.ndarray:
    """Byte table that lower-cases A-Z and leaves everything else."""
    table = np.arange(256)
    table[ord("A"):ord("Z") + 1] += 32
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(_STEP)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chain(*parts: np.ndarray) -> np.ndarray:
    """One hash for a sequence of hashes; the order counts."""
    out = np.zeros_like(parts[0])
    for part in parts:
        out = mix(out * np.uint64(5) + part + np.uint64(_BASE))
    return out


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each text begins, with the end; null is empty."""
    column = column.fill_null("").cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), bounds


def blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about BLOCK_BYTES: first and last row, their bytes and bounds."""
    if not len(column):
        return
    data, bounds = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, "right")) - 1)
        last = min(last, len(column))
        yield first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


class WordHasher:
    """Hashes the words of a block of texts. Equal words have equal hashes everywhere."""

    def __init__(self, separators: np.ndarray, fold: np.ndarray | None = None):
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        self.values = values if fold is None else values[fold]
        self.separators = separators
        self.powers = self.inverses = np.ones(0, dtype=np.uint64)

    def _grow(self, size: int) -> None:
        if size > len(self.powers):
            base, inverse = (np.full(max(size, BLOCK_BYTES), x, dtype=np.uint64) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
            base[0] = inverse[0] = 1
            self.powers, self.inverses = np.cumprod(base), np.cumprod(inverse)

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word in order, and for each text the index of its first word (with the end)."""
        return self.with_lengths(data, bounds)[:2]

    def with_lengths(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same, and the bytes in each word."""
        size = len(data)
        if not size:
            return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64), np.zeros(0, np.int64)
        self._grow(size)
        inside = ~self.separators[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = bounds[1:-1]
        edges = edges[(edges > 0) & (edges < size)]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
        sums = np.empty(size + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(self.values[data] * self.powers[:size], out=sums[1:])
        hashes = mix((sums[ends + 1] - sums[begins]) * self.inverses[begins])
        return hashes, np.searchsorted(begins, bounds), ends + 1 - begins


def windows(hashes: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `width` words within a text, and each text's first run (with the end)."""
    counts = np.maximum(np.diff(starts) - width + 1, 0)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    if not bounds[-1]:
        return np.zeros(0, np.uint64), bounds
    runs = chain(*(hashes[i:len(hashes) - width + 1 + i] for i in range(width)))
    first = np.repeat(starts[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
    return runs[first], bounds
