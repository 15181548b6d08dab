"""Word and shingle hashes of whole texts, computed on Arrow buffers with numpy.

A word is a run of bytes other than space and \\t \\n \\v \\f \\r; A-Z count as
a-z. Words and shingles are stood for by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    v = values ^ (values >> np.uint64(30))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def byte_values() -> np.ndarray:
    """One random 64-bit value per byte; upper-case ASCII letters share their lower-case value."""
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    table[65:91] = table[97:123]
    return table


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string array into runs of rows of about ``limit`` bytes.

    Yields (first row, UTF-8 bytes, row offsets into them). NULL is an empty
    text; a text longer than the limit is a block of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class WordHasher:
    """Hashes the words of text blocks; keeps the powers it needs between blocks."""

    def __init__(self) -> None:
        self.table = byte_values()
        self.powers = np.ones(1, np.uint64)
        self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            n = max(n, BLOCK_BYTES + 1)
            with np.errstate(over="ignore"):
                for name, factor in (("powers", _STEP), ("inverses", pow(_STEP, -1, 1 << 64))):
                    steps = np.full(n, factor, np.uint64)
                    steps[0] = 1
                    setattr(self, name, np.multiply.accumulate(steps))

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all words in a block, each row's word offsets, and each word's first and past-last byte."""
        n = len(data)
        if n == 0:
            empty = np.zeros(0, np.int64)
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), empty, empty
        self._grow(n + 1)
        inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
        row_start = np.zeros(n + 1, bool)
        row_start[offsets] = True
        before = np.empty(n, bool)
        before[0] = False
        before[1:] = inside[:-1]
        starts = np.flatnonzero(inside & (~before | row_start[:n]))
        after = np.empty(n, bool)
        after[-1] = False
        after[:-1] = inside[1:]
        ends = np.flatnonzero(inside & (~after | row_start[1:])) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.table[data] * self.powers[:n], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self.inverses[starts])
        return hashes, np.searchsorted(starts, offsets), starts, ends


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words per row, repeats included, and the rows' offsets.

    A row with fewer words has its whole sequence as its only shingle; a row
    without words has none.
    """
    counts = np.diff(offsets)
    short = np.flatnonzero((counts > 0) & (counts < size))
    n = len(words)
    sums = np.zeros(n, np.uint64)
    for k in range(size):
        factor = np.uint64(pow(_BASE, k + 1, 1 << 64))
        sums[:n - k] += words[k:] * factor
    keep = np.ones(n, bool)
    for k in range(1, size):
        last = offsets[1:][counts >= k] - k
        keep[last] = False
    for row in short:
        first, past = offsets[row], offsets[row + 1]
        value = past - first
        for k in range(first, past):
            value = (int(value) * _STEP + int(words[k])) % (1 << 64)
        sums[first] = value
        keep[first] = True
    lengths = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(sums[keep]), np.concatenate([[0], np.cumsum(lengths)])
