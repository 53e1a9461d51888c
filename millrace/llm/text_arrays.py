"""Words and shingles of many texts at once, as NumPy arrays.

Texts arrive as Arrow columns. Their UTF-8 bytes are worked on in slices of a
megabyte, so memory stays bounded whatever a batch holds; a longer text
is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15 | 3
SPACES = b" \t\n\x0b\x0c\r"


def byte_table(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """A random 64-bit value for each byte, 0 for separators. A-Z share the
    values of a-z when case is folded."""
    table = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    table[list(separators)] = 0
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` for runs of rows; nulls are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values, cut at the text bounds."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1


def span_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash for each span from one start to the next: a polynomial in the
    span's values that does not depend on where the span lies."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers = np.full(len(values) + 1, MULTIPLIER, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    inverse = np.full(len(values) + 1, pow(MULTIPLIER, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    return mix(np.add.reduceat(values * powers[:-1], starts) * inverse[starts])


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, hashes)`` of the runs of bytes that are no separators."""
    values = table[data]
    starts, ends = runs(values != 0, offsets)
    return starts, ends, span_hashes(values, starts)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` neighbouring words."""
    total = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for i in range(size):
        total = total * np.uint64(MULTIPLIER) + hashes[i : i + len(total)]
    return mix(total)
