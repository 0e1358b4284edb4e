"""Numpy views of Arrow text columns: bytes, characters and word hashes of many documents at once.

Texts are handled in slices of a few megabytes, so memory doesn't depend on how many rows an Arrow
batch holds. A single longer text makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
_POWER_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into row ranges of about ``limit`` bytes.

    Yields (first row, end row, UTF-8 bytes, byte offsets of the rows and the end). Nulls are empty.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        stop = min(stop, len(column))
        yield start, stop, data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]
        start = stop


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unicode code points of UTF-8 bytes, and the rows' offsets counted in code points."""
    starts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32), starts[offsets]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits (splitmix finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        _powers = np.full(size, _POWER_BASE, dtype=np.uint64)
        _inverses = np.full(size, pow(_POWER_BASE, -1, 2**64), dtype=np.uint64)
        _powers[0] = _inverses[0] = 1
        np.multiply.accumulate(_powers, out=_powers)
        np.multiply.accumulate(_inverses, out=_inverses)
    return _powers, _inverses


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word, and the rows' offsets counted in words.

    Words are runs of bytes other than space and the control characters 9 to 13; A-Z count as a-z.
    """
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    word = ~blank
    first = np.flatnonzero(word & (edge[:-1] | np.concatenate(([True], blank[:-1])))) if len(data) else np.empty(0, np.int64)
    end = np.flatnonzero(word & (edge[1:] | np.concatenate((blank[1:], [True])))) + 1 if len(data) else first
    powers, inverses = _power_tables(len(data) + 1)
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64) + np.uint64(1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(low * powers[: len(data)], out=sums[1:])
    hashes = (sums[end] - sums[first]) * inverses[first]
    return mix(hashes + (end - first).astype(np.uint64)), np.searchsorted(first, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each row's shingles of ``words`` words.

    A row with fewer words has one shingle, its whole word sequence; a row without words has none.
    """
    hashes, rows = word_hashes(data, offsets)
    grams = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(words):
        grams[: max(0, len(hashes) - k)] = mix(grams[: max(0, len(hashes) - k)] * np.uint64(3) + hashes[k:])
    for a, b in zip(rows[:-1], rows[1:], strict=True):
        if b - a >= words:
            yield np.unique(grams[a : b - words + 1])
        elif b > a:
            short = np.array([b - a], dtype=np.uint64)
            for k in range(a, b):
                short = mix(short * np.uint64(5) + hashes[k : k + 1])
            yield short
        else:
            yield np.empty(0, dtype=np.uint64)
