"""Words and word shingles of UTF-8 texts as 64-bit hashes, computed for many texts at once.

A text column's Arrow buffers are read in place: one byte array holds all
texts, and prefix sums of a polynomial hash give the hash of any slice of it
by one subtraction, so no Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed together; bounds the working memory of a task.
CHUNK_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD_CODES = _BYTE_CODES[_LOWER]
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def text_chunks(column: pa.Array | pa.ChunkedArray,
                limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, last row, bytes, offsets) for runs of rows of about ``limit`` bytes.

    Null texts count as empty. A single longer text is a chunk of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


@lru_cache(maxsize=1)
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    return tables[0], tables[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, ``size`` entries or more."""
    return _power_table(max(2 * CHUNK_BYTES, 1 << int(size).bit_length()))


def prefix_hash(data: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """Prefix sums from which the hash of bytes a..b is ``(sum[b] - sum[a]) * inverse[a]``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers(len(data) + 1)[0][:len(data)], out=sums[1:])
    return sums


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges start..end one after another, and the length of each range."""
    sizes = ends - starts
    stops = np.cumsum(sizes)
    return np.arange(stops[-1] if len(stops) else 0) + np.repeat(starts - stops + sizes, sizes), sizes


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of all texts, and where each text's words begin in them.

    Words are runs of bytes other than space, tab, line feed, vertical tab,
    form feed and carriage return, and never cross from one text to the next.
    """
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty_like(inside)
    after = np.empty_like(inside)
    if len(data):
        before[0], before[1:] = True, ~inside[:-1]
        after[-1], after[:-1] = True, ~inside[1:]
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    ends = np.flatnonzero(inside & (after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z lower-cased, and where each text's words begin in them."""
    starts, ends, first = word_bounds(data, offsets)
    sums = prefix_hash(data, _WORD_CODES)
    inverse = powers(len(data) + 1)[1]
    return mixed((sums[ends] - sums[starts]) * inverse[starts]), first


def shingle_sets(column: pa.Array | pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles.

    A text of fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    factors = mixed(np.arange(1, width + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    for _, _, data, offsets in text_chunks(column):
        words, first = word_hashes(data, offsets)
        full = max(0, len(words) - width + 1)
        sums = np.full(full, width, np.uint64)
        for k in range(width):
            sums += words[k:k + full] * factors[k]
        sums = mixed(sums)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= width:
                yield np.unique(sums[a:b - width + 1])
            elif b > a:
                whole = np.sum(words[a:b] * factors[:b - a], dtype=np.uint64) + np.uint64(b - a)
                yield mixed(np.array([whole], np.uint64))
            else:
                yield np.empty(0, np.uint64)
