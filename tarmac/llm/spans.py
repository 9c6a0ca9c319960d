"""Words and hashes of many texts at once, as numpy arrays over one UTF-8 buffer.

The operators of this package look at every word of every document. They do so
inside Arrow tasks: a batch of texts is one byte buffer, words are (start, end)
spans in it, and all hashes come from one prefix sum, so cost follows the bytes
and never the length of a single word or text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: Stands for a missing doc_id inside tasks, so that such documents come after all others.
NO_ID = np.iinfo(np.int64).max
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))

#: The six ASCII characters that separate words: space, tab, newline, vertical tab, form feed, return.
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Every byte, with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; a bijection."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hashes' base, and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << int(n).bit_length()
        _powers = tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, x, np.uint64)]), dtype=np.uint64)
                        for x in (_BASE, _INVERSE))
    return _powers


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for every pair; equal runs have equal hashes wherever they lie."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def pack_sorted(values: np.ndarray) -> bytes:
    """Rising unsigned integers as their steps, byte plane by byte plane, which compresses well."""
    steps = np.diff(values, prepend=values[:1] * 0)
    return steps.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack_sorted(raw: bytes, kind: type) -> np.ndarray:
    """The integers that ``pack_sorted`` was given."""
    return np.cumsum(unpack_planes(raw, kind), dtype=kind)


def pack_planes(values: np.ndarray) -> bytes:
    """Integers in any order, byte plane by byte plane."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack_planes(raw: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def ids_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The column's ids, missing ones as ``NO_ID``."""
    return pc.fill_null(column, NO_ID).to_numpy(zero_copy_only=False)


def id_array(ids: np.ndarray) -> pa.Array:
    """The ids as a column again, ``NO_ID`` as missing."""
    return pa.array(ids, pa.int64(), mask=ids == NO_ID)


@dataclass
class Texts:
    """A run of texts: their bytes, where each begins and ends, and their row numbers in the batch."""

    data: np.ndarray
    bounds: np.ndarray
    first_row: int

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts, ends, first): byte spans of all words in order, and the number of each text's first word.

        ``first`` has one more entry than there are texts: text i holds words first[i] to first[i + 1].
        """
        solid = np.zeros(len(self.data) + 2, bool)
        solid[1:-1] = ~IS_SPACE[self.data]
        inner = self.bounds[1:-1][(self.bounds[1:-1] > 0) & (self.bounds[1:-1] < len(self.data))]
        begins = solid[1:] & ~solid[:-1]
        closes = solid[:-1] & ~solid[1:]
        touching = np.unique(inner[solid[inner] & solid[inner + 1]])
        begins[touching] = closes[touching] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(closes)
        return starts, ends, np.searchsorted(starts, self.bounds)


def windows(t: Texts, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, text number, hash) of every run of ``width`` words that lies within one text."""
    starts, ends, first = t.words()
    text = np.repeat(np.arange(len(t)), np.diff(first))
    at = np.arange(len(starts))
    inside = at + width <= first[text + 1]
    at, text = at[inside], text[inside]
    return at, text, run_hashes(run_hashes(t.data, starts, ends), at, at + width)


def texts_of(column: pa.Array, slice_bytes: int = SLICE_BYTES, rows: int = 512) -> Iterator[Texts]:
    """The column's texts in runs of about ``slice_bytes``; a null text is empty, a longer text is a run of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks else pa.array([], column.type)
    for first in range(0, len(column), rows):
        part = pc.fill_null(column.slice(first, rows).cast(pa.large_string()), "")
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        row = 0
        while row < len(part):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
            yield Texts(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], first + row)
            row = end
