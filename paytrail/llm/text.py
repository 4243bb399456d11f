"""Words and word hashes of many texts at once.

A word is a run of bytes outside space and the control characters 9 to 13.
Texts arrive as Arrow string arrays; all words of a batch are found and hashed
with a few numpy passes over its bytes, so nothing loops over single words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; one longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BREAK = _SPACE.copy()  # any ASCII character but letters and digits
_BREAK[[c for c in range(128) if not chr(c).isalnum()]] = True
_MARK = np.zeros(256, bool)
_MARK[list(b".,;:!?")] = True
_EXACT = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """All words of some texts: words ``first[i]:first[i + 1]`` belong to text i;
    word j takes the bytes ``start[j]:end[j]`` of ``data``."""

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range, one to one."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE, CHUNK_BYTES + 1)
_UNPOWER = _powers(_INVERSE, CHUNK_BYTES + 1)


def chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together have at most ``most`` bytes, or one text."""
    ends = np.frombuffer(texts.buffers()[1], np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    ends = ends[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + most, "right")) - 1)
        yield i, min(j, len(texts))
        i = j


def words(texts: pa.Array, fold: bool = True, plain: bool = False, marks: bool = False, breaks: np.ndarray | None = None) -> Words:
    """The words of ``texts`` (null: none); ``fold`` hashes A-Z as a-z; ``plain``
    also ends words at ASCII punctuation; ``marks`` makes a punctuation mark that
    ends a word a word of its own; ``breaks`` tells for each byte value whether it ends words, in place of these rules."""
    texts = texts.fill_null("") if texts.null_count else texts
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    n = int(offsets[-1] - offsets[0])
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64), none, none, none.astype(np.uint64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets -= offsets[0]
    inside = ~(breaks if breaks is not None else _BREAK if plain else _SPACE)[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | edge[1:n]
    end = inside
    end[:-1] &= ~inside[1:] | edge[1:n]
    if marks:
        alone = np.flatnonzero(end[1:] & _MARK[data[1:]] & ~_BREAK[data[:-1]] & (data[:-1] < 128) & ~edge[1:n]) + 1
        start[alone] = end[alone - 1] = True
    start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
    power, unpower = (_POWER, _UNPOWER) if n <= CHUNK_BYTES else (_powers(_BASE, n + 1), _powers(_INVERSE, n + 1))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _EXACT)[data] * power[:n], out=sums[1:])
    h = mix((sums[end] - sums[start]) * unpower[start])
    return Words(data, np.searchsorted(start, offsets).astype(np.int64), start, end, h)


def windows(h: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words (across texts, too)."""
    n = len(h) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out *= np.uint64(_BASE)
        out += h[i : i + n]
    return mix(out)


def by_chunk(column: str, make: Callable[[pa.RecordBatch, pa.Array], pa.RecordBatch | None]):
    """For ``mapInArrow``: calls ``make`` with each chunk's rows and its texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(column))
            for i, j in chunks(texts):
                out = make(batch.slice(i, j - i), texts.slice(i, j - i))
                if out is not None and out.num_rows:
                    yield out

    return run
