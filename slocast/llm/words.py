"""Words of whole texts as NumPy arrays, for tasks that work on Arrow batches.

Texts stay in their UTF-8 buffers: words are found with a table of word bytes,
and each gets a 64-bit hash from prefix sums, so no Python string is made per
word.  Texts are taken in groups of about ``GROUP_BYTES``; a longer text forms a
group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_BYTES = 1 << 20
HASH_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C55
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)

# Bytes that belong to a word.  Every byte of a non-ASCII character does.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, HASH_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = tables[0], tables[1]
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``[start, end)``, which are in order and do not overlap."""
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        first = start[at]
        upto = max(at + 1, int(np.searchsorted(end, first + HASH_BYTES, "right")))
        s, e = start[at:upto] - first, end[at:upto] - first
        n = int(e[-1])
        power, inverse = _power_tables(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        values = data[first:first + n].astype(np.uint64)
        values += np.uint64(1)
        values *= power[:n]
        np.cumsum(values, out=sums[1:])
        out[at:upto] = mix((sums[e] - sums[s]) * inverse[s])
        at = upto
    return out


@dataclass
class Words:
    """Words of consecutive texts: ``rows`` are the texts' places in the batch."""

    first_row: int
    data: np.ndarray      # bytes of the texts
    text_at: np.ndarray   # where each text starts in data, and the end of the last
    start: np.ndarray     # first byte of each word
    end: np.ndarray       # byte after each word
    bounds: np.ndarray    # index of each text's first word, and the number of words

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_texts), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.start, self.end)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its texts; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False) -> Iterator[Words]:
    """Find the words of every text, group by group; texts without words have none."""
    if not len(texts):
        return
    data, offsets = text_buffer(texts)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + GROUP_BYTES, "right")) - 1)
        last = min(last, len(texts))
        text_at = offsets[row:last + 1] - offsets[row]
        part = data[offsets[row]:offsets[last]]
        if lower:
            part = LOWER[part]
        inside = np.zeros(len(part) + 1, bool)
        inside[:-1] = word_bytes[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        ends = ~inside
        ends[1:] &= inside[:-1]
        ends[0] = False
        cut = text_at[1:-1]          # words do not run from one text into the next
        joined = cut[(cut > 0) & inside[cut] & inside[cut - 1]]
        begins[joined] = True
        ends[joined] = True
        start, end = np.flatnonzero(begins), np.flatnonzero(ends)
        yield Words(row, part, text_at, start, end, np.searchsorted(start, text_at))
        row = last


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words (fewer than ``size`` words give none)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= _STEP
        out += hashes[k:k + n]
    return mix(out)


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Indexes of the words at which a window of ``size`` words of one text starts."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    return ranges(bounds[:-1], counts)


def ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...``, ``counts[i]`` values for each i, joined."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(first - before, counts)


def covered(n: int, starts: np.ndarray, size: int) -> np.ndarray:
    """Which of ``n`` places lie in a stretch of ``size`` places from one of ``starts``."""
    edge = np.zeros(n + 1, np.int32)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.minimum(starts + size, n), -1)
    return np.cumsum(edge[:-1]) > 0
