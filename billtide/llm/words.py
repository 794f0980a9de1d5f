"""Words and word windows of many texts at once, as numpy arrays.

Texts arrive as Arrow string arrays inside Spark tasks.  Their bytes are cut
into words and hashed to 64 bits with a few array passes; windows of
consecutive words are hashed the same way from the word hashes.  Separators are
ASCII, so UTF-8 text needs no decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_ODD = 0x9E3779B97F4A7C15 | 1
_WRAP = (1 << 64) - 1

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

LETTERS_AND_DIGITS = np.zeros(256, bool)
LETTERS_AND_DIGITS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; one-to-one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
    if lower:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


_powers: list[tuple[np.ndarray, np.ndarray]] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2**64, and of its inverse."""
    if not _powers or len(_powers[0][0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        both = []
        for base in (_ODD, pow(_ODD, -1, 1 << 64)):
            p = np.full(size, base & _WRAP, dtype=np.uint64)
            p[0] = 1
            both.append(np.cumprod(p, dtype=np.uint64))
        _powers[:] = [tuple(both)]
    return _powers[0]


def _span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair, the same wherever the span lies."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


@dataclass
class Words:
    """The words of consecutive texts: byte spans and hashes, and where each text's words begin."""

    data: np.ndarray    # bytes of all texts
    start: np.ndarray   # of each word, in data
    end: np.ndarray
    hash: np.ndarray    # uint64
    first: np.ndarray   # index of each text's first word, and the number of words at the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every run of ``size`` consecutive words within one text."""
        return windows(self.hash, self.first, size)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    last = np.repeat(first[1:], np.diff(first)) - size
    at = np.flatnonzero(np.arange(len(hashes)) <= last)
    return at, _span_hashes(hashes, at, at + size)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and the offset of each text; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]: offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array, is_word: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Cut texts into runs of the bytes that ``is_word`` marks; ``lower`` makes A-Z equal a-z."""
    data, offsets = text_bytes(texts)
    inside = is_word[data]
    filled = offsets[:-1][np.diff(offsets) > 0]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[filled] = inside[filled]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[filled[1:] - 1] = inside[filled[1:] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, _span_hashes(_byte_values(lower)[data], start, end),
                 np.searchsorted(start, offsets))


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of record batches with at most ``limit`` bytes in ``column``, or a single longer row."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def binaries(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """One binary per slice values[cuts[i]:cuts[i + 1]], without copying row by row."""
    raw = np.ascontiguousarray(values)
    offsets = (np.asarray(cuts, np.int64) * raw.itemsize).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(raw)]).cast(pa.binary())
