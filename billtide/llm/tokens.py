"""Fast encoding of many texts with a public tokenizer file.

The tokenizers that this module is for split a text before white space, so the
stretch from one white space to the next always gives the same ids; so do a word
and the punctuation after it.  A Python worker keeps the ids of the stretches it
has met, over all its tasks; only new ones go to the tokenizers library.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from billtide.llm.words import _byte_values, _span_hashes, ranges, text_bytes

SLOTS = 1 << 21
POOL = 1 << 23

LETTER = np.zeros(256, bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[ord(c) for c in "!(),.:;?]"]] = True


class Encoder:
    """Encodes Arrow string arrays as the tokenizer does by default, so a special token's string in a text gives its id."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.pool = np.zeros(POOL, np.uint32)
        self._forget()

    def _forget(self) -> None:
        self.used = 0
        self.keys = np.zeros(SLOTS, np.uint64)
        self.at = np.zeros(SLOTS, np.int32)
        self.size = np.zeros(SLOTS, np.int32)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text begins in it; ``end_id`` closes each text."""
        data, offsets = text_bytes(texts)
        start = _stretches(data, offsets)
        end = np.append(start[1:], len(data))
        at, size = self._look_up(data, start, end)
        first = np.concatenate([[0], np.cumsum(size)])[np.searchsorted(start, offsets)]
        ids = self.pool[ranges(at, size)]
        if end_id is None:
            return ids, first
        return np.insert(ids, first[1:], end_id), first + np.arange(len(first))

    def _look_up(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = _span_hashes(_byte_values(False)[data], start, end)
        slot = keys & np.uint64(SLOTS - 1)
        new = np.flatnonzero(self.keys[slot] != keys)
        fresh, one, which = np.unique(keys[new], return_index=True, return_inverse=True)
        raw = data.tobytes()
        strings = [raw[a:b].decode("utf-8", "replace") for a, b in zip(start[new[one]].tolist(), end[new[one]].tolist())]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int32, len(ids))
        total = int(sizes.sum())
        if self.used + total > len(self.pool):
            if self.used:
                self._forget()
                return self._look_up(data, start, end)
            self.pool = np.zeros(2 * total, np.uint32)
        self.pool[self.used: self.used + total] = np.fromiter((x for e in ids for x in e), np.uint32, total)
        places = self.used + np.cumsum(sizes) - sizes
        self.used += total
        at, size = self.at[slot], self.size[slot]
        at[new], size[new] = places[which], sizes[which]
        slot = fresh & np.uint64(SLOTS - 1)
        self.keys[slot], self.at[slot], self.size[slot] = fresh, places, sizes
        # Keys that share a slot overwrite each other; write the three tables alike.
        kept = self.keys[slot] == fresh
        self.at[slot[kept]], self.size[slot[kept]] = places[kept], sizes[kept]
        return at, size


@lru_cache(maxsize=1)
def encoder_for(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)


def _stretches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts begin, white space after a character that surely isn't white space, and ASCII punctuation after a letter."""
    space = (data == 0x20) | (data == 0x0A)
    before = np.zeros(len(data), bool)
    before[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    before[2:] |= (data[1:-1] >= 0x80) & (data[:-2] == 0xC3)
    cut = space & before
    cut[1:] |= PUNCTUATION[data[1:]] & LETTER[data[:-1]]
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)
