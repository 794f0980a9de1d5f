"""Find benchmark passages in documents, by an exact prefix-filtered set join.

Every run of ``window`` consecutive words of a benchmark item is a set of short
shingles.  A document contains the run only if it contains all of them, so one
necessary shingle is enough to find every candidate: the rarest, by its count
over all documents.  Runs whose rarest shingle occurs nowhere are dropped.  A
candidate must leave room for the whole run inside the document, and then its
words are compared one by one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billtide.llm.tasks import add_columns, read_table
from billtide.llm.words import LETTERS_AND_DIGITS, Words, chunks, ranges, windows, words_of

BLOCK_BYTES = 4 << 20
EARLIER = "passages of earlier blocks"


@dataclass
class Runs:
    """The distinct word runs of one length in a block of items, found by their rarest shingle."""

    words: np.ndarray       # (runs, length) word hashes
    shingle: int            # words in a shingle
    keys: np.ndarray        # sorted rarest shingles
    first: np.ndarray       # for each key, its first run in order, and the number of runs at the end
    order: np.ndarray       # runs by key
    offset: np.ndarray      # words before the rarest shingle, by run
    item_first: np.ndarray  # for each run, its first entry in items, and their number at the end
    items: np.ndarray       # item numbers by run
    seen: np.ndarray        # bit table of the keys, to pass over other shingles quickly

    def occurrences(self, found: Words, shingles: dict[int, tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """First word and run number of every occurrence in the texts."""
        at, hashes = shingles[self.shingle]
        maybe = self.seen[hashes & np.uint64(len(self.seen) - 1)]
        at, hashes = at[maybe], hashes[maybe]
        key = np.searchsorted(self.keys, hashes)
        known = key < len(self.keys)
        known[known] = self.keys[key[known]] == hashes[known]
        at, key = at[known], key[known]
        many = self.first[key + 1] - self.first[key]
        run = self.order[ranges(self.first[key], many)]
        start = np.repeat(at, many) - self.offset[run]
        text = np.searchsorted(found.first, np.repeat(at, many), side="right") - 1
        fits = (start >= found.first[text]) & (start + self.words.shape[1] <= found.first[text + 1])
        start, run = start[fits], run[fits]
        for k in range(self.words.shape[1]):
            same = found.hash[start + k] == self.words[run, k]
            start, run = start[same], run[same]
        return start, run


def _item_runs(texts: pa.Array, window: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By run length: word hashes of each run, and its item's number."""
    found = words_of(texts, LETTERS_AND_DIGITS, lower=True)
    sizes = found.counts
    runs = {}
    for length in sorted({min(window, int(n)) for n in sizes if n}):
        at, _ = found.windows(length)
        item = np.searchsorted(found.first, at, side="right") - 1
        whole = (sizes[item] == length) | (length == window)
        at, item = at[whole], item[whole]
        runs[length] = found.hash[at[:, None] + np.arange(length)], item
    return runs


def _run_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """(runs, shingles) hashes of the shingles of every run."""
    n, length = words.shape
    _, hashes = windows(words.reshape(-1), np.arange(n + 1) * length, size)
    return hashes.reshape(n, length - size + 1)


def _shingle_counts(documents: DataFrame, wanted: dict[int, np.ndarray], text: str) -> dict[int, np.ndarray]:
    """How often each wanted shingle occurs in all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(wanted)

    def count(batches):
        keys = shared.value
        totals = {size: np.zeros(len(k), np.int64) for size, k in keys.items()}
        seen = {size: _bits(k) for size, k in keys.items()}
        for batch in chunks(batches, text):
            found = words_of(batch.column(text), LETTERS_AND_DIGITS, lower=True)
            for size, k in keys.items():
                _, hashes = found.windows(size)
                hashes = hashes[seen[size][hashes & np.uint64(len(seen[size]) - 1)]]
                at = np.minimum(np.searchsorted(k, hashes), len(k) - 1)
                totals[size] += np.bincount(at[k[at] == hashes], minlength=len(k))
        for size, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), size, np.int32)), pa.array(at.astype(np.int64)), pa.array(total[at])], ["size", "at", "n"])

    counts = {size: np.zeros(len(k), np.int64) for size, k in wanted.items()}
    summed = (documents.select(text).mapInArrow(count, "size int, at long, n long")
              .groupBy("size", "at").agg(F.sum("n").alias("n")).toArrow())
    size, at, n = (summed.column(c).to_numpy() for c in ("size", "at", "n"))
    for s in counts:
        counts[s][at[size == s]] = n[size == s]
    return counts


def _bits(keys: np.ndarray) -> np.ndarray:
    bits = np.zeros(1 << max(16, math.ceil(math.log2(16 * len(keys) + 1))), bool)
    bits[keys & np.uint64(len(bits) - 1)] = True
    return bits


def _csr(owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=size))]), np.argsort(owner, kind="stable")


def build_index(documents: DataFrame, texts: pa.Array, window: int, shingle: int, text: str) -> list[Runs]:
    by_length = _item_runs(texts, window)
    sets = {length: _run_shingles(words, min(shingle, length)) for length, (words, _) in by_length.items()}
    wanted = {}
    for length, hashes in sets.items():
        wanted.setdefault(min(shingle, length), []).append(hashes.reshape(-1))
    wanted = {size: np.unique(np.concatenate(h)) for size, h in wanted.items()}
    if not wanted:
        return []
    counts = _shingle_counts(documents, wanted, text)
    index = []
    for length, (words, item) in by_length.items():
        size = min(shingle, length)
        rarity = counts[size][np.searchsorted(wanted[size], sets[length])]
        occurs = rarity.min(axis=1) > 0
        if not occurs.any():
            continue
        words, item, hashes, rarity = words[occurs], item[occurs], sets[length][occurs], rarity[occurs]
        distinct, run = np.unique(words, axis=0, return_inverse=True)
        run = run.reshape(-1)
        one = np.zeros(len(distinct), np.int64)
        one[run] = np.arange(len(run))
        offset = rarity[one].argmin(axis=1)
        keys, key = np.unique(hashes[one, offset], return_inverse=True)
        first, order = _csr(key, len(keys))
        item_first, by_run = _csr(run, len(distinct))
        index.append(Runs(distinct, size, keys, first, order, offset, item_first, item[by_run], _bits(keys)))
    return index


def find_passages(documents: DataFrame, items: DataFrame, window: int = 10, shingle: int = 3,
                  text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add to each document the benchmark passages that it contains.

    New columns: ``n_words``; ``hits``, the runs of words covered by passages as
    (first word, number of words); ``items``, the sorted distinct ids, as strings,
    of the items with an occurring run.  Words are runs of letters and digits,
    A-Z read as a-z.  An item of fewer than ``window`` words counts as one run.
    Null and empty texts have no words and no hits, and items without words
    occur nowhere; an item without an id marks words but isn't listed.

    Items are indexed in blocks of about 4 MB, each sent to all executors, so the
    index has a bounded size however large the benchmark is.
    """
    spark = documents.sparkSession
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("words")).distinct()
    size = items.agg(F.sum(F.octet_length("words").cast("long"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("id", "words"), F.lit(blocks)) == k).toArrow()
        names = block.column("id").to_numpy()
        index = build_index(documents, block.column("words").combine_chunks(), window, shingle, text)
        shared = spark.sparkContext.broadcast((index, names))
        if k:
            documents = documents.withColumn(EARLIER, F.struct("hits", "items"))
        documents = add_columns(documents, "n_words int, hits array<struct<first: int, n: int>>, items array<string>",
                                _matcher(shared, text, bool(k)), text)
    return documents.drop(EARLIER)


def _matcher(shared, text: str, earlier: bool):
    """Marks the passages of a block of items, and those already found in earlier blocks."""
    def task():
        index, names = shared.value

        def match(batch: pa.RecordBatch) -> list[pa.Array]:
            found = words_of(batch.column(text), LETTERS_AND_DIGITS, lower=True)
            edges = np.zeros(len(found.hash) + 1, np.int64)
            pairs = [np.zeros((0, 2), np.int64)]
            shingles = {size: found.windows(size) for size in {r.shingle for r in index}}
            for runs in index:
                start, run = runs.occurrences(found, shingles)
                edges += np.bincount(start, minlength=len(edges)) - np.bincount(start + runs.words.shape[1], minlength=len(edges))
                many = runs.item_first[run + 1] - runs.item_first[run]
                document = np.searchsorted(found.first, np.repeat(start, many), side="right") - 1
                pairs.append(np.unique(np.stack([document, runs.items[ranges(runs.item_first[run], many)]], 1), axis=0))
            listed = [set() for _ in range(batch.num_rows)]
            for document, item in np.concatenate(pairs):
                listed[document].add(names[item])
            if earlier:
                spans, items = batch.column(EARLIER).field("hits"), batch.column(EARLIER).field("items")
                first, n = (spans.flatten().field(c).to_numpy() for c in ("first", "n"))
                first = first + np.repeat(found.first[:-1], spans.value_lengths().to_numpy())
                edges += np.bincount(first, minlength=len(edges)) - np.bincount(first + n, minlength=len(edges))
                listed = [a | set(b) for a, b in zip(listed, items.to_pylist())]
            return _results(found, np.cumsum(edges[:-1]) > 0, listed)

        return match

    return task


def _results(found: Words, hit: np.ndarray, listed: list[set[str | None]]) -> list[pa.Array]:
    rows = len(found.first) - 1
    begins, ends = hit.copy(), hit.copy()
    filled = found.first[:-1][found.counts > 0]
    begins[1:] &= ~hit[:-1]
    begins[filled] = hit[filled]
    ends[:-1] &= ~hit[1:]
    ends[filled[1:] - 1] = hit[filled[1:] - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    text = np.searchsorted(found.first, begins, side="right") - 1
    spans = pa.StructArray.from_arrays([pa.array((begins - found.first[text]).astype(np.int32)),
                                        pa.array((ends - begins).astype(np.int32))], ["first", "n"])
    cuts = pa.array(np.searchsorted(text, np.arange(rows + 1)).astype(np.int32))
    return [pa.array(found.counts.astype(np.int32)), pa.ListArray.from_arrays(cuts, spans),
            pa.array([sorted(x - {None}) for x in listed], pa.list_(pa.string()))]


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: how many of its words lie in benchmark passages of ten words, and of which items."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(documents, read_table(spark, folder, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, span: total + span["n"])
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
