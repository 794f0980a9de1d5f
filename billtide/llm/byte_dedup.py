"""Remove every long run of bytes that occurs more than once, with run-length compressed suffix indexes.

A window of 200 bytes is filed under its anchor, the 32 bytes in it whose hash is
smallest.  Equal windows have equal anchors, so the texts around one anchor can be
searched for repeats apart from all others.  Most anchors occur once and
need no search.  The texts around the rest, at most two copies of each, are dealt into small
repetitive collections, and each gets an index of its own:

- the suffixes in order, and with them the Burrows-Wheeler transform, whose equal neighbours form runs;
- samples at the ends of runs only: the two suffixes that meet there, and how long they agree.

Inside a run the text before both suffixes is equal too, so their match is the rest of a
longer one that starts further left.  Streaming the samples in order of text therefore gives
every long match, and a collection with many copies has few of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billtide.llm.repeats import GROUP, deal
from billtide.llm.tasks import read_table
from billtide.llm.words import binaries, mix, powers, ranges

WINDOW = 200
ANCHOR = 32

#: An anchor with more different texts around it than this has its windows counted one by one.
CROWDED = 10_000
COLLECTION_BYTES = 1 << 19
SLICE_BYTES = 1 << 16

SENT = pa.schema({"bucket": pa.int32(), "anchor": pa.int64(), "segment": pa.int64(), "copies": pa.int64(), "bytes": pa.binary()})
SENT_WINDOWS = pa.schema({"window": pa.int64(), "segment": pa.int64(), "start": pa.int32(), "copies": pa.int64()})

_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes, a power of two, from each position on."""
    hashes, step, factor = _BYTES[data], 1, 0x9E3779B97F4A7C15
    while step < size:
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
        step, factor = 2 * step, (factor * factor + 2) % (1 << 64)
    return mix(hashes)


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive keys."""
    step = 1
    while 2 * step <= width:
        keys = np.minimum(keys[:-step], keys[step:])
        step *= 2
    return np.minimum(keys[: len(keys) - (width - step)], keys[width - step:])


@dataclass
class Segments:
    """Runs of window starts with a common anchor: the bytes that their windows cover, and hashes of anchor and bytes."""

    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    hash: np.ndarray


def _segments_of(data: np.ndarray, offsets: np.ndarray, window: int, anchor: int) -> Segments:
    if len(data) < window:
        none = np.zeros(0, np.int64)
        return Segments(none, none, none, none)
    grams = _gram_hashes(data, anchor)
    least = _least((grams & _HIGH) | np.arange(len(grams), dtype=np.uint64), window - anchor + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    starts = np.flatnonzero(np.arange(window, len(least) + window) <= offsets[1:][text])
    at, text = (least[starts] & _LOW).astype(np.int64), text[starts]
    new = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (text[1:] != text[:-1]))[: len(starts)])
    start, end = starts[new], starts[np.append(new[1:], len(starts)) - 1] + window if len(new) else starts
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[: len(data)], out=total[1:])
    return Segments(start, end, grams[at[new]].view(np.int64), mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64)).view(np.int64))


def segments(data: np.ndarray, offsets: np.ndarray, window: int = WINDOW, anchor: int = ANCHOR) -> Segments:
    """Segments of all texts, taken in slices that fit into a processor's cache; longer texts are sliced too."""
    parts, first = [], 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        for start in range(offsets[first], max(offsets[last] - window, offsets[first]) + 1, SLICE_BYTES):
            end = min(offsets[last], start + SLICE_BYTES + window - 1) if last == first + 1 else offsets[last]
            texts = np.array([start, end]) if last == first + 1 else offsets[first: last + 1]
            part = _segments_of(data[start:end], texts - start, window, anchor)
            parts.append(Segments(part.start + start, part.end + start, part.anchor, part.hash))
        first = last
    return Segments(*(np.concatenate([getattr(p, f) for p in parts] or [np.zeros(0, np.int64)]) for f in ("start", "end", "anchor", "hash")))


def _ranks(high: np.ndarray, low: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of pairs of numbers, the second of at most ``bits`` bits, and each pair's rank, equal for equal pairs."""
    count = len(high)
    width = int(count).bit_length()
    keys = high.astype(np.int64) << bits | low
    if int(high.max(initial=0)).bit_length() + bits + width < 64:
        # Sorting keys that hold their position is several times faster than sorting positions by key.
        keys = np.sort(keys << width | np.arange(count))
        order = (keys & ((1 << width) - 1)).astype(np.int32)
        keys >>= width
    else:
        order = np.argsort(keys, kind="stable").astype(np.int32)
        keys = keys[order]
    ranks = np.empty(count, np.int32)
    ranks[order] = np.cumsum(np.append(False, keys[1:] != keys[:-1]), dtype=np.int32)
    return order, ranks


class RunLengthIndex:
    """The suffixes of a collection of texts, sampled where runs of its Burrows-Wheeler transform end.

    The texts follow each other with a zero after each, other symbols being 1 to 256.  ``first`` and ``second`` are
    suffixes that meet at the end of a run, and ``length`` is how many symbols they have in common.
    """

    def __init__(self, symbols: np.ndarray, longest: int):
        count = len(symbols)
        ahead = lambda values, by: np.append(values[by:], np.zeros(min(by, count), values.dtype))
        pairs = symbols.astype(np.int32) << 9 | ahead(symbols, 1)
        order, ranks = _ranks(pairs, ahead(pairs, 2), 18)
        length, levels = 4, [(1, symbols), (4, ranks)]
        while length < longest:
            order, ranks = _ranks(ranks, ahead(ranks + 1, length), count.bit_length())
            length *= 2
            levels.append((length, ranks))
        before = np.append(0, symbols[:-1])[order]
        # What stands before the start of a text matches nothing, so each start ends a run.
        ends = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0))
        self.first, self.second, self.length = order[ends].astype(np.int64), order[ends + 1].astype(np.int64), np.zeros(len(ends), np.int64)
        for size, ranks in reversed(levels):
            for _ in range(3 if size == 1 else 1):
                a, b = self.first + self.length, self.second + self.length
                inside = np.maximum(a, b) < count
                self.length += size * (inside & (ranks[np.where(inside, a, 0)] == ranks[np.where(inside, b, 0)]))

    def long_matches(self, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of both sides of each sampled match of at least ``least`` symbols."""
        long = self.length >= least
        return np.concatenate([self.first[long], self.second[long]]), np.tile(self.length[long], 2)


def repeated_parts(data: np.ndarray, offsets: np.ndarray, copies: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and end of the parts of the texts of a collection that matches of at least ``window`` bytes cover.

    A further copy of a text only lengthens runs: all it adds is one sample, the match of the whole text with itself.
    """
    sizes = np.diff(offsets)
    starts = np.append(0, np.cumsum(sizes + 1))
    symbols = np.zeros(starts[-1], np.int16)
    symbols[ranges(starts[:-1], sizes)] = data.astype(np.int16) + 1
    start, length = RunLengthIndex(symbols, int(sizes.max()) + 1).long_matches(window)
    copied = np.flatnonzero(copies > 1)
    start, length = np.append(start, starts[copied]), np.append(length, sizes[copied])
    text = np.searchsorted(starts, start, side="right") - 1
    start -= starts[text]
    end = np.minimum(start + length, sizes[text])
    keep = end - start >= window
    return tuple(np.unique(np.stack([text[keep], start[keep], end[keep]]), axis=1))


def _index_bucket(window: int):
    """Repeated parts of the segments in a bucket, by collections of whole anchors."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("anchor")
        anchors, copies = (table.column(c).to_numpy() for c in ("anchor", "copies"))
        data, offsets = _bytes_of(table.column("bytes"))
        cuts = np.append(np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])), len(anchors))
        marks, first = [], 0
        while first < len(anchors):
            fitting = np.searchsorted(offsets[cuts], offsets[first] + COLLECTION_BYTES, side="right") - 1
            last = cuts[max(fitting, np.searchsorted(cuts, first, side="right"))]
            text, start, end = repeated_parts(data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first], copies[first:last], window)
            marks.append((text + first, start, end))
            first = last
        text, start, end = (np.concatenate(m) for m in zip(*marks))
        return pa.table({"segment": table.column("segment").to_numpy()[text], "start": start.astype(np.int32), "end": end.astype(np.int32)})
    return run


def _bytes_of(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all values in one array, and the offset of each; null counts as empty."""
    values = pa.concat_arrays([pa.array([], column.type), *column.chunks]).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset: values.offset + len(values) + 1] if len(values) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]: offsets[-1]], offsets - offsets[0]


def _covered(found: Segments, marks: pa.Table, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each unbroken run of bytes of one text that the marked parts of its segments cover."""
    marks = marks.sort_by("segment")
    marked, start, end = (marks.column(c).to_numpy() for c in ("segment", "start", "end"))
    first = np.searchsorted(marked, found.hash)
    counts = np.searchsorted(marked, found.hash, side="right") - first
    places, rows = np.repeat(found.start, counts), ranges(first, counts)
    order = np.argsort(places + start[rows], kind="stable")
    start, end = (places + start[rows])[order], np.maximum.accumulate((places + end[rows])[order])
    text = np.searchsorted(offsets, start, side="right")
    new = np.append(True, (start[1:] > end[:-1]) | (text[1:] != text[:-1]))[: len(start)]
    return start[new], end[np.append(np.flatnonzero(new)[1:], len(end)) - 1] if len(end) else end


def remove_repeated_bytes(documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, doc_id: str = "doc_id", text: str = "text",
                          crowded: int = CROWDED) -> DataFrame:
    """Documents without the bytes of any run of ``window`` bytes that also starts elsewhere, in the same text or another.

    All copies go, the first included, and runs are judged on the input.  ``text`` becomes binary, as a cut can fall inside a
    character.  New columns are ``n_bytes``, before the removal, ``n_removed`` and ``n_spans``, the number of unbroken runs removed.
    Null and empty texts have no bytes and become empty.  Equal rows are separate documents, so they remove each other's text.
    Other columns are kept; one named like a new column is replaced.  ``anchor`` is a power of two, at most ``window``.
    """
    documents = documents.drop("n_bytes", "n_removed", "n_spans")
    grouped, buckets = deal(documents, doc_id, text)
    names = documents.columns
    schema = T.StructType([*(T.StructField(f.name, T.BinaryType()) if f.name == text else f for f in documents.schema.fields),
                           *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans"))])

    def listed(group: tuple, table: pa.Table) -> pa.Table:
        found = segments(*_bytes_of(table.column(text)), window, anchor)
        hashes, first, copies = np.unique(found.hash, return_index=True, return_counts=True)
        return pa.table({GROUP: pa.array([group[0].as_py()] * len(hashes), pa.int32()), "anchor": found.anchor[first],
                         "segment": hashes, "copies": copies.astype(np.int32)})

    def fetched(table: pa.Table, wanted: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = _bytes_of(table.column(text))
        found = segments(data, offsets, window, anchor)
        hashes, first = np.unique(found.hash, return_index=True)
        at = first[np.searchsorted(hashes, wanted.column("segment").to_numpy())]
        return data, found.start[at], found.end[at]

    def send(group: tuple, table: pa.Table, wanted: pa.Table) -> pa.Table:
        if not len(wanted):
            return SENT.empty_table()
        data, start, end = fetched(table, wanted)
        texts = binaries(data[ranges(start, end - start)], np.append(0, np.cumsum(end - start)))
        return wanted.select(["bucket", "anchor", "segment", "copies"]).append_column("bytes", texts)

    def send_windows(group: tuple, table: pa.Table, wanted: pa.Table) -> pa.Table:
        if not len(wanted):
            return SENT_WINDOWS.empty_table()
        data, start, end = fetched(table, wanted)
        counts = end - start - window + 1
        row, at = np.repeat(np.arange(len(start)), counts), ranges(np.zeros_like(counts), counts)
        up, down = powers(len(data) + 1)
        total = np.append(np.uint64(0), np.cumsum(_BYTES[data] * up[: len(data)], dtype=np.uint64))
        place = start[row] + at
        hashes = mix((total[place + window] - total[place]) * down[place])
        return pa.table({"window": hashes.view(np.int64), "segment": wanted.column("segment").to_numpy()[row], "start": at.astype(np.int32),
                         "copies": wanted.column("copies").to_numpy()[row]})

    def remove(group: tuple, table: pa.Table, marks: pa.Table) -> pa.Table:
        data, offsets = _bytes_of(table.column(text))
        start, end = _covered(segments(data, offsets, window, anchor), marks, offsets) if len(marks) else (np.zeros(0, np.int64),) * 2
        edges = np.zeros(len(data) + 1, np.int8)
        edges[start] += 1
        np.subtract.at(edges, end, 1)
        stay = np.cumsum(edges[:-1], dtype=np.int8) == 0
        left = np.append(0, np.cumsum(stay))[offsets]
        spans = np.bincount(np.searchsorted(offsets, start, side="right") - 1, minlength=len(table))
        sizes = np.diff(offsets)
        table = table.set_column(table.column_names.index(text), text, binaries(data[stay], left)).select(names)
        for name, values in (("n_bytes", sizes), ("n_removed", sizes - np.diff(left)), ("n_spans", spans)):
            table = table.append_column(name, pa.array(values.astype(np.int64)))
        return table

    by_group = grouped.groupBy(GROUP)
    found = by_group.applyInArrow(listed, f"`{GROUP}` int, anchor long, segment long, copies int").repartition("segment")
    texts = found.groupBy("segment", "anchor").agg(F.sum("copies").alias("copies"), F.min(GROUP).alias(GROUP))
    repeated = (texts.groupBy("anchor").agg(F.sum("copies").alias("all copies"), F.count("*").alias("texts")).where(F.col("all copies") > 1)
                .select("anchor", (F.col("texts") > crowded).alias("crowded")))
    wanted = texts.join(repeated, "anchor").withColumn("bucket", F.pmod("anchor", F.lit(buckets)).cast("int"))

    sent = by_group.cogroup(wanted.where(~F.col("crowded")).groupBy(GROUP)).applyInArrow(send, "bucket int, anchor long, segment long, copies long, bytes binary")
    marks = sent.groupBy("bucket").applyInArrow(_index_bucket(window), "segment long, start int, end int")
    windows = by_group.cogroup(wanted.where("crowded").groupBy(GROUP)).applyInArrow(send_windows, "window long, segment long, start int, copies long")
    again = windows.groupBy("window").agg(F.sum("copies").alias("all copies")).where(F.col("all copies") > 1).select("window")
    marks = marks.unionAll(windows.join(again, "window").select("segment", "start", (F.col("start") + window).alias("end")))
    places = found.select(GROUP, "segment").join(marks, "segment")
    return by_group.cogroup(places.groupBy(GROUP)).applyInArrow(remove, schema)


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 200 bytes that repeat, as a checksum."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_bytes(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
