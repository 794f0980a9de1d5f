"""Remove every passage of many words that occurs more than once, wherever it starts.

Only windows that start at the positions of a difference cover are hashed at
first: whatever two places a long match has, at one offset into it both lie on
the cover, so the match shares an anchor there.  Repeated anchors are then
extended: the whole windows around them are hashed and counted, and the words of
those that repeat are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billtide.llm.repeats import GROUP, KEYS, Repeats, deal, group_keys, key_rows, repeated
from billtide.llm.tasks import read_table
from billtide.llm.words import Words, binaries, ranges, words_of

WINDOW = 35

#: Perfect difference covers: every remainder is a difference of two of these positions.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}


def cover_for(window: int) -> tuple[int, np.ndarray]:
    """The longest period that leaves anchors of two fifths of a window, and its cover as a mask."""
    period = max(p for p in COVERS if p == 1 or window - p + 1 >= 0.4 * window)
    mask = np.zeros(period, bool)
    mask[list(COVERS[period])] = True
    return period, mask


def _anchors(found: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    period, cover = cover_for(window)
    at, hashes = found.windows(window - period + 1)
    text = np.repeat(found.first[:-1], found.counts)[at]
    on = cover[(at - text) % period]
    return at[on], hashes[on]


def _around(found: Words, anchors: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every window that holds one of the anchors."""
    period, _ = cover_for(window)
    edges = np.zeros(len(found.hash) + 1, np.int64)
    edges[anchors + 1] = -1
    np.add.at(edges, np.maximum(anchors - period + 1, 0), 1)
    at, hashes = found.windows(window)
    near = np.cumsum(edges)[at] > 0
    return at[near], hashes[near]


def _kept_texts(found: Words, gone: np.ndarray) -> pa.Array:
    """The words that stay in each text, joined by single spaces."""
    stay = np.flatnonzero(~gone)
    text = np.searchsorted(found.first, stay, side="right") - 1
    last = np.append(text[1:] != text[:-1], True)[: len(stay)]
    size = found.end[stay] - found.start[stay] + ~last
    data = np.append(found.data, np.uint8(0x20))[ranges(found.start[stay], size)]
    ends = np.cumsum(size)
    data[ends[~last] - 1] = 0x20
    cuts = np.append(0, ends)[np.searchsorted(text, np.arange(len(found.first)))]
    return binaries(data, cuts).cast(pa.string())


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the words of any run of ``window`` words that also starts elsewhere, in the same text or another.

    All copies go, the first included, and runs are judged on the input.  ``text``
    becomes the words that stay, joined by single spaces; new columns are
    ``n_words``, before the removal, and ``n_removed``.  Null and empty texts have no words and
    become empty.  Equal rows are separate documents, so they remove each other's passages.
    Other columns are kept; one named like a new column is replaced.
    """
    documents = documents.drop("n_words", "n_removed")
    grouped, buckets = deal(documents, doc_id, text)
    schema = T.StructType([*documents.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    names = documents.columns

    def anchors(table: pa.Table) -> np.ndarray:
        return _anchors(words_of(table.column(text).combine_chunks()), window)[1]

    def extend(group: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        found = words_of(table.column(text).combine_chunks())
        at, hashes = _anchors(found, window)
        at = at[Repeats(answers, buckets, True).counts(hashes) > 1]
        return key_rows(group[0], *np.unique(_around(found, at, window)[1], return_counts=True), buckets, False)

    def remove(group: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        found = words_of(table.column(text).combine_chunks())
        at, hashes = found.windows(window)
        at = at[Repeats(answers, buckets, False).counts(hashes) > 1]
        edges = np.bincount(at, minlength=len(found.hash) + 1) - np.bincount(at + window, minlength=len(found.hash) + 1)
        gone = np.cumsum(edges[:-1]) > 0
        removed = np.diff(np.append(0, np.cumsum(gone))[found.first])
        table = table.set_column(table.column_names.index(text), text, _kept_texts(found, gone))
        return table.select(names).append_column("n_words", pa.array(found.counts)).append_column("n_removed", pa.array(removed))

    by_group = grouped.groupBy(GROUP)
    likely = repeated(group_keys(grouped, anchors, buckets, True), True)
    windows = by_group.cogroup(likely.groupBy(GROUP)).applyInArrow(extend, KEYS)
    certain = repeated(windows, False)
    return by_group.cogroup(certain.groupBy(GROUP)).applyInArrow(remove, schema)


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that repeat, as a checksum."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
