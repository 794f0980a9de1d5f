"""Pack tokenized documents into fixed-length training sequences by best-fit decreasing.

Documents longer than a sequence are first cut into full windows.  The pieces
are dealt at random into groups of bounded size, and each group is packed on
its own: longest piece first, into the open sequence with the least room that
still holds it, which a segment tree over remaining capacity finds.  A group
leaves at most a few sequences part empty, whatever the number of groups.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billtide.llm.tasks import read_table, text_megabytes
from billtide.llm.tokens import encoder_for
from billtide.llm.words import binaries, chunks

WINDOW = 4096
END_ID = 2
GROUP_MB = 16
VOCABULARY = "word_bpe_49k.json"


class OpenSequences:
    """Open sequences by remaining capacity, with a segment tree that finds the tightest fit."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.by_room = [[] for _ in range(window + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The sequence with the least room of at least ``length``, and its room."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.open[node]:
                node += 1
        room = node - self.leaves
        self._count(room, -1)
        return self.by_room[room].pop(), room


def best_fit(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """Sequence and offset for pieces given longest first."""
    rooms, sequences, offsets, count = OpenSequences(window), [], [], 0
    for length in lengths:
        fit = rooms.take(length) if length < window else None
        if fit is None:
            fit, count = (count, window), count + 1
        sequence, room = fit
        sequences.append(sequence)
        offsets.append(window - room)
        if room > length:
            rooms.put(sequence, room - length)
    return sequences, offsets


def cut_pieces(documents: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID,
               doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize every document, close it with ``end_id``, and cut it into pieces of at most ``window`` ids.

    Columns: ``doc_id``; ``start``, the document's ids before the piece; ``length``;
    ``doc_tokens``, with the end id; ``ids``, little-endian unsigned 32-bit.  A null
    or empty text is one piece that holds the end id alone.
    """
    def run(batches):
        encoder = encoder_for(tokenizer)
        for batch in chunks(batches, text):
            ids, first = encoder.encode(batch.column(text), end_id)
            tokens = np.diff(first)
            many = -(-tokens // window)
            owner = np.repeat(np.arange(len(tokens)), many)
            start = (np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)) * window
            length = np.minimum(window, tokens[owner] - start)
            yield pa.RecordBatch.from_arrays(
                [batch.column(doc_id).take(pa.array(owner)), pa.array(start), pa.array(length), pa.array(tokens[owner]),
                 binaries(ids, np.append(first[owner] + start, len(ids)))],
                ["doc_id", "start", "length", "doc_tokens", "ids"])

    kind = documents.schema[doc_id].dataType.simpleString()
    return documents.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")


def pack(pieces: DataFrame, groups: int, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length``.

    Other columns are kept; one named like a new column is replaced.  Pieces lie
    in a sequence without gaps from offset 0.  Equal rows are packed as separate
    pieces.  ``groups`` should give each some thousands of pieces: they set how
    much one task holds and how many sequences stay part empty.
    """
    kept = pieces.drop("sequence_id", "offset")
    schema = T.StructType([*kept.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups))

    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.drop_columns("packing group").sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        sequences, offsets = best_fit(table.column("length").to_pylist(), window)
        numbers = pc.add(pa.array(sequences, pa.int64()), key[0].as_py() << 32)
        return table.append_column("sequence_id", numbers).append_column("offset", pa.array(offsets, pa.int64()))

    return kept.withColumn("packing group", group).groupBy("packing group").applyInArrow(run, schema)


def packing_groups(documents: DataFrame, text: str = "text") -> int:
    return int(text_megabytes(documents, text) / GROUP_MB) + 1


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens, with a checksum of its ids."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    pieces = cut_pieces(documents, tokenizer_path(VOCABULARY)).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces, packing_groups(documents)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
