"""Token-id files with keyed access in constant time.

Documents are tokenized in key order and written as shards.  A shard is one row
of a Parquet table: the raw ids of its documents, one after the other, and a
minimal perfect hash over their keys that leads to each document's place in
the ids.  A stored fingerprint tells keys that aren't there.  Shards cover
ascending key ranges, kept as columns, so a reader finds the shard of a key by
its range and skips the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billtide.llm.packing import END_ID, tokenizer_path
from billtide.llm.tasks import read_table, shared_folder
from billtide.llm.tokens import encoder_for
from billtide.llm.words import chunks, mix

SHARD_BYTES = 8 << 20
VOCABULARY = "byte_bpe_50k.json"

SHARD = """part int, number int, first_key long, last_key long, documents long, tokens long, keys binary,
    levels array<int>, bits binary, fingerprints binary, places binary, ids binary"""


@dataclass
class KeyIndex:
    """Minimal perfect hash: each level keeps the keys that got a bit of their own and passes the rest on."""

    levels: np.ndarray        # bits in each level
    bits: np.ndarray          # of all levels
    fingerprints: np.ndarray  # uint16, by hash value
    places: np.ndarray        # (first id, number of ids), by hash value

    @staticmethod
    def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) & (1 << 64) - 1)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray, places: np.ndarray) -> KeyIndex:
        """``keys`` are distinct int64 numbers."""
        left, levels, bits = keys.astype(np.uint64), [], []
        while len(left):
            size = 2 * len(left) + 1
            slot = cls._slot(left, len(levels), size)
            alone = np.bincount(slot, minlength=size) == 1
            levels.append(size)
            bits.append(alone)
            left = left[~alone[slot]]
        index = cls(np.array(levels, np.int32), np.concatenate([*bits, np.zeros(0, bool)]), np.zeros(len(keys), np.uint16),
                    np.zeros((len(keys), 2), np.int64))
        at = index._values(keys)
        index.fingerprints[at] = cls._fingerprint(keys)
        index.places[at] = places
        return index

    @staticmethod
    def _fingerprint(keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(48)).astype(np.uint16)

    def _values(self, keys: np.ndarray) -> np.ndarray:
        keys, value = keys.astype(np.uint64), np.full(len(keys), -1, np.int64)
        rank = np.cumsum(self.bits) - 1
        first = 0
        for level, size in enumerate(self.levels.tolist()):
            open_ = np.flatnonzero(value < 0)
            at = first + self._slot(keys[open_], level, size)
            hit = self.bits[at]
            value[open_[hit]] = rank[at[hit]]
            first += size
        return value

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """First id and number of ids of each key; -1 and 0 for a key that isn't there."""
        value = self._values(keys)
        found = value >= 0
        found[found] = self.fingerprints[value[found]] == self._fingerprint(keys[found])
        places = np.tile(np.array([-1, 0]), (len(keys), 1))
        places[found] = self.places[value[found]]
        return places


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, close it with ``end_id``, and write the ids in ascending ``doc_id`` order to ``path``.

    A null or empty text is the end id alone.  Rows without a key come first and have no place in the index.  Rows that
    share a key follow each other in text order, and the key leads to all of them (if they span shards, to those in each).
    ``path`` must not exist yet.
    """
    def run(batches):
        encoder, part = encoder_for(tokenizer), TaskContext.get().partitionId()
        for number, batch in enumerate(chunks(batches, text, SHARD_BYTES)):
            encoded = [encoder.encode(c.column(text), end_id) for c in chunks(iter([batch]), text)]
            tokens = np.concatenate([np.diff(first) for _, first in encoded])
            ids = np.concatenate([i for i, _ in encoded]).astype(np.uint32)
            known = batch.column("key").is_valid().to_numpy(zero_copy_only=False)
            keys, first = np.unique(batch.column("key").drop_null().to_numpy(), return_index=True)
            sizes = np.add.reduceat(tokens[known], first) if len(keys) else first
            index = KeyIndex.build(keys, np.stack([(np.cumsum(tokens) - tokens)[known][first], sizes], 1))
            yield pa.RecordBatch.from_pylist([{
                "part": part, "number": number, "first_key": min(keys, default=None), "last_key": max(keys, default=None), "documents": len(batch),
                "tokens": len(ids), "keys": keys.tobytes(), "levels": index.levels, "bits": np.packbits(index.bits).tobytes(),
                "fingerprints": index.fingerprints.tobytes(), "places": index.places.tobytes(),
                "ids": ids.astype(np.uint16 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32).tobytes()}], schema)

    schema = pa.schema([("part", pa.int32()), ("number", pa.int32()), *((c, pa.int64()) for c in ("first_key", "last_key", "documents", "tokens")),
                        ("keys", pa.binary()), ("levels", pa.list_(pa.int32())), *((c, pa.binary()) for c in ("bits", "fingerprints", "places", "ids"))])
    (documents.select(F.col(doc_id).cast("long").alias("key"), text)
     .repartitionByRange("key").sortWithinPartitions("key", text)
     .mapInArrow(run, SHARD).write.parquet(path))


def _opened(row: dict) -> tuple[KeyIndex, np.ndarray]:
    levels = np.array(row["levels"], np.int32)
    bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=int(levels.sum())).astype(bool)
    index = KeyIndex(levels, bits, np.frombuffer(row["fingerprints"], np.uint16), np.frombuffer(row["places"], np.int64).reshape(-1, 2))
    wide = np.uint16 if len(row["ids"]) == 2 * row["tokens"] else np.uint32
    return index, np.frombuffer(row["ids"], wide)


def shard_starts(shards: DataFrame) -> DataFrame:
    """``part``, ``number`` and the ids of all shards before each: sums within parts, then over the parts."""
    parts = shards.groupBy("part").agg(F.sum("tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return (shards.select("part", "number", F.coalesce(F.sum("tokens").over(within), F.lit(0)).alias("within"))
            .join(parts, "part").select("part", "number", (F.col("before") + F.col("within")).alias("shard_start")))


def read_documents(spark: SparkSession, path: str, keys: list[int] | None = None) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` are little-endian unsigned 32-bit numbers.  With ``keys``, only those
    documents are read: the key ranges select the shards, and the index the
    places in them.  Keys that aren't there give no row.
    """
    shards = spark.read.parquet(path)
    chosen = shards
    if keys is not None:
        keys = sorted(set(keys))
        chosen = shards.where(F.exists(F.lit(keys).cast("array<long>"), lambda k: k.between(F.col("first_key"), F.col("last_key"))))

    def run(batches):
        for batch in batches:
            for row in (r for k in range(batch.num_rows) for r in batch.slice(k, 1).to_pylist()):
                index, ids = _opened(row)
                wanted = np.frombuffer(row["keys"], np.int64) if keys is None else np.array(
                    [k for k in keys if row["first_key"] <= k <= row["last_key"]], np.int64)
                place = index.look_up(wanted)
                there = place[:, 0] >= 0
                for part in np.array_split(np.flatnonzero(there), row["tokens"] // (1 << 20) + 1):
                    if len(part):
                        at, n = place[part].T
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(part), row["part"], np.int32)), pa.array(np.full(len(part), row["number"], np.int32)),
                             pa.array(wanted[part]), pa.array(at), pa.array(n),
                             pa.array([ids[a: a + b].astype("<u4").tobytes() for a, b in zip(at, n)], pa.binary())],
                            ["part", "number", "doc_id", "place", "n_tokens", "ids"])

    columns = ["part", "number", "first_key", "last_key", "tokens", "keys", "levels", "bits", "fingerprints", "places", "ids"]
    found = chosen.select(columns).mapInArrow(run, "part int, number int, doc_id long, place long, n_tokens long, ids binary")
    return found.join(shard_starts(shards), ["part", "number"]).select(
        "doc_id", (F.col("shard_start") + F.col("place")).alias("start"), "n_tokens", "ids")


def written_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, and report from the files where each lies, with a checksum of its ids."""
    path = shared_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_path(VOCABULARY))
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
