"""Find hashed keys that occur more than once in a whole collection, without moving them one by one.

Documents are dealt into groups of a few megabytes.  Each group sends its
distinct keys, in packed arrays, to the bucket that a key belongs to, and each
bucket answers with the keys that it has seen more than once.  However common a
key is, a group sends it once, so no bucket grows with a single key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billtide.llm.tasks import text_megabytes

GROUP = "text group"
GROUP_MB = 2
BUCKET_MB = 8
MOST = np.iinfo(np.uint16).max

KEYS = f"bucket int, `{GROUP}` int, keys binary, counts binary"
ANSWERS = f"`{GROUP}` int, bucket int, keys binary, counts binary"


def deal(documents: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, int]:
    """Documents with their group, and the number of buckets that suits their size."""
    size = text_megabytes(documents, text)
    group = F.pmod(F.xxhash64(doc_id, text), F.lit(int(size / GROUP_MB) + 1)).cast("int")
    return documents.withColumn(GROUP, group), int(size / BUCKET_MB) + 1


def codes(keys: np.ndarray, buckets: int, narrow: bool) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and stored form of each key; the narrow form keeps half of its bits, for filters that are checked later."""
    bucket = (keys % np.uint64(buckets)).astype(np.int32)
    return bucket, (keys >> np.uint64(32)).astype(np.uint32) if narrow else keys


def key_rows(group: pa.Scalar, keys: np.ndarray, counts: np.ndarray, buckets: int, narrow: bool) -> pa.Table:
    """Distinct keys of a group, with how often it has them, in one row for each bucket."""
    bucket, stored = codes(keys, buckets, narrow)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    filled = np.flatnonzero(np.diff(cuts))
    stored, counts = stored[order], np.minimum(counts[order], MOST).astype(np.uint16)
    slices = [(cuts[b], cuts[b + 1]) for b in filled]
    return pa.table({"bucket": pa.array(filled.astype(np.int32)), GROUP: pa.array([group.as_py()] * len(filled), pa.int32()),
                     "keys": pa.array([stored[a:b].tobytes() for a, b in slices], pa.binary()),
                     "counts": pa.array([counts[a:b].tobytes() for a, b in slices], pa.binary())})


def repeated(rows: DataFrame, narrow: bool) -> DataFrame:
    """For each group, its keys that occur twice or more in all groups together, and how often they do."""
    kind = np.uint32 if narrow else np.uint64

    def answer(bucket: tuple, table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(k.as_buffer(), kind) for k in table.column("keys")]
        keys, at = np.unique(np.concatenate(parts), return_inverse=True)
        total = np.bincount(at, weights=np.concatenate([np.frombuffer(c.as_buffer(), np.uint16) for c in table.column("counts")]))
        groups, found, counts, first = [], [], [], 0
        for group, part in zip(table.column(GROUP).to_pylist(), parts):
            n = total[at[first: first + len(part)]]
            first += len(part)
            if (n > 1).any():
                groups.append(group)
                found.append(part[n > 1].tobytes())
                counts.append(np.minimum(n[n > 1], MOST).astype(np.uint16).tobytes())
        return pa.table({GROUP: pa.array(groups, pa.int32()), "bucket": pa.array([bucket[0].as_py()] * len(groups), pa.int32()),
                         "keys": pa.array(found, pa.binary()), "counts": pa.array(counts, pa.binary())})

    return rows.groupBy("bucket").applyInArrow(answer, ANSWERS)


class Repeats:
    """Looks up a group's keys in the answers that it got."""

    def __init__(self, answers: pa.Table, buckets: int, narrow: bool):
        kind = np.uint32 if narrow else np.uint64
        self.buckets, self.narrow, self.found = buckets, narrow, {}
        for bucket, keys, counts in zip(*(answers.column(c) for c in ("bucket", "keys", "counts"))):
            keys, counts = np.frombuffer(keys.as_buffer(), kind), np.frombuffer(counts.as_buffer(), np.uint16)
            order = np.argsort(keys, kind="stable")
            self.found[bucket.as_py()] = keys[order], counts[order]

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """How often each key occurs in all groups, as 0 when it is only once."""
        bucket, stored = codes(keys, self.buckets, self.narrow)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        result = np.zeros(len(keys), np.int64)
        for b, (known, counts) in self.found.items():
            rows = order[cuts[b]: cuts[b + 1]]
            at = np.minimum(np.searchsorted(known, stored[rows]), len(known) - 1)
            result[rows] = np.where(known[at] == stored[rows], counts[at], 0)
        return result


def group_keys(grouped: DataFrame, keys: Callable[[pa.Table], Iterable[np.ndarray]], buckets: int, narrow: bool) -> DataFrame:
    """Rows for ``repeated`` from every group: ``keys`` gives a group's keys, equal ones counted as often as they are given."""
    def run(group: tuple, table: pa.Table) -> pa.Table:
        return key_rows(group[0], *np.unique(keys(table), return_counts=True), buckets, narrow)

    return grouped.groupBy(GROUP).applyInArrow(run, KEYS)
