"""Near-duplicate documents by an exact Jaccard join of their word shingles.

The join is size-aware.  A document's set can only reach the threshold with
another if enough of its shingles occur elsewhere at all, which settles most
documents at once.  Of the others, equal sets are joined first.  Then the rarest
shingles of each set, as many as a partner must share one of, make its keys:

- small sets enumerate the pairs among their rarest shingles (one more than
  necessary), since a partner must share at least two;
- large sets are found in inverted lists of single shingles.

The boundary is the size at which pairs begin to cost more than lists.  Light
keys, with few sets, give candidate pairs.  The sets of heavy keys are gathered in
families, which are compared in blocks of bounded size; every block returns
links that hold its sets together and no other pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billtide.operators.components import components
from billtide.llm.repeats import GROUP, Repeats, deal, group_keys, repeated
from billtide.llm.tasks import read_table, stored
from billtide.llm.words import Words, windows, words_of

SHINGLE = 5
PERCENT = 80
LIGHT = 16
BLOCK = 256

SETS = "doc_id long, n_shingles long, signature long, keys array<long>"


def shingle_sets(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, text by text, and where each text's set begins.

    A text with fewer words than a shingle has one: all its words.
    """
    counts = found.counts
    at, hashes = found.windows(size)
    text = np.searchsorted(found.first, at, side="right") - 1
    for few in range(1, size):
        short = np.flatnonzero(counts == few)
        if len(short):
            own = found.hash[found.first[short][:, None] + np.arange(few)].reshape(-1)
            text = np.append(text, short)
            hashes = np.append(hashes, windows(own, np.arange(len(short) + 1) * few, few)[1])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[: len(text)]
    return hashes[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def _needed(size: np.ndarray | int, percent: int):
    """Shingles that a set must share with any partner: at least ``percent`` of its own."""
    return -(-size * percent // 100)


def _sets(documents: DataFrame, size: int, percent: int, doc_id: str, text: str) -> DataFrame:
    """Every document's set size and signature; and its shared shingles, rarest first, if it can have a partner."""
    grouped, buckets = deal(documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), "doc_id", "text")
    sets = lambda table: shingle_sets(words_of(table.column("text").combine_chunks(), lower=True), size)

    def select(group: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, first = sets(table)
        many = Repeats(answers, buckets, True).counts(keys)
        n = np.diff(first)
        text = np.repeat(np.arange(len(n)), n)
        total = np.append(np.uint64(0), np.cumsum(keys, dtype=np.uint64))
        shared = np.bincount(text[many > 1], minlength=len(n))
        keep = (many > 1) & ((n > 0) & (shared >= _needed(n, percent)))[text]
        keys, many, text = keys[keep], many[keep], text[keep]
        keys = keys[np.lexsort((keys, many, text))].view(np.int64)
        cuts = np.searchsorted(text, np.arange(len(n) + 1)).astype(np.int32)
        return pa.table({"doc_id": table.column("doc_id"), "n_shingles": pa.array(n.astype(np.int64)),
                         "signature": pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64)),
                         "keys": pa.ListArray.from_arrays(pa.array(cuts), pa.array(keys))})

    common = repeated(group_keys(grouped, lambda table: sets(table)[0], buckets, True), True)
    return grouped.groupBy(GROUP).cogroup(common.groupBy(GROUP)).applyInArrow(select, SETS)


def _boundary(sets: DataFrame, percent: int) -> int:
    """The size up to which enumerating pairs of rare shingles costs less than scanning their lists."""
    spare = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100)
    costs = (sets.withColumn("step", F.ceil(F.log2(F.col("n_shingles") + 1)))
             .groupBy("step").agg(F.sum((spare + 2) * (spare + 1) / 2).alias("pairs"), F.sum((spare + 1) * LIGHT / 2).alias("lists")).collect())
    return 2 ** int(max((r["step"] for r in costs if r["pairs"] <= r["lists"]), default=0)) - 1


def _keys(sets: DataFrame, percent: int) -> DataFrame:
    """``key`` and ``id``: partners have a key in common."""
    boundary = _boundary(sets, percent)
    rare = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1
    alone = F.col("n_shingles") - F.size("keys")
    first = lambda more: F.slice("keys", F.lit(1), F.greatest(rare + more - alone, F.lit(0)).cast("int"))
    lists = sets.where(F.col("n_shingles") * 100 >= boundary * percent).select("id", F.explode(first(0)).alias("key"))
    pairs = F.flatten(F.transform("some", lambda a, i: F.transform(
        F.slice("some", i + 2, F.size("some")), lambda b: F.xxhash64(a, b))))
    small = sets.where(F.col("n_shingles") <= boundary).withColumn("some", first(1)).select("id", F.explode(pairs).alias("key"))
    return lists.unionAll(small)


def _light_links(postings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among the sets of each light key."""
    pairs = (postings.groupBy("key").agg(F.sort_array(F.collect_list("id")).alias("ids"))
             .select(F.explode(F.flatten(F.transform("ids", lambda a, i: F.transform(
                 F.slice("ids", i + 2, F.size("ids")), lambda b: F.struct(a.alias("a"), b.alias("b")))))).alias("pair"))
             .select("pair.*").distinct())
    side = lambda name: sets.select(F.col("id").alias(name), F.col("n_shingles").alias(f"n{name}"), F.col("keys").alias(f"keys{name}"))
    both = F.size(F.array_intersect("keysa", "keysb"))
    reach = lambda least, most: F.col(least) * 100 >= F.col(most) * percent
    return (pairs.join(side("a").drop("keysa"), "a").join(side("b").drop("keysb"), "b").where(reach("na", "nb") & reach("nb", "na"))
            .select("a", "b").join(side("a"), "a").join(side("b"), "b")
            .where(both * 100 >= (F.col("na") + F.col("nb") - both) * percent).select("a", "b"))


def block_links(n: np.ndarray, keys: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Row numbers of links between ``left`` and ``right`` rows, enough to hold together all that are linked."""
    owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    distinct, at, many = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    seen = many[at] > 1
    owner, column = owner[seen], (np.cumsum(many > 1) - 1)[at[seen]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(keys), len(keys)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(keys), 4096), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        both += part @ part.T
    linked = 100 * both >= percent * (n[:, None] + n - both)
    linked &= left[:, None] & right
    leader = np.arange(len(keys))
    links = []

    def top(x: int) -> int:
        while leader[x] != x:
            leader[x] = x = leader[leader[x]]
        return x

    for a, b in zip(*np.nonzero(linked)):
        x, y = top(a), top(b)
        if x != y:
            leader[y] = x
            links.append((a, b))
    return links


def _heavy_links(postings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among the sets of heavy keys, family by family, in blocks of sets of like size."""
    hubs = postings.groupBy("key").agg(F.min("id").alias("hub"))
    family = components(postings.join(hubs, "key").select("id", "hub"))
    step = F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(100 / percent) + 1e-9).cast("int")
    members = stored(sets.join(family, "id").select("id", "n_shingles", "keys", F.col("component").alias("family"), step.alias("step")))
    counts = members.groupBy("family", "step").count().select(
        "family", "step", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    # Partners differ by one step at most: each pair of blocks of one step or of neighbours meets once.
    sizes = (counts.join(counts.select("family", (F.col("step") - 1).alias("step"), F.col("blocks").alias("above")), ["family", "step"], "left")
             .join(counts.select("family", (F.col("step") + 1).alias("step"), F.col("blocks").alias("below")), ["family", "step"], "left")
             .fillna(0, ["above", "below"]))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    numbers = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    meeting = lambda low, a, b, left: F.struct(low.alias("low"), a.alias("a"), b.alias("b"), F.lit(left).alias("left"))
    meetings = F.concat(
        F.transform(numbers(F.col("blocks")), lambda other: F.struct(
            (2 * F.col("step")).alias("low"), F.least("own", other).alias("a"), F.greatest("own", other).alias("b"), (F.col("own") <= other).alias("left"))),
        F.transform(numbers(F.col("above")), lambda other: meeting(2 * F.col("step") + 1, F.col("own"), other, True)),
        F.transform(numbers(F.col("below")), lambda other: meeting(2 * F.col("step") - 1, other, F.col("own"), False)))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        _, low, a, b = (k.as_py() for k in key)
        ids = table.column("id").to_numpy()
        side = table.column("left").to_numpy()
        same = low % 2 == 0 and a == b
        links = block_links(table.column("n_shingles").to_numpy(), [k.values.to_numpy() for k in table.column("keys")],
                            side | same, ~side | same, percent)
        rows = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[rows[:, 0]], "b": ids[rows[:, 1]]})

    return (members.join(sizes, ["family", "step"]).withColumn("own", own)
            .select("id", "n_shingles", "keys", "family", F.inline(meetings))
            .groupBy("family", "low", "a", "b").applyInArrow(compare, "a long, b long"))


def near_duplicates(documents: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when their sets of ``shingle`` consecutive words, A-Z
    read as a-z, have a Jaccard similarity of at least ``percent``.  A component holds all documents that links
    connect, directly or not, and is named after its smallest id; a document
    without links names its own.  Null and empty texts have no shingles and no
    links.  Rows without an id keep a null component; rows that share an id share its links.
    """
    sets = stored(_sets(documents, shingle, percent, doc_id, text))
    able = sets.where("doc_id is not null and size(keys) > 0")
    chosen = stored(able.groupBy("n_shingles", "signature").agg(F.min("doc_id").alias("id"), F.any_value("keys").alias("keys")))
    equal = (able.select("doc_id", "n_shingles", "signature").join(chosen.drop("keys"), ["n_shingles", "signature"])
             .select(F.col("doc_id").alias("a"), F.col("id").alias("b")))
    postings = _keys(chosen, percent)
    counts = postings.groupBy("key").count().where("count > 1")
    postings = stored(postings.join(counts, "key"))
    links = (equal.unionAll(_light_links(postings.where(F.col("count") <= LIGHT), chosen, percent))
             .unionAll(_heavy_links(postings.where(F.col("count") > LIGHT), chosen, percent)))
    linked = components(links).withColumnRenamed("id", "doc_id")
    return (sets.select("doc_id", "n_shingles").join(linked, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The set size and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
