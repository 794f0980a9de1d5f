"""A Merkle manifest of a dataset, and proofs that single documents belong to it.

Every document is a leaf, the leaves of each source form a tree in order of id, and
the roots of these trees form one more tree.  A node is the hash of up to 16 nodes
below it, so one root stands for the whole dataset.

A document's proof holds its siblings on every level.  Proofs of neighbours
overlap almost entirely, so they are made for a block of consecutive leaves at
once: the coordinates of all nodes that the block's proofs need and its own leaves
don't yield are gathered without repeats and fetched with one join, a few for each
level.  The task of the block then derives the nodes that its leaves share, and
writes out each document's own proof.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billtide.llm.tasks import stored

FANOUT = 16
BLOCK_BITS = 14
RECORD = ("doc_id", "source", "lang", "n_chars", "text")


def record_hash(*fields: Column) -> Column:
    """Hash of a record whose fields can't run into each other: each has its length in bytes before it, or is ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _in_order(leaves: DataFrame, *keys: str) -> DataFrame:
    """Leaves sorted over all partitions, each with its ``row`` number and the ``block`` of consecutive rows it lies in."""
    rows = leaves.repartitionByRange("tree", *keys).sortWithinPartitions("tree", *keys).withColumn("row", F.monotonically_increasing_id())
    return stored(rows.withColumn("block", F.shiftright("row", BLOCK_BITS)))


def _shares(leaves: DataFrame) -> DataFrame:
    """For each block and tree in it: ``first`` place in the tree, number of leaves, and ``size`` of the tree."""
    parts = leaves.groupBy("tree", "block").agg(F.count("*").alias("leaves"), F.min("row").alias("first row"))
    tree = Window.partitionBy("tree")
    before = F.sum("leaves").over(tree.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    return stored(parts.withColumns({"first": F.coalesce(before, F.lit(0)), "size": F.sum("leaves").over(tree)}))


def _nodes(leaves: DataFrame, shares: DataFrame) -> DataFrame:
    """Every node: ``tree``, ``level`` (0 for leaves), ``place``, ``digest``, and the number of nodes of its level, ``size``."""
    place = F.col("row") - F.col("first row") + F.col("first")
    level = leaves.join(shares, ["tree", "block"]).select("tree", F.lit(0).alias("level"), place.alias("place"), F.col("leaf").alias("digest"), "size")
    nodes, largest = level, shares.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        run = F.array_sort(F.collect_list(F.struct("place", "digest")))
        level = stored(level.where("size > 1").groupBy("tree", "level", F.expr(f"place div {FANOUT}").alias("parent"), "size")
                       .agg(F.sha2(F.array_join(F.transform(run, lambda x: x["digest"]), ""), 256).alias("digest"))
                       .select("tree", F.col("level") + 1, F.col("parent"), "digest", F.expr(f"(size + {FANOUT - 1}) div {FANOUT}"))
                       .toDF(*level.columns))
        nodes, largest = nodes.unionAll(level), -(-largest // FANOUT)
    return nodes


def _missing(shares: DataFrame, nodes: DataFrame) -> DataFrame:
    """``shares`` with the nodes that proofs of their leaves need besides those that follow from these leaves.

    On each level they are the rest of the first and of the last run of siblings that the leaves' ancestors lie in.
    """
    depth = (nodes.agg(F.max("level")).first()[0] or 0) + 1
    coordinates = []
    for level in range(depth):
        width = FANOUT ** level
        start, last = f"first div {width}", f"(first + leaves - 1) div {width}"
        runs = " , ".join(f"sequence({x} - ({x}) % {FANOUT}, {x} - ({x}) % {FANOUT} + {FANOUT - 1})" for x in (start, last))
        coordinates.append(f"transform(filter(array_union({runs}), x -> x <= (size - 1) div {width} and (x < {start} or x > {last})), "
                           f"x -> struct({level} as level, x as place))")
    wanted = shares.select("block", "tree", F.inline(F.expr(f"concat({', '.join(coordinates)})")))
    found = (wanted.join(nodes.drop("size"), ["tree", "level", "place"]).groupBy("block", "tree")
             .agg(F.collect_list(F.struct("level", "place", "digest")).alias("nodes")))
    return shares.join(found, ["block", "tree"], "left")


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class _Climb:
    """The part of a tree above consecutive leaves, up to its root."""

    def __init__(self, leaves: list[str], share: dict):
        fetched = {(n["level"], n["place"]): n["digest"] for n in share["nodes"] or ()}
        self.levels, first, size = [], share["first"], share["size"]
        while size > 1:
            start, end, level = first - first % FANOUT, first + len(leaves), len(self.levels)
            after = range(end, min(size, -(-end // FANOUT) * FANOUT))
            runs = [fetched[level, p] for p in range(start, first)] + leaves + [fetched[level, p] for p in after]
            self.levels.append((start, runs))
            leaves = [_hash("".join(runs[i: i + FANOUT])) for i in range(0, len(runs), FANOUT)]
            first, size = start // FANOUT, -(-size // FANOUT)
        self.root = leaves[0]
        self.siblings = lru_cache(maxsize=4 * FANOUT)(self._siblings)

    def _siblings(self, place: int, level: int = 0) -> tuple[tuple[str, str], ...]:
        """What stands before and after a node and each of its ancestors, below their common parent."""
        if level == len(self.levels):
            return ()
        start, runs = self.levels[level]
        at = place - start
        run = at - at % FANOUT
        return (("".join(runs[run:at]), "".join(runs[at + 1: run + FANOUT])), *self.siblings(place // FANOUT, level + 1))


def _fold(digest: str, siblings: tuple[tuple[str, str], ...]) -> str:
    for before, after in siblings:
        digest = _hash(before + digest + after)
    return digest


PROVEN = "leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def _prove(block: tuple, leaves: pa.Table, shares: pa.Table) -> pa.Table:
    leaves = leaves.sort_by("row")
    own, received = leaves.column("leaf").to_pylist(), leaves.column("received").to_pylist()
    *trees, upper = sorted(shares.to_pylist(), key=lambda s: (s["upper"], s["tree"]))
    climbs, at = [], 0
    for share in trees:
        climbs.append((at, _Climb(own[at: at + share["leaves"]], share), share))
        at += share["leaves"]
    top = _Climb([c.root for _, c, _ in climbs], upper)
    columns = [[] for _ in range(5)]
    for number, (at, climb, share) in enumerate(climbs):
        over = top.siblings(upper["first"] + number)
        for i in range(share["leaves"]):
            siblings = climb.siblings(share["first"] + i) + over
            folded = _fold(received[at + i], siblings)
            proof = _hash("".join(before + after for before, after in siblings))
            for column, value in zip(columns, (climb.root, top.root, proof, folded, folded == top.root)):
                column.append(value)
    return pa.Table.from_arrays([*(leaves.column(c) for c in leaves.column_names if c not in ("tree", "row", "block", "received")),
                                 *(pa.array(c) for c in columns)],
                                [*(c for c in leaves.column_names if c not in ("tree", "row", "block", "received")),
                                 "subroot", "root", "proof_sha256", "folded_root", "verified"])


def verify_documents(documents: DataFrame, received: str, record: tuple[str, ...] = RECORD, source: str = "source",
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Check the texts in column ``received`` against a manifest of ``documents``, each by its own proof.

    ``leaf`` is the document's hash, ``subroot`` its source's and ``root`` the dataset's; ``proof_sha256`` stands for the
    siblings in its proof.  ``folded_root`` is what the received text and the proof hash to, and ``verified`` whether that is ``root``.
    Sources are ordered by their bytes, null first, and leaves by ``doc_id``, null first; rows that share one by their hash.  Equal rows are
    separate leaves.  Null fields differ from empty ones.  An empty table gives no rows.  Only columns of ``record`` count.
    """
    fields = [F.col(c) for c in record]
    leaf = record_hash(*fields)
    changed = record_hash(*[F.col(received) if c == text else F.col(c) for c in record])
    leaves = _in_order(documents.select(
        F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("tree"), F.col(doc_id).alias("doc_id"), leaf.alias("leaf"),
        F.when(F.col(received).eqNullSafe(F.col(text)), leaf).otherwise(changed).alias("received")), "doc_id", "leaf", "received")
    shares = _shares(leaves)
    nodes = _nodes(leaves, shares)

    roots = _in_order(nodes.where("size = 1").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("digest").alias("leaf")), "name")
    root_shares = _shares(roots)
    places = roots.join(root_shares, ["tree", "block"]).select(
        F.col("name").alias("tree"), (F.col("row") - F.col("first row") + F.col("first")).alias("rank"), "size")
    upper = (shares.select("block", "tree").join(places, "tree").groupBy("block")
             .agg(F.lit("").alias("tree"), F.min("rank").alias("first"), F.count("*").alias("leaves"), F.first("size").alias("size")))
    columns = ["block", "tree", "first", "leaves", "size", "nodes"]
    needed = (_missing(shares, nodes).select(*columns, F.lit(False).alias("upper"))
              .unionAll(_missing(upper, _nodes(roots, root_shares)).select(*columns, F.lit(True).alias("upper")))
              .toDF(*columns, "upper"))
    kind = dict(leaves.dtypes)["doc_id"]
    return (leaves.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(_prove, f"doc_id {kind}, {PROVEN}"))
