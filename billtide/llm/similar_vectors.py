"""Exact nearest vectors by inner product, with pivot tables to pass over candidates.

Distances to a few pivots are computed once for every vector.  By the triangle
inequality, they bound the distance between a query and a candidate from below,
and so the score from above; the largest bound over all pivots counts.
Candidates are kept in small groups of neighbours.  For each block of queries,
groups are evaluated in the order of their bounds, until no bound reaches a
query's present k-th score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billtide.llm.tasks import read_table, shared_folder

PIVOTS = 16
GROUP = 256
QUERY_BLOCK = 4096
SCALE = 1024


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


class _Candidates:
    """The vectors of a batch in groups of neighbours, with each group's range of distances to every pivot."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        distances = _distances(vectors, pivots)
        order = np.lexsort((distances.min(axis=1), distances.argmin(axis=1)))
        self.ids, self.vectors, distances = ids[order], vectors[order], distances[order]
        self.first = np.arange(0, len(ids), GROUP)
        self.least = np.minimum.reduceat(distances, self.first)
        self.most = np.maximum.reduceat(distances, self.first)
        self.square = np.maximum.reduceat((self.vectors ** 2).sum(axis=1), self.first)

    def bounds(self, queries: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """(queries, groups): no candidate of the group scores higher."""
        away = np.zeros((len(queries), len(self.first)))
        for p in range(distances.shape[1]):
            d = distances[:, p: p + 1]
            np.maximum(away, np.maximum(self.least[:, p] - d, d - self.most[:, p]), out=away)
        # The slack covers the rounding of square roots.
        return ((queries ** 2).sum(axis=1)[:, None] + self.square - np.maximum(away - 1e-6, 0) ** 2) / 2 + 0.5


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


def _merge(best: tuple[np.ndarray, np.ndarray], rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> None:
    """Put the k best of old and new candidates into ``best``, ties to smaller ids."""
    all_ids = np.concatenate([best[0][rows], np.broadcast_to(ids, scores.shape)], axis=1)
    all_scores = np.concatenate([best[1][rows], scores], axis=1)
    order = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
    best[0][rows], best[1][rows] = np.take_along_axis(all_ids, order, 1), np.take_along_axis(all_scores, order, 1)


def search_batch(query_ids: np.ndarray, queries: np.ndarray, candidates: _Candidates, pivots: np.ndarray,
                 best: tuple[np.ndarray, np.ndarray], k: int) -> None:
    """Update ``best`` (ids and scores by query) with a batch of candidates."""
    bounds = candidates.bounds(queries, _distances(queries, pivots))
    order = np.argsort(-bounds, axis=1)
    waiting = np.arange(len(queries))
    for step in range(len(candidates.first)):
        group = order[waiting, step]
        waiting = waiting[bounds[waiting, group] >= best[1][waiting, -1]]
        if not len(waiting):
            return
        group = order[waiting, step]
        for g in np.unique(group):
            rows = waiting[group == g]
            part = slice(candidates.first[g], candidates.first[g] + GROUP)
            ids = candidates.ids[part]
            scores = queries[rows] @ candidates.vectors[part].T
            scores[query_ids[rows][:, None] == ids] = -np.inf
            _merge(best, rows, ids, scores, k)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` highest integer inner products of each query with all other vectors.

    Components count as floor(1024 x).  Ties go to the smaller id; with fewer
    vectors, all are returned.  A vector that is null, or holds a null, NaN or
    infinite component, takes no part, nor does one without an id or of another length than most.
    Equal rows count once.  Columns: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Queries go to all executors in blocks of about 4096, one after the other, so what is sent and kept has a
    fixed size; every task returns at most k candidates for each query of a block, which are written before the next
    block begins.
    """
    spark, folder = vectors.sparkSession, shared_folder(vectors.sparkSession, "nearest")
    usable = lambda df: df.select(F.col(vec_id).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("v")).where(
        F.col(vec_id).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))).distinct()
    usable(vectors).write.parquet(f"{folder}/vectors")
    vectors, queries = spark.read.parquet(f"{folder}/vectors"), usable(queries)
    sizes = vectors.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, vec_id long, score long"
    if not sizes or not sizes["n"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    size = sizes["n"]
    vectors, queries = (df.where(F.size("v") == size) for df in (vectors, queries))
    pivots = np.array([r["v"] for r in vectors.orderBy(F.xxhash64("id")).limit(PIVOTS).collect()])
    blocks = queries.count() // QUERY_BLOCK + 1
    queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).write.partitionBy("block").parquet(f"{folder}/queries")
    queries = spark.read.schema("id long, v array<double>, block long").parquet(f"{folder}/queries")
    for block in range(blocks):
        table = queries.where(F.col("block") == block).select("id", "v").toArrow().combine_chunks()
        shared = spark.sparkContext.broadcast((table.column("id").to_numpy(), _matrix(table.column("v").combine_chunks(), size), pivots))
        vectors.mapInArrow(_searcher(shared, size, k), result).write.parquet(f"{folder}/found/block={block}")
        shared.destroy()
    found = spark.read.schema(result).parquet(f"{folder}/found")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searcher(shared, size: int, k: int):
    def run(batches):
        query_ids, queries, pivots = shared.value
        best = np.full((len(queries), k), np.iinfo(np.int64).max), np.full((len(queries), k), -np.inf)
        for batch in batches:
            if batch.num_rows:
                candidates = _Candidates(batch.column("id").to_numpy(), _matrix(batch.column("v"), size), pivots)
                search_batch(query_ids, queries, candidates, pivots, best, k)
        row, at = np.nonzero(best[1] > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(query_ids[row]), pa.array(best[0][row, at]),
                                          pa.array(best[1][row, at].astype(np.int64))], ["query_id", "vec_id", "score"])

    return run


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
