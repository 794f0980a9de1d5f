import math
import random

import pytest

from billtide.llm import similar_vectors
from billtide.llm.similar_vectors import nearest


def _expected(rows, queries, k):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in queries:
        if q in whole:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("block", [5, 4096])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(similar_vectors, "QUERY_BLOCK", block)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, [c + rng.gauss(0, 0.1) for c in rng.choice(centres)]) for i in range(1500)]
    rows += [(2000 + i, rows[0][1]) for i in range(20)]
    rows += [(3000, None), (3100, [None] * 8), (3200, [math.nan] * 8), (3300, [math.inf] * 8), (None, [0.0] * 8), rows[5]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    exact = [(r["vec_id"], r["embedding"]) for r in vectors.collect()]
    got = nearest(vectors, vectors.where("vec_id % 100 = 0"))
    assert sorted(map(tuple, got.collect())) == _expected(exact, range(0, 4000, 100), 10)


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.5, -1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest(vectors, vectors.where("vec_id = 0")).collect()] == [(0, 1, 1, 512 * 1024 - 2048 * 1024)]
    assert nearest(vectors, vectors.limit(0)).count() == 0
    assert nearest(vectors.limit(0), vectors).count() == 0
