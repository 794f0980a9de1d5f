import random
import re

import pytest

from billtide.llm import jaccard_join
from billtide.operators.components import components
from billtide.llm.jaccard_join import near_duplicates


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(texts):
    sets = {i: _shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {i: (len(s), top(i)) for i, s in sets.items()}


def _edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.mark.parametrize("light, block", [(16, 256), (2, 4), (1000, 256)])
def test_matches_all_pairs(spark, make_text, monkeypatch, light, block):
    monkeypatch.setattr(jaccard_join, "LIGHT", light)
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rng = random.Random(1)
    base, other, short = make_text(120), make_text(60), make_text(12)
    texts = [None, "", " ", "one", "ONE", "two words", "one two three four", make_text(500), base, base.upper().replace("Ä", "ä")]
    texts += [_edited(rng, base, rng.randrange(5)) for _ in range(60)] + [_edited(rng, other, rng.randrange(3)) for _ in range(12)]
    texts += [_edited(rng, short, 1) for _ in range(15)] + [short + " " + w for w in "a b c".split()] + [short[:-1]]
    texts += [make_text(30) for _ in range(20)] + [base + " " + make_text(25)]
    texts = {3 * i + 5: t for i, t in enumerate(texts)}
    documents = spark.createDataFrame([*texts.items(), (None, base), (5, None)], "doc_id long, text string")
    rows = near_duplicates(documents).collect()
    assert len(rows) == len(texts) + 2
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows if r["doc_id"] is not None} == _expected(texts)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, 7), (3, 9), (9, 3), (9, 12), (50, 12)]
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 3: 3, 9: 3, 12: 3, 50: 3}
