import hashlib
import random

import pytest

from billtide.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, copy string, leaf string, row int"


def _hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(*fields):
    return _hash(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def _tree(nodes):
    """The root, and for each node the siblings on its way there: what stands before and after it."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            run = place - place % 16
            path.append(("".join(nodes[run:place]), "".join(nodes[place + 1:run + 16])))
        nodes, places = [_hash(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)], [p // 16 for p in places]
    return nodes[0], paths


def _expected(rows):
    trees = {}
    for doc_id, source, lang, n_chars, text, copy, *_ in rows:
        trees.setdefault(source, []).append((doc_id is not None, doc_id or 0, _leaf(doc_id, source, lang, n_chars, text),
                                             _leaf(doc_id, source, lang, n_chars, copy), doc_id))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    lower = {s: _tree([leaf for _, _, leaf, _, _ in sorted(trees[s])]) for s in order}
    root, upper = _tree([lower[s][0] for s in order])
    for s, over in zip(order, upper):
        for (_, _, leaf, digest, doc_id), path in zip(sorted(trees[s]), lower[s][1]):
            for before, after in path + over:
                digest = _hash(before, digest, after)
            yield doc_id, leaf, lower[s][0], root, _hash(*(b + a for b, a in path + over)), digest, digest == root


@pytest.mark.parametrize("bits", [2, 5, 14])
def test_matches_whole_trees_in_memory(spark, monkeypatch, bits):
    monkeypatch.setattr(manifest, "BLOCK_BITS", bits)
    rng = random.Random(bits)
    sources = [None, "", "-", "é", "Z", "a", *(f"s{i}" for i in range(30))] + ["hot"] * 20
    rows = [(i, rng.choice(sources), rng.choice([None, "en", ""]), rng.choice([None, 5]), t := rng.choice([None, "", f"Text {i} ü"]),
             t if i % 3 else (t or "").lower(), "own", 1) for i in rng.sample(range(-10 ** 6, 10 ** 6), 700)]
    rows += [(None, "hot", None, None, "no id", "no id", "own", 1)] * 2 + [(7, "hot", "en", 1, "Twice", "twice", "own", 1)] * 3 + [(7, "hot", "en", 1, "Other", "Other", None, None)]
    got = manifest.verify_documents(spark.createDataFrame(rows, SCHEMA).repartition(7), "copy")
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(_expected(rows), key=key)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None, "", None, None)]])
def test_tiny_tables(spark, rows):
    got = manifest.verify_documents(spark.createDataFrame(rows, SCHEMA), "copy").collect()
    assert [tuple(r) for r in got] == list(_expected(rows) if rows else [])
