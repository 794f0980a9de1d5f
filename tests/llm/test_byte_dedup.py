import random
from collections import Counter

import numpy as np
import pytest

from billtide.llm import byte_dedup


def _covered(texts, window):
    """Positions of each text inside any window that occurs more than once, by counting every window."""
    runs = Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
    return [{j for i in range(len(t) - window + 1) if runs[t[i:i + window]] > 1 for j in range(i, i + window)} for t in texts]


def test_index_finds_every_long_match():
    rng = random.Random(3)
    for window in (1, 2, 7, 20) * 25:
        blocks = [bytes(rng.choice(b"ab\x00\xff") for _ in range(rng.randrange(1, 50))) for _ in range(3)]
        texts = sorted({b"".join(rng.choices(blocks, k=rng.randrange(1, 4)))[rng.randrange(3):] or b"a" for _ in range(8)})
        copies = np.array([rng.choice([1, 1, 2, 5]) for _ in texts])
        offsets = np.append(0, np.cumsum([len(t) for t in texts]))
        got = [set() for _ in texts]
        for text, start, end in zip(*byte_dedup.repeated_parts(np.frombuffer(b"".join(texts), np.uint8), offsets, copies, window)):
            got[text] |= set(range(start, end))
        every = [t for t, n in zip(texts, copies) for _ in range(n)]
        assert got == [_covered(every, window)[every.index(t)] for t in texts]


@pytest.mark.parametrize(("window", "crowded", "slice_bytes"), [(200, 10_000, 1 << 16), (40, 3, 100), (200, 0, 500)])
def test_matches_a_plain_scan(spark, make_text, monkeypatch, window, crowded, slice_bytes):
    monkeypatch.setattr(byte_dedup, "SLICE_BYTES", slice_bytes)
    passage, line = make_text(60), "All rights reserved. " * 3
    texts = [make_text(50) + passage, None, "", " ", passage + make_text(7), make_text(400), passage, passage, "a" * 900, "é" * 150, "xé" * 200,
             passage[20:20 + window], passage[50:49 + window], *(make_text(9) + line + passage[:150] + make_text(9) for _ in range(12)),
             *(make_text(40, 3) for _ in range(40))]
    documents = spark.createDataFrame([(i, t, "own", "x") for i, t in enumerate(texts)], "doc_id long, text string, n_spans string, anchor string")
    raw = [(t or "").encode() for t in texts]
    gone = _covered(raw, window)
    rows = byte_dedup.remove_repeated_bytes(documents, window, 32, crowded=crowded).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for r in rows:
        text, out = raw[r["doc_id"]], gone[r["doc_id"]]
        assert (r["n_bytes"], r["n_removed"], r["anchor"]) == (len(text), len(out), "x")
        assert r["n_spans"] == sum(i - 1 not in out for i in out)
        assert bytes(r["text"]) == bytes(c for i, c in enumerate(text) if i not in out)


def test_empty_table(spark):
    assert byte_dedup.remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
