import re
from collections import Counter

import numpy as np
import pytest

from billtide.llm.substring_dedup import COVERS, cover_for, remove_repeated_passages


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("window", [4, 12, 35])
def test_matches_a_plain_scan(spark, make_text, window):
    passage = make_text(90)
    texts = [make_text(60) + "\n" + passage, None, "", " \t", passage + "  " + make_text(7), make_text(300), passage, passage, "a a a " * 20,
             " ".join(passage.split()[20:20 + window]), " ".join(passage.split()[50:49 + window]), make_text(5), "é ü", *(make_text(40, 3) for _ in range(60))]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    runs = Counter(tuple(w[i:i + window]) for w in map(_words, texts) for i in range(len(w) - window + 1))
    rows = remove_repeated_passages(documents, window).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = _words(texts[r["doc_id"]])
        gone = {j for i in range(len(words) - window + 1) if runs[tuple(words[i:i + window])] > 1 for j in range(i, i + window)}
        assert (r["n_words"], r["n_removed"], r["text"]) == (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))


def test_covers_hold_every_difference():
    for period, places in COVERS.items():
        assert {(a - b) % period for a in places for b in places} == set(range(period))
    assert cover_for(35)[0] == 21


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
