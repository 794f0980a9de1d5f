import random

import numpy as np
import pyarrow as pa

from billtide.llm import language, quality


def test_quality_learns_to_tell_repetition(spark, make_text):
    rng = random.Random(5)
    junk = lambda: " ".join(w for w in make_text(12).split() for _ in range(rng.randrange(5, 15)))
    texts = [(i, make_text(rng.randrange(20, 300)) if i % 2 else junk()) for i in range(400)]
    documents = spark.createDataFrame([*texts, (1000, None), (1001, ""), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (2000, 0), (5, None)], "doc_id long, quality int")
    rows = quality.score_documents(documents, quality.train(documents, labels)).collect()
    assert len(rows) == 403 and all(0 <= r["score"] <= 1 for r in rows)
    held_out = [r for r in rows if r["doc_id"] is not None and 300 <= r["doc_id"] < 400]
    assert np.mean([(r["score"] >= 0.5) == r["doc_id"] % 2 for r in held_out]) > 0.95
    assert quality.train(documents, labels.limit(0)) is None


def test_language_mixtures(spark):
    # Made-up prose from the syllables of two invented languages.
    rng = random.Random(2)
    make = lambda parts, n: " ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 4))) for _ in range(n))
    one, two = ["ka", "lo", "mi", "re"], ["sch", "ung", "ver", "ein"]
    documents = spark.createDataFrame([(make(one, 80), "aa") for _ in range(40)] + [(make(two, 80), "bb") for _ in range(40)] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = language.train(documents)
    assert model[0] == ["aa", "bb"]
    texts = [make(one, 50), make(two, 50), make(one, 300) + " " + make(two, 100), None, "", "12 34 !"]
    rows = language.identify(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string"), model).orderBy("id").collect()
    assert [r["lang_pred"] for r in rows] == ["aa", "bb", "aa", "und", "und", "und"]
    assert set(rows[2]["shares"]) == {"aa", "bb"} and set(rows[0]["shares"]) == {"aa"} and rows[3]["score"] == 0
    assert language.language_shares(pa.array(["ka"]), model[1]).shape == (1, 2)


def test_a_text_can_mix_all_languages(spark):
    # Made-up prose from the syllables of five invented languages.
    rng = random.Random(3)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ver"], "cc": ["zy", "wex", "jop"], "dd": ["thr", "eau", "gni"], "ee": ["bub", "fiff", "dod"]}
    make = lambda lang, n: " ".join("".join(rng.choice(parts[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))
    model = language.train(spark.createDataFrame([(make(k, 80), k) for k in parts for _ in range(20)], "text string, lang string"))
    texts = [" ".join(make(k, 150) for k in list(parts)[:n]) for n in range(1, 6)]
    rows = language.identify(spark.createDataFrame(list(enumerate(texts, 1)), "n int, text string"), model).collect()
    assert {r["n"]: set(r["shares"]) for r in rows} == {n: set(list(parts)[:n]) for n in range(1, 6)}
    assert all(abs(r["score"] - 1 / r["n"]) < 0.1 for r in rows)
