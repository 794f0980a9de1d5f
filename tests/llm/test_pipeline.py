import random

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars long, score string, hits string, n_removed string"


def _documents(rng, make_text):
    """Documents made up for the test: by id, the text and whether it should stay."""
    junk = lambda: " ".join(w for w in make_text(12).split() for _ in range(rng.randrange(5, 15)))
    docs = {i: (make_text(rng.randrange(40, 200), 10 ** 6), True) for i in range(300)}
    docs |= {i: (junk(), False) for i in range(300, 500)}
    passage = make_text(30, 10 ** 6)
    near = docs[3][0].split()
    near[7] = "changed"
    docs |= {600: (docs[2][0], False), 601: (" ".join(near), False), 602: (f"{make_text(50, 10 ** 6)} {passage} {make_text(50, 10 ** 6)}", False)}
    lines = "\n".join(make_text(12, 10 ** 6) for _ in range(3))
    docs |= {700: (f"{make_text(60, 10 ** 6)}\n{lines}", True), 701: (f"{lines}\n{make_text(60, 10 ** 6)}", True)}
    return docs, passage, lines


def _write(spark, folder, documents, labels, items):
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, make_text, tmp_path):
    docs, passage, lines = _documents(random.Random(4), make_text)
    row = lambda i, text: (i, text, None, None if text is None else len(text), "own score", "own hits", "own count")
    odd = [row(None, docs[4][0]), row(None, None), row(800, None), row(801, ""), row(802, " \n ")]
    folder = str(tmp_path / "in")
    _write(spark, folder, [row(i, t) for i, (t, _) in docs.items()] + odd, [(i, int(i < 300)) for i in range(500)] + [(None, 1), (5, None)],
           [(1, passage), (2, None), (None, "")])

    now = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, now, folder).write.parquet(str(tmp_path / str(number)))
        left = spark.read.parquet(str(tmp_path / str(number)))
        assert left.dtypes == now.dtypes
        now = left
    kept = {r["doc_id"]: r for r in now.where("doc_id is not null").collect()}
    clean, bad = ({i for i, (_, stays) in docs.items() if stays == kind} for kind in (True, False))
    assert len(clean - set(kept)) <= 3 and len(bad & set(kept)) <= 3 and not {600, 601, 602} & set(kept)
    assert {(r["score"], r["hits"], r["n_removed"]) for r in kept.values()} == {("own score", "own hits", "own count")}
    assert lines in kept[700]["text"] and lines not in kept[701]["text"]
    assert all(r["n_chars"] == len(r["text"]) for r in kept.values() if r["text"] is not None)

    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in packed if r["doc_id"] is not None} == set(kept)
    assert all(len(np.frombuffer(r["ids"], "<u4")) == r["length"] for r in packed)


@pytest.mark.parametrize("rows", [[], [(1, "some words", "en", 10, None, None, None)]])
def test_empty_tables(spark, tmp_path, rows):
    _write(spark, str(tmp_path), rows, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(rows)
