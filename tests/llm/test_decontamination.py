import re

from billtide.llm import decontamination
from billtide.llm.decontamination import find_passages


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text, items, window):
    words, hit, found = _words(text), set(), set()
    for name, item in items:
        item = _words(item)
        size = min(window, len(item))
        runs = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in runs:
                hit.update(range(i, i + size))
                found.add(name)
    return len(words), sorted(hit), sorted(str(x) for x in found if x is not None)


def _check(spark, texts, items, **options):
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, hits string")
    rows = find_passages(documents, spark.createDataFrame(items, "item_id int, text string"), **options).collect()
    assert len(rows) == len(texts)
    for r in rows:
        hit = [i for s in r["hits"] for i in range(s["first"], s["first"] + s["n"])]
        assert (r["n_words"], hit, r["items"]) == _expected(r["text"], items, options.get("window", 10))


def _case(make_text):
    passage = make_text(30)
    items = [(1, passage), (2, make_text(14)), (3, "Short item"), (4, None), (5, ""), (6, "one"), (7, passage), (None, make_text(12)), (1, "second text")]
    texts = [make_text(50) + " " + passage.upper() + ", " + make_text(9), None, "", " ,; ", "a short, ITEM one", passage,
             " ".join(passage.split()[:9]), " ".join(passage.split()[3:14]) * 3, items[7][1], make_text(3000) + " " + items[1][1], "one", "one"]
    return texts, items


def test_matches_a_plain_scan(spark, make_text):
    _check(spark, *_case(make_text))


def test_blocks_of_items_give_the_same(spark, make_text, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 200)
    _check(spark, *_case(make_text))


def test_empty_tables(spark):
    _check(spark, ["some words"], [])
    _check(spark, [], [(1, "some words")])
