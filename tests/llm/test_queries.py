"""What the queries over a folder of tables return, against plain Python on small tables made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest

from billtide.llm import (byte_dedup, decontamination, jaccard_join, language, packing, quality, similar_vectors,
                          substring_dedup, token_files)

BENCHMARK = [("b1", "What colour is the sky over the harbour on a clear morning in May"), ("a2", "too short"), ("c3", None), ("d4", "?!")]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    some = lambda n, kinds=9 ** 5: " ".join(rng.choice(["Stone", "river", "Äpfel", "été", "light"]) + str(rng.randrange(kinds)) for _ in range(n))
    passage, text = some(60), some(120)
    near = text.split()
    near[60] = "changed"
    leak = f"{some(20)}: {BENCHMARK[0][1].upper()}! {some(9)}"
    plain = [None, "", " \n", "four words are few", "Four WORDS are few", "too  short", passage, f"{some(8)}\n{passage} {some(5)}", text, " ".join(near), leak, *(some(30) for _ in range(25))]
    return {7 * i - 14: t for i, t in enumerate(plain)}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, ["en", "de", None][i % 3], "s", 1) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(BENCHMARK, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, int(i % 2), 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _by_id(rows):
    found = {r["doc_id"]: r for r in rows.collect()}
    assert len(found) == rows.count()
    return found


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _uncovered(items, window, runs):
    gone = {j for i in range(len(items) - window + 1) if runs[tuple(items[i:i + window])] > 1 for j in range(i, i + window)}
    return [x for i, x in enumerate(items) if i not in gone], len(gone)


def test_similar_documents(spark, folder, texts):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", _lower(t))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = _by_id(jaccard_join.similar_documents(spark, folder))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in texts}
    assert len(set(group.values())) < len(texts) - 1


def test_passages_removed(spark, folder, texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    runs = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    raw = {i: (t or "").encode() for i, t in texts.items()}
    byte_runs = Counter(tuple(b[k:k + 200]) for b in raw.values() for k in range(len(b) - 199))
    by_word, by_byte = (_by_id(m.deduplicated_documents(spark, folder)) for m in (substring_dedup, byte_dedup))
    for i in texts:
        kept, gone = _uncovered(words[i], 35, runs)
        assert (by_word[i]["n_words"], by_word[i]["n_removed"], by_word[i]["kept_sha256"]) == (
            len(words[i]), gone, hashlib.sha256(" ".join(kept).encode()).hexdigest())
        kept, gone = _uncovered(raw[i], 200, byte_runs)
        assert (by_byte[i]["n_bytes"], by_byte[i]["n_removed"], by_byte[i]["kept_sha256"]) == (len(raw[i]), gone, hashlib.sha256(bytes(kept)).hexdigest())


def test_benchmark_passages(spark, folder, texts):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(t))
    items = {k: [w[i:i + 10] for i in range(max(len(w) - 9, 1))] for k, t in BENCHMARK if (w := cut(t))}
    got = _by_id(decontamination.contaminated_documents(spark, folder))
    for i, text in texts.items():
        words, hit, found = cut(text), set(), set()
        for item, windows in items.items():
            for w in windows:
                for k in (k for k in range(len(words)) if words[k:k + len(w)] == w):
                    hit |= set(range(k, k + len(w)))
                    found.add(item)
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["n_items"], got[i]["contaminated"], got[i]["items_sha256"]) == (
            len(words), len(hit), len(found), bool(hit), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest())


def test_token_places_and_checksums(spark, folder, texts, tokenizer_dir):
    from tokenizers import Tokenizer

    def checksum(ids):
        return zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))

    ids = lambda name: {i: Tokenizer.from_file(os.path.join(tokenizer_dir, name)).encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts.items()}
    written, start = _by_id(token_files.written_documents(spark, folder)), 0
    for i, own in sorted(ids("byte_bpe_50k.json").items()):
        assert (written[i]["start"], written[i]["n_tokens"], written[i]["ids_crc32"]) == (start, len(own), checksum(own))
        start += len(own)
    wanted, seen = ids("word_bpe_49k.json"), Counter()
    for r in packing.packed_documents(spark, folder).collect():
        own = wanted[r["doc_id"]]
        assert r["doc_tokens"] == len(own) and r["ids_crc32"] == checksum(own[r["start"]:r["start"] + r["length"]])
        seen[r["doc_id"]] += r["length"]
    assert seen == {i: len(own) for i, own in wanted.items()}


def test_nearest_vectors(spark, tmp_path):
    rng = random.Random(2)
    vectors = {i: [rng.uniform(-1, 1) for _ in range(6)] for i in range(300)} | {301: None, 302: [float("nan")] * 6, 400: [0.5] * 6, 401: [0.5] * 6}
    spark.createDataFrame([*vectors.items()], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    stored = {r["vec_id"]: [int(1024 * x // 1) for x in r["embedding"]] for r in spark.read.parquet(f"{tmp_path}/embeddings.parquet").collect() if r["vec_id"] not in (301, 302)}
    want = {(q, rank + 1, v, -s) for q in stored if q % 100 == 0
            for rank, (s, v) in enumerate(sorted((-sum(a * b for a, b in zip(stored[q], stored[v])), v) for v in stored if v != q)[:10])}
    assert {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in similar_vectors.nearest_vectors(spark, str(tmp_path)).collect()} == want


def test_held_out_documents(spark, folder, texts):
    scored, named = _by_id(quality.scored_documents(spark, folder)), _by_id(language.identified_documents(spark, folder))
    for i, text in texts.items():
        fold = zlib.crc32(str(i).encode())
        assert scored[i]["held_out"] == (fold % 5 == 0) and 0 <= scored[i]["score"] <= 1 and scored[i]["predicted"] == int(scored[i]["score"] >= 0.3)
        assert named[i]["held_out"] == (fold % 3 == 1) and 0 <= named[i]["score"] <= 1
        assert named[i]["lang_pred"] in (("en", "de") if re.search(r"[^\W\d_]", text or "") else ("und",))
