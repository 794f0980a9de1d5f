import os
import zlib

import numpy as np
import pytest

from billtide.llm.packing import best_fit, cut_pieces, pack
from billtide.llm.token_files import KeyIndex, read_documents, write_token_files

ODD = ["a  b   c\n\n x   y é à  ", None, "", "   ", "don't <|endoftext|> 12 345", "a.<|endoftext|>b<|im_start|> c", "x\t y\r\n z", "日本 語 text", "à  à", "same", "same"]


def _ids(path, text):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("window", [8, 4096])
def test_packing_round_trip(spark, make_text, tokenizer_dir, window):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    texts = [*ODD, make_text(3000), *(make_text(n) for n in range(1, 60))]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack(cut_pieces(documents, path, window), 2, window).collect()
    got, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r["start"]):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] and len(got.setdefault(r["doc_id"], [])) == r["start"]
        got[r["doc_id"]] += ids
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert got == {i: _ids(path, t) for i, t in enumerate(texts)}
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= window
    assert len(sequences) <= sum(map(len, got.values())) / window * 1.1 + 3


def test_best_fit_takes_the_tightest_sequence():
    lengths = [9, 7, 5, 3, 1, 1]
    sequences, offsets = best_fit(lengths, 10)
    assert sequences == [0, 1, 2, 1, 0, 2] and offsets == [0, 0, 0, 7, 9, 5]


def test_token_files_round_trip(spark, make_text, tokenizer_dir, tmp_path):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    texts = {5 * i - 40: t for i, t in enumerate([*ODD, *(make_text(n) for n in range(200))])}
    rows = [*texts.items(), (-40, ODD[0]), (None, "no key")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    write_token_files(documents, str(tmp_path / "ids"), path)
    start = len(_ids(path, "no key"))
    found = read_documents(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in found] == sorted(texts)
    for r in found:
        ids = np.array(_ids(path, texts[r["doc_id"]]) * (2 if r["doc_id"] == -40 else 1), "<u4")
        assert (r["start"], r["n_tokens"], zlib.crc32(r["ids"])) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    some = read_documents(spark, str(tmp_path / "ids"), [-40, 0, 1, 10 ** 9]).collect()
    assert sorted(r["doc_id"] for r in some) == [-40, 0]


def test_empty_tables(spark, tokenizer_dir, tmp_path):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    documents = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(documents, str(tmp_path / "ids"), path)
    assert read_documents(spark, str(tmp_path / "ids")).count() == 0
    assert pack(cut_pieces(documents, path), 1).count() == 0


def test_index_knows_strangers():
    keys = np.arange(-50_000, 50_000, 7)
    index = KeyIndex.build(keys, np.stack([np.arange(len(keys)), keys], 1))
    assert (index.look_up(keys)[:, 1] == keys).all()
    assert (index.look_up(keys + 1)[:, 0] >= 0).mean() < 0.001
