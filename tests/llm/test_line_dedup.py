import pytest

from billtide.llm.line_dedup import delete_repeated_lines


def _expected(rows, size):
    """Each text without later copies, by comparing all runs of lines."""
    runs, gone = {}, {}
    for key, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        lines = [(i, x.strip()) for i, x in enumerate((text or "").split("\n")) if x.strip()]
        for k in range(len(lines) - size + 1):
            run = tuple(x for _, x in lines[k:k + size])
            if run in runs:
                gone.setdefault((key, text), set()).update(range(lines[k][0], lines[k + size - 1][0] + 1))
            runs.setdefault(run, key)
    return {r: r[1] and "\n".join(x for i, x in enumerate(r[1].split("\n")) if i not in gone.get(r, ())) for r in rows}


@pytest.mark.parametrize("size", [1, 2, 3, 5])
def test_matches_a_plain_scan(spark, size):
    rows = [(1, "a\nb\nc\nd\ne\nf"), (2, "x\nb\nc\n\n d \ny"), (3, None), (4, ""), (5, "a\na\na\na"), (6, "q\na\nb\nc\nd\ne\nf\nz"),
            (7, "a\nb\nc\nd\ne\nf"), (7, "a\nb\nc\nd\ne\nf"), (8, "\n\n"), (None, "d\ne"), (9, "c\nd\ne\nb\nc"), (10, "one")]
    documents = spark.createDataFrame([(k, t, 1, 1) for k, t in rows], "doc_id long, text string, n_removed int, copied int")
    got = delete_repeated_lines(documents, size).collect()
    want = _expected(rows, size)
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in got) == sorted((str(k), str(want[k, t])) for k, t in rows)


def test_a_long_line_is_a_run_by_itself(spark, make_text):
    long, short, unspaced = make_text(50), make_text(49), "".join(chr(0x4E00 + i) for i in range(150))
    gaps = "a" + " " * 200 + "b"
    rows = [(1, f"a\n{long}\nb"), (2, f"c\n {long}\nd"), (3, long), (4, f"e\n{short}\nf"), (5, f"g\n{short}\nh"),
            (6, f"i\n{unspaced}\nj"), (7, f"k\n{unspaced}\nl"), (8, f"m\n{gaps}\nn"), (9, f"o\n{gaps}\np")]
    got = delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["text"], r["n_removed"]) for r in got} == {k: (t, 0) for k, t in rows} | {
        2: ("c\nd", 1), 3: ("", 1), 7: ("k\nl", 1)}


def test_long_copies_and_lines_that_repeat_many_times(spark):
    long = "\n".join(f"line {i}\n" * (i % 3 + 1) for i in range(90))
    rows = [(1, long), (2, "start\n" + long + "\nend"), (3, "same\n" * 300), (4, long[200:]), (5, "x\n" + "same\n" * 9 + "y"), (5, "x\n" + "same\n" * 9 + "y")]
    got = delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = _expected(rows, 2)
    assert sorted((r["doc_id"], r["text"]) for r in got) == sorted((k, want[k, t]) for k, t in rows)


def test_empty_table(spark):
    assert delete_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
