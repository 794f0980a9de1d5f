import re
from collections import Counter

import pytest

from billtide.llm.collocations import collocations


def _expected(documents, longest, min_count, top):
    """The same report by counting every phrase of every length on its own."""
    counts, totals = Counter(), Counter()
    for text, lang in documents:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
    rows = []
    for (lang, *words), a in candidates.items():
        if any(q[0] == lang and len(q) - 1 > len(words) and 100 * b >= 50 * a and inside(words, list(q[1:])) for q, b in candidates.items()):
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((10 ** 6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        rows.append((lang, -score, -a, " ".join(words).encode(), left, right))
    found, places = set(), Counter()
    for lang, score, a, phrase, left, right in sorted(rows):
        places[lang] += 1
        if places[lang] <= top:
            found.add((lang, places[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return found


@pytest.mark.parametrize(("longest", "min_count", "top"), [(3, 10, 2000), (4, 3, 25), (2, 1, 7)])
def test_matches_counting_every_phrase(spark, make_text, longest, min_count, top):
    passage = "New York City. the\tlast  of, the\nlast of the LAST of the last ÄPFEL"
    rows = [(f"{make_text(40, 3)}, {make_text(9, 2)}", ["en", "de", None][i % 3]) for i in range(60)]
    rows += [(passage, "en")] * 12 + [(None, "en"), ("", "fr"), (" \t.,", None), ("a " * 300, "en"), ("one", "es")]
    documents = spark.createDataFrame([(*r, "own", 1) for r in rows], "text string, lang string, phrase string, rank int").repartition(5)
    got = [tuple(r) for r in collocations(documents, longest, min_count, top).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(rows, longest, min_count, top)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
