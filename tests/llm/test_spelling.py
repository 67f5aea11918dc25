"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

from riskframe.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_variants_equal_all_pairs(spark):
    rng = random.Random(5)
    counts = {"".join(rng.choice("aéb") for _ in range(rng.randint(5, 8))): rng.choice([4, 5, 6, 30, 31, 200, 1100]) for _ in range(300)}
    words = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,)], "word string")
    kept = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: [x for x in kept if one_edit(w, x)] for w in kept}
    form = {}
    for w in kept:
        best = min(near[w], key=lambda x: (-kept[x], x), default=None)
        form[w] = best if best and kept[best] >= 5 * kept[w] else None
    expected = []
    for w in kept:
        root = w
        while form[root]:
            root = form[root]
        expected.append((w, form[w], root, kept[w], len(near[w]), kept.get(form[w])))
    got = [tuple(r) for r in spelling.spelling_variants(words).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert any(form[form[w]] for w in kept if form[w])


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Été, ABC-d1e_f\nÀB", 7), (2, None, 7), (3, "", 7), (4, "12 ?", 7)],
                                 "doc_id long, text string, word int")
    rows = [tuple(r) for r in spelling.words_of(docs).collect()]
    assert sorted(rows) == sorted((1, w) for w in ["Été", "abc", "d", "e", "f", "Àb"])
    assert spelling.spelling_variants(spelling.words_of(docs)).collect() == []
