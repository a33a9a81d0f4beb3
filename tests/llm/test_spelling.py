"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from paymart.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(words, min_letters, min_count):
    n = {w: k for w, k in Counter(words).items() if w and len(w) >= min_letters and k >= min_count}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return rows


def test_pairs_of_a_sorted_list():
    chance = random.Random(1)
    entries = sorted({"".join(chance.choice("abé") for _ in range(chance.randrange(5))) for _ in range(90)})
    found = list(spelling.one_edit_apart(entries))
    assert len(found) == len(set(found))
    assert set(found) == {(i, k) for k in range(len(entries)) for i in range(k) if one_edit(entries[i], entries[k])}


def test_variants_match_all_pairs(spark):
    # Made-up words: few letters, so most have many near words; chains of forms, ties, very long words.
    chance = random.Random(2)
    words = ["".join(chance.choice("abc") for _ in range(chance.randrange(1, 8))) for _ in range(4000)]
    words += ["letters"] * 1000 + ["leters"] * 150 + ["lters"] * 20 + ["letterz"] * 3 + [None, ""]
    words += ["x" * 5000 + "a" + "y" * 300] * 12 + ["x" * 5000 + "y" * 300] * 2 + ["x" * 5000 + "b" + "y" * 300] * 12
    table = spark.createDataFrame([(w, 0) for w in words], "word string, n int").repartition(5)
    found = spelling.spelling_variants(table, min_letters=3, min_count=2).collect()
    assert {tuple(r) for r in found} == expected(words, 3, 2) and len(found) == len(expected(words, 3, 2))
    assert {r.word: r.root for r in found}["lters"] == "letters"


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None, 2), (2, "", 3), (3, "12 ... 中文", 4)], "doc_id long, text string, word int")
    assert spelling.corpus_words(docs).isEmpty()
    assert spelling.spelling_variants(spelling.corpus_words(docs)).collect() == []


@pytest.mark.parametrize("text,words", [("Éa ÉTÉ don't", ["Éa", "ÉtÉ", "don", "t"]), ("a_b-C÷", ["a", "b", "c÷"])])
def test_words_keep_accented_capitals(spark, text, words):
    docs = spark.createDataFrame([(None, text)], "doc_id long, text string")
    assert [r.word for r in spelling.corpus_words(docs).collect()] == words
