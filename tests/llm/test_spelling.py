"""Spelling variants against comparing all words with all, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ratingflow.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :] and len(a) == len(b)


def plain_variants(words, least_length=7, ratio=10):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= least_length and n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


@pytest.mark.parametrize("rotated_length", [128, 9, 7])
def test_variants_equal_those_of_all_pairs(spark, rotated_length):
    rng = random.Random(6)
    words = [None, None, "", "short"]
    for base, n in (("aabbaabb", 2000), ("àéîöùçñ", 150), ("letters", 40), ("bbbbbbbbb", 30)):
        words += [base] * n
        for _ in range(60):
            word = list(base)
            for _ in range(rng.randint(1, 2)):
                at = rng.randrange(len(word))
                word[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "é"])
            words += ["".join(word)] * rng.choice([1, 2, 2, 4, 20])
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    got = [tuple(r) for r in spelling.spelling_variants(rows, rotated_length=rotated_length).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_variants(words)


def test_very_long_words(spark):
    long_word = "ab" * 20_000
    words = [long_word] * 30 + [long_word[:999] + "x" + long_word[999:]] * 3 + [long_word[1:]] * 2 + ["z" * 128] * 2 + ["z" * 129] * 20
    got = {tuple(r) for r in spelling.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == plain_variants(words)


def test_forms_lead_to_a_root(spark):
    words = ["wordone"] * 2 + ["wordones"] * 20 + ["wordonest"] * 200 + ["wordonesty"] * 2000
    got = {r["word"]: (r["form"], r["root"]) for r in spelling.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got["wordone"] == ("wordones", "wordonesty") and got["wordonesty"] == (None, "wordonesty")


def test_letter_runs_and_no_words(spark):
    docs = spark.createDataFrame([(1, "Été ÉTÉSSSS x-Abcdefg1abcdefgh\nßßßßßßß", 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, word int")
    runs = spelling.letter_runs(docs, "doc_id", "text", 7)
    assert {tuple(r) for r in runs.collect()} == {(1, "abcdefg"), (1, "abcdefgh"), (1, "ßßßßßßß"), (1, "ÉtÉssss")}
    assert spelling.spelling_variants(runs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="ratio"):
        spelling.spelling_variants(runs, ratio=1)
