"""Spelling variants against comparing every word with every other one."""

import random
from collections import Counter

import pytest

from murmur.llm import spelling


def edits(word):
    """All words one letter away, over the letters of the test."""
    letters, cuts = "abné", range(len(word) + 1)
    found = {word[:i] + c + word[i + k:] for i in cuts for c in [*letters, ""] for k in (0, 1) if i + k <= len(word) and (c or k)}
    return found - {word}


def brute_force(words, times):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 7 and n >= 2}
    forms, near = {}, {}
    for word in counts:
        near[word] = edits(word) & counts.keys()
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= times * counts[word] else None
    rows = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, form, root, counts[word], len(near[word]), counts.get(form)))
    return rows


@pytest.mark.parametrize("times", [2, 10])
def test_variants(spark, times):
    draw = random.Random(8)
    bases = ["".join(draw.choices("abné", k=draw.randint(7, 10))) for _ in range(30)] + ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "banabanabana" * 9]
    words = []
    for base in bases:
        for word in [base, *draw.sample(sorted(edits(base)), 12)]:
            words += [word] * draw.choice([1, 2, 2, 3, 5, 40])
            words += [w for w in draw.sample(sorted(edits(word)), 2) for _ in range(2)]
    words += [None, "", "abc", "abc", "aaaaaaa"]
    frame = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    rows = [tuple(r) for r in spelling.variants(frame, times=times).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_force(words, times)


def test_corpus_words_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "Straßen-Über_alles GARDENS, garden's ÉCOLES"), (2, None), (2, "")], "doc_id long, text string")
    assert [r.word for r in spelling.corpus_words(docs).collect()] == ["straßen", "gardens"]
    assert spelling.variants(spelling.corpus_words(docs.limit(0))).count() == 0
