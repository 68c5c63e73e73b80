"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ticketscope.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(words, shortest=7, least=2, factor=10):
    n = {w: k for w, k in Counter(w for w in words if w is not None and len(w) >= shortest).items() if k >= least}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= factor * n[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.fixture(scope="module")
def occurrences():
    """Made-up words with misspellings, chains of ever rarer forms, anagrams, accents, other scripts and a very long word."""
    rng, words = random.Random(2), []
    for _ in range(60):
        word = "".join(rng.choices("aeioulnrstéñ", k=rng.randint(7, 13)))
        words += [word] * rng.randint(20, 60)
        for _ in range(25):
            at, letter = rng.randrange(len(word)), rng.choice("aeioulnrstx")
            words += [rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])] * rng.randint(1, 3)
    words += ["chained"] * 2000 + ["chainedx"] * 200 + ["chainedxy"] * 20 + ["chainedxyz"] * 2
    words += ["abcdefgh", "hgfedcba", "бвгдежзи", "бвгдежзк", "бвгдежз", "z" * 3000, "z" * 2999] * 2 + ["short"] * 9 + [None, ""]
    return words


@pytest.mark.parametrize("block", [spelling.BLOCK, 40])
def test_variants_match_all_pairs(spark, occurrences, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    table = spark.createDataFrame([(w, i) for i, w in enumerate(occurrences)], "word string, n long").repartition(3)
    found = spelling.spelling_variants(table).collect()
    expected = plain_variants(occurrences)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert ("chainedxyz", "chainedxy", "chained", 2, 1, 20) in expected


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_of_documents(spark, docs, no_docs):
    table = spark.createDataFrame([(1, "Été-ÉTÉ x1Y\n"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.document_words(table).collect()] == [(1, "Été".replace("T", "t")), (1, "ÉtÉ"), (1, "x"), (1, "y")]
    assert spelling.document_words(no_docs).count() == 0
