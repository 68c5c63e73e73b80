"""Benchmark passages in documents against a comparison of every window."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.conftest import made_up
from ticketscope.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def plain_passages(rows, items, length=10):
    wanted = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - length + 1) if own else 0):
            wanted.setdefault(tuple(own[i : i + length]), set()).add(str(item) if item is not None else "")
    for doc_id, text, *_ in rows:
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in wanted}:
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in wanted:
                    hit.update(range(i, i + size))
                    found |= wanted[tuple(own[i : i + size])]
        yield doc_id, len(own), len(hit), tuple(sorted(found))


@pytest.mark.parametrize("most", [decontamination.BROADCAST_WINDOWS, 0])
def test_passages_match_every_window(spark, docs, rows, monkeypatch, most):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", most)
    rng = random.Random(12)
    # Made-up items: parts of documents, other texts, short items, repeated ones and odd ones.
    items = [(i, " ".join((rows[i][1] or "").split(" ")[3:30])) for i in range(0, 60, 4)] + [(100 + i, made_up(rng, 40)) for i in range(5)]
    items += [(200, "Only-FOUR invented words"), (201, "Kas"), (202, "kas tas"), (203, ""), (204, None), (None, "é" * 120), (205, items[2][1]), (2, items[0][1]), (2, items[0][1])]
    more = [
        (900, items[1][1].upper().replace(" ", " -- ") + " and only four\ninvented words", *rows[0][2:]),
        (901, "four invented words only " * 3, *rows[0][2:]), (902, " ".join(items[-1][1].split()[:9]), *rows[0][2:]), (903, " ".join(items[-1][1].split()[:10]), *rows[0][2:]),
    ]
    table = docs.union(spark.createDataFrame(more, docs.schema))
    found = decontamination.find_benchmark_passages(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = sorted(plain_passages([*rows, *more], items), key=str)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found), key=str) == expected
    assert sum(e[2] > 0 for e in expected) > 15


def test_empty_tables(spark, docs, no_docs, rows):
    items = spark.createDataFrame([(1, rows[0][1])], "item_id long, text string")
    assert decontamination.find_benchmark_passages(no_docs, items).count() == 0
    found = decontamination.find_benchmark_passages(docs, items.limit(0)).collect()
    assert len(found) == len(rows) and not any(r.n_hit or r["items"] for r in found)
