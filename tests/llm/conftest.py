"""Small document tables with odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, score string"


def made_up(rng: random.Random, words: int) -> str:
    parts = [rng.choice("ka lo mi tera subo fen dri pola".split()) + rng.choice("s n ta ru".split()) for _ in range(words)]
    return " ".join(w + ("." if rng.random() < 0.1 else "") for w in parts)


@pytest.fixture(scope="session")
def rows():
    """Ordinary texts, exact and near copies, shared passages, repeated rows, nulls, blanks and a very long text."""
    rng = random.Random(5)
    texts = [made_up(rng, rng.randint(5, 200)) for _ in range(60)]
    texts += [texts[3], texts[3], texts[4] + " end", "x" + texts[5][1:], texts[6][:300] + texts[7][:300]]
    texts += ["", " \n\t ", None, "a", "é" * 120, "z" * 300, made_up(rng, 9000)]
    found = [(i, t, "en", ["src0", "src0", "src1", None][i % 4], None if t is None else len(t), i, "extra") for i, t in enumerate(texts)]
    return [*found, found[10], (None, "no id here at all", None, None, 17, 0, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
