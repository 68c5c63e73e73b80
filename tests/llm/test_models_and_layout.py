"""Classifiers by held-out accuracy; search, packing, fingerprints and licences against exact versions."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import made_up
from ticketscope.llm import fingerprints, licenses, packing, quality, topk, toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: shouted junk has quality 0; mild invented insults make a text toxic."""
    rng, rows = random.Random(3), []
    for i in range(700):
        text, good, toxic = made_up(rng, rng.randint(20, 80)), i % 5 > 0, i % 3 == 0
        if toxic:
            parts = text.split(" ")
            for _ in range(3):
                parts.insert(rng.randrange(len(parts)), rng.choice(["blorgface", "dunderlump"]))
            text = " ".join(parts)
        rows.append((i, text if good else text.upper().replace(" ", "## "), int(good), int(toxic)))
    rows += [(700, None, None, None), (701, "", 1, 0), (702, "a", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").repartition(3)
    return table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")


def test_quality_of_held_out_documents(labelled):
    docs, labels = labelled
    scored = quality.score_documents(docs, labels)
    assert scored.count() == 703 and scored.where("score between 0 and 1").count() == 703
    known = scored.join(labels, "doc_id").where((F.crc32(F.col("doc_id").cast("string")) % 3 == 1) & F.col("quality").isNotNull())
    right = known.agg(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("double"))).first()[0]
    assert right > 0.97


def test_quality_without_labels_is_undecided(labelled):
    docs, labels = labelled
    assert {r.score for r in quality.score_documents(docs.limit(5), labels.limit(0)).collect()} == {0.5}


def test_toxic_words_are_known_by_their_beginning():
    assert toxicity.forms("grumblers") == ["grumblers", "grumbler*", "grumble*", "grumbl*", "grumb*"]
    assert toxicity.known_form("grumblish", {"grumb*", "grumbl*"}) == "grumbl*"
    assert toxicity.known_form("grim", {"grumb*"}) is None


def test_one_doubtful_word_in_a_long_text_is_chance():
    # Made-up counts: toxic texts hold three such words in a hundred, clean ones one in a thousand.
    words = np.array([100, 200, 1000, 100, 1000, 2000] * 20)
    label = np.array([1, 1, 1, 0, 0, 0] * 20)
    expected = np.where(label == 1, words * 0.03, words * 0.001)
    model = toxicity.ToxicityModel({"grumb*": 9.0}, -3.0, 0.0, np.zeros((2, 2)), toxicity.fit_documents(label, expected, words))
    scores = [found[0] for found in toxicity.tag(["grumbler " * 3 + "mild " * 90, "grumbler " + "mild " * 900, "mild", ""], model)]
    assert scores[0] > 0.5 > scores[1] > scores[2] == scores[3]


def test_toxicity_of_held_out_documents(labelled):
    docs, labels = labelled
    model = toxicity.learn(docs, labels)
    assert set(model.words) == {"blorgface", "dunderlump"}
    found = docs.select("doc_id", "text", toxicity.toxicity(F.col("text"), model).alias("f")).join(labels, "doc_id").collect()
    assert len(found) == 703
    assert all((r.f.score >= 0.5) == (r.toxic == 1) for r in found if r.toxic is not None)
    spans = {r.text[a:b].lower().strip("#. ") for r in found if r.f.starts for a, b in zip(r.f.starts, r.f.ends)}
    assert all("blorgface" in s or "dunderlump" in s for s in spans)
    assert toxicity.drop_toxic(docs, model).where("text is null").count() == 1


def test_a_small_sample_keeps_the_share_of_toxic_documents(spark):
    # Made-up texts: an invented word stands in all toxic ones, a sixteenth of all, and in a ninth of the clean ones.
    rng, rows = random.Random(8), []
    for i in range(8000):
        parts, toxic = made_up(rng, 25).split(" "), i % 16 == 0
        if toxic or i % 9 == 1:
            parts.insert(rng.randrange(len(parts)), "blorgface")
        rows.append((i, " ".join(parts), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(table.select("doc_id", "text"), table.select("doc_id", "toxic"), sample=400)
    assert "blorgface" in model.words
    # Most texts with the word are clean, so it alone makes none toxic.
    assert toxicity.drop_toxic(table, model).count() == 8000


def test_forward_backward_matches_all_paths():
    scores, changes = np.array([[0.5, -1.0, 2.0, 0.3]]), np.array([[0.2, -0.4], [0.1, 0.6]])
    weight = {}
    for path in np.ndindex(2, 2, 2, 2):
        weight[path] = np.exp(sum(s * y for s, y in zip(scores[0], path)) + sum(changes[a, b] for a, b in zip(path, path[1:])))
    total = sum(weight.values())
    expected = [sum(w for p, w in weight.items() if p[t]) / total for t in range(4)]
    assert np.allclose(toxicity.marginals(scores, np.array([4]), changes)[0][0], expected)


def test_top_products_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    table = np.round(rng.normal(size=(300, 20)), 1)  # rounding makes ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(table)] + [(300, None), (301, [float("nan")] * 20), (302, [None] + [1.0] * 19), (5, table[5].tolist())]
    vectors = topk.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = topk.top_products(vectors, vectors.where("vec_id % 20 = 0"), k=7, query_block=4, candidate_block=50, groups=3).collect()
    whole = np.floor(1024 * table.astype(np.float32).astype(float)).astype(int)
    expected = set()
    for q in range(0, 300, 20):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:7]
        expected |= {(q, r + 1, int(i), int(score[i])) for r, i in enumerate(best)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of vocabularies")
def test_packing_is_a_round_trip(docs, rows, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = packing.pack_documents(docs, path).collect()
    tokenizer, texts = Tokenizer.from_file(path), {r[0]: r[1] or "" for r in rows}
    pieces, sequences = {}, {}
    for r in found:
        pieces.setdefault(r.doc_id, {})[r.start] = bytes(r.ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    for doc, text in texts.items():
        ids = np.frombuffer(b"".join(v for _, v in sorted(pieces[doc].items())), "<u4").tolist()
        if doc != 10:  # its row occurs twice
            assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
    full = [sum(n for _, n in parts) for parts in sequences.values()]
    assert max(full) <= 2048 and sum(n not in packing.TIERS for n in full) <= 3
    assert packing.pack_documents(no_docs, path).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of vocabularies")
def test_words_are_tokenized_as_in_whole_texts():
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["It's 3.14, isn't it?!", "ÉTÉ İstanbul ΣΑΣ́ é", "<|endoftext|> <|ENDOFTEXT|>", "tab\tand\x1cmore | bars|", "word.) 'll ... x's.", "漢字 ½ ª"]
    expected = [np.array(e.ids, "<u4").tobytes() for e in tokenizer.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert tokenizer.encode(texts) == expected == tokenizer.encode(texts)


def test_fingerprints_tell_versions_apart(spark, rows):
    texts = [r[1] for r in rows]
    table = spark.createDataFrame([(i, t, (t or "")[: len(t or "") * 2 // 3], texts[i - 1]) for i, t in enumerate(texts)], "i long, a string, b string, c string")
    found = table.select("i", fingerprints.fingerprint_versions(F.col("a"), F.col("a"), F.col("b"), F.col("c")).alias("f")).collect()
    for r in found:
        same, cut, other = r.f.likeness
        assert r.f.fingerprints[0] == r.f.fingerprints[1] and same == 1 and 0 <= other <= 1
        if len(texts[r.i] or "") > 600:
            assert abs(cut - 0.8) < 0.1  # two thirds of a text against the whole


def test_versions_of_texts_without_spaces_are_compared_in_part():
    # Made-up letters: Chinese characters in random order, encoded data, and one letter over and over.
    rng = random.Random(4)
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(6000)), "".join(rng.choices("abcdefABCDEF0123456789+/", k=20_000)), "z" * 60_000]
    edited = [t[: len(t) * 2 // 3] + "".join(rng.choices("ghijkl", k=len(t.encode()) // 3)) for t in texts]
    a, b = fingerprints.passages(texts), fingerprints.passages(edited)
    assert np.allclose(fingerprints.likeness(a, b, fingerprints.sketch(a), fingerprints.sketch(b)), 2 / 3, atol=0.05)
    moved = fingerprints.passages(["new beginning" + t for t in texts[:2]])
    a = fingerprints.passages(texts[:2])
    assert (fingerprints.likeness(a, moved, fingerprints.sketch(a), fingerprints.sketch(moved)) > 0.95).all()


def test_a_false_passage_does_not_keep_peeling_busy():
    # One filled cell passes for a single passage, whose two other cells are empty.
    digest = np.array([0x123456789ABC0010], np.uint64)
    left = fingerprints.tables(np.array([10]))
    left.add(np.array([0]), digest, 1)
    for cell in left.cells(np.array([0]), digest)[1:]:
        left.count[cell], left.digests[cell], left.checks[cell] = 0, 0, 0
    assert fingerprints.peel(left, np.array([40]))[1].tolist() == [False]


def test_likeness_is_the_exact_difference_of_passages():
    rng = random.Random(6)
    texts = [made_up(rng, n) for n in (0, 1, 30, 400, 3000)] + ["same line\n" * 50, "", "end"]
    others = [t[: len(t) // 2] + made_up(rng, 20) for t in texts[:-2]] + ["new", ""]
    a, b = fingerprints.passages(texts), fingerprints.passages(others)
    found = fingerprints.likeness(a, b, fingerprints.sketch(a), fingerprints.sketch(b))
    for i, (text, other) in enumerate(zip(texts, others)):
        differing = set(a.digest[a.text == i].tolist()) ^ set(b.digest[b.text == i].tolist())
        total = len(text.encode()) + len(other.encode())
        assert found[i] == pytest.approx(1 - sum(d & 0xFFFF for d in differing) / total if total else 1)


def test_licences_by_sentences_in_order(spark):
    known = licenses.SENTENCES
    bsd = [known[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    texts = [
        "Text.\nReleased under the MIT License.", known["mit-grant"] + "\n\n" + known["mit-notice"].replace(" and", "\n# and"),
        "\n".join(bsd), "\n".join(bsd[:3]), "\n".join(bsd[2::-1]), "SPDX-License-Identifier: Apache-2.0", "The license was lost.", "", None,
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in licenses.scan_licences(table).collect()}
    assert [found[i] for i in range(9)] == [["MIT"], ["MIT"], ["BSD-3-Clause"], ["BSD-2-Clause"], [], ["Apache-2.0"], [], [], []]


def test_full_licence_texts_by_sentences_in_order():
    known = licenses.SENTENCES
    accepted = licenses.ACCEPTED.format(licenses.TITLES["CC-BY-SA-4.0"])
    texts = {
        ("apache-copyright", "apache-contributions"): ["Apache-2.0"], ("apache-contributions", "apache-copyright"): [],
        ("gpl2-scope", "gpl2-verbatim"): ["GPL-2.0"], ("gpl2-scope", "lgpl2-verbatim"): ["LGPL-2.1"], ("mpl-license", "mpl-source"): ["MPL-2.0"],
        ("gpl3-term", "gpl3-affirms", "gpl3-combine"): ["GPL-3.0"], ("gpl3-term", "gpl3-affirms", "agpl3-combine"): ["AGPL-3.0"],
    }
    for keys, expected in texts.items():
        text = "\n\n".join(f"{i}. Heading. {known[k]} More follows here." for i, k in enumerate(keys))
        assert licenses.apply_rules([name for name, *_ in licenses.licence_sentences(text)]) == expected, keys
    text = f"{accepted}\n a. Grant.\n{known['cc-license']}\n reproduce it"
    assert licenses.apply_rules([name for name, *_ in licenses.licence_sentences(text)]) == ["CC-BY-SA-4.0"]


def test_rules_take_time_in_proportion_to_the_sentences():
    many = ["mit-grant", "notice-MIT", "bsd-grant", "mit-notice", "bsd-source", "bsd-binary"] * 50_000
    assert licenses.apply_rules(many) == ["BSD-2-Clause", "MIT"]


def test_licences_by_file_headers_titles_and_notices_with_any_subject():
    header = "# {} is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} General Public License as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version."
    texts = {
        header.format("This program", "Affero", "3"): ["AGPL-3.0"],
        header.format("Examplelib", "Lesser", "3"): ["LGPL-3.0"],
        header.format("This library", "Lesser", "2.1"): ["LGPL-2.1"],
        "   GNU GENERAL PUBLIC LICENSE\n     Version 2, June 1991\n\n Copyright (C) 1989": ["GPL-2.0"],
        "Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/": ["Apache-2.0"],
        "Mozilla Public License Version 2.0\n=====\n1. Definitions": ["MPL-2.0"],
        "Read on. This dataset is licensed under the MIT License. More.": ["MIT"],
        "The tables and figures are released\nunder the terms of the Apache License, Version 2.0, see below.": ["Apache-2.0"],
        "This dataset is not licensed under the MIT License.": [],
    }
    for text, expected in texts.items():
        assert licenses.apply_rules([name for name, *_ in licenses.licence_sentences(text)]) == expected, text
