"""Mixing, near duplicates, repeated passages and personal data against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tests.llm.conftest import made_up
from ticketscope.llm import mixing, pii, simhash, substrings
from ticketscope.llm.components import connected_components


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_mix_meets_targets_and_repeats_itself(docs, rows):
    found = mixing.mix_report(docs).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    sizes, source = defaultdict(int), {r[0]: r[3] for r in rows}
    for r in rows:
        sizes[r[3]] += len(words(r[1]))
    taken, target = defaultdict(int), {}
    largest = max(r.size for r in found)
    for r in found:
        assert r.source_size == sizes[source[r.doc_id]] and r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert abs(sum(target.values()) - 1.5 * sum(sizes.values())) < 1
    assert all(abs(taken[s] - target[s]) <= largest / 2 + 1 and target[s] <= 2 * sizes[s] for s in sizes)
    key = lambda found: sorted(map(tuple, found), key=str)
    assert key(found) == key(mixing.mix_report(docs.repartition(7)).collect())


def test_mixed_documents_are_repeated_whole(docs, no_docs):
    expected = mixing.mix_report(docs).agg(F.sum("copies")).first()[0]
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == expected
    assert mixing.mix_documents(no_docs).count() == 0


def test_flow_repeats_text_only_where_a_target_needs_it():
    patterns = {"a": (["a"], 100), "ab": (["a", "b"], 100), "b": (["b"], 10)}
    routed = mixing.route_words(patterns, {"a": 150, "b": 60}, passes=2)
    by_source = Counter()
    for takes in routed.values():
        by_source.update(dict(takes))
    assert by_source == {"a": 150, "b": 60}
    assert all(sum(n for _, n in routed[p]) <= patterns[p][1] for p in patterns)


def test_documents_of_several_sources_serve_each_of_them(spark):
    # Made-up texts of ten words: source b has few of its own and shares the rest with a.
    kinds = [["a"]] * 300 + [["b", "a"], ["a", "b", "a"]] * 150 + [["b"]] * 20 + [[], None]
    table = spark.createDataFrame([(i, "word " * 10, k) for i, k in enumerate(kinds)], "doc_id long, text string, source array<string>")
    mixed = mixing.mix_documents(table, share=0.9)
    assert mixed.columns == table.columns
    copies = Counter(r.doc_id for r in mixed.collect())
    assert abs(10 * sum(copies.values()) - 0.9 * 6220) <= 40
    # There is enough text for all targets, so only the few documents without a source repeat.
    assert max(n for i, n in copies.items() if i < 620) == 1


def plain_fingerprint(text):
    parts = [w.encode().lower().decode() for w in words(text)]
    if not parts:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(parts[i : i + 3]), 42) for i in range(max(1, len(parts) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs, rows):
    prints = [(r[0], plain_fingerprint(r[1])) for r in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for i, (_, a) in enumerate(prints):
            root[i] = min(root[j] for j, (_, b) in enumerate(prints) if (a ^ b).bit_count() <= 3)
    least = {}
    for (doc, _), r in zip(prints, root):
        if doc is not None:
            least[r] = min(doc, least.get(r, doc))
    expected = Counter((doc, p, least.get(r)) for (doc, p), r in zip(prints, root))
    found = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fp % 2**64, r.component_id) for r in found) == expected
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(root))


def test_spanning_links_by_look_up_equal_those_by_comparison():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 22, 21_000).astype(np.uint64))
    assert len(values) > 20_000
    few = values[:3000]
    whole, part = simhash.spanning_links(values, 2), simhash.spanning_links(few, 2)
    assert all((a ^ b).bit_count() <= 2 for a, b in whole + part)
    linked = {x for pair in whole for x in pair}
    assert {x for pair in part for x in pair} <= linked


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(7, 7), (8, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert all(found[i] == 100 for i in range(101, 141)) and all(found[i] == 7 for i in range(8, 60))


def without_repeats(rows):
    seen, expected = set(), {}
    for doc, text, *_ in sorted({r for r in rows}, key=lambda r: (r[0] is None, r[0])):
        raw, gone = (text or "").encode(), set()
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(raw[i : i + 100])
        spans = sum(i - 1 not in gone for i in gone)
        expected[doc] = (len(raw), len(gone), spans, bytes(b for i, b in enumerate(raw) if i not in gone))
    return expected


def test_repeated_passages_match_every_window(spark, docs, rows, no_docs):
    expected = without_repeats(rows)
    found = substrings.remove_repeats(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected
    assert substrings.remove_repeats(no_docs).count() == 0


def test_texts_that_share_an_id_stay_apart(spark):
    rng = random.Random(9)
    first, second = made_up(rng, 60), made_up(rng, 60)
    table = spark.createDataFrame([(1, first), (1, second), (2, second + first)], "doc_id long, text string")
    found = {(r.doc_id, r.n_bytes): (r.n_removed, bytes(r.kept).decode()) for r in substrings.remove_repeats(table).collect()}
    assert found == {(1, len(first)): (0, first), (1, len(second)): (0, second), (2, len(first + second)): (len(first + second), "")}


def test_a_line_that_all_documents_share_is_spread_over_tasks(spark):
    # Made-up texts around one line; every third also shares what follows it.
    rng, line, tail = random.Random(6), "this invented line stands in every text of the table ", "and this goes on behind it in some of them only, word for word "
    rows = [(i, made_up(rng, 30) + line + (tail if i % 3 == 0 else "") + made_up(rng, 30)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).localCheckpoint()
    found = substrings.remove_repeats(table, crowd=5).collect()
    expected = without_repeats(rows)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected
    assert sum(r.n_removed > 0 for r in found) > 60
    texts = substrings._texts(table)
    spots = texts.select("place", F.sequence(F.lit(0), F.octet_length("text")).alias("spots"))
    records = substrings._records(texts.join(F.broadcast(spots), "place"), 100, 5)
    assert records.groupBy("gram").count().agg(F.max("count")).first()[0] <= 5 * 4 + 4


def test_equal_strings_come_in_order():
    strings = [b"common beginning of many bytes" + bytes([65 + i % 5]) * (i % 7) for i in range(60)] + [b"", b"a", b"a"]
    groups = substrings.equal_groups(strings)
    texts = [strings[g[0]] for g in groups]
    assert texts == sorted(set(strings)) and all(strings[i] == t for g, t in zip(groups, texts) for i in g)


def test_personal_data_positions_and_masks(spark):
    # Invented addresses and numbers; the card and account numbers only pass their checksums.
    texts = [
        "mail a.b@example.com%c@example.org now", "é 10.0.0.256 10.0.0.1.2.3.4.5", "card 4111 1111 1111 1111, 4111111111111112",
        "+1 (076) 555-8046 or call 076 555 8046", "pay to GB82 WEST 1234 5698 7654 32.", None, "", "9" * 5000, "a" * 5000 + "@",
    ]
    table = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = dict(table.select("doc_id", pii.written(pii.find_personal_data(F.col("text")))).collect())
    assert found[0] == "email:5:20,email:20:34"
    assert found[1] == "ip:13:21,ip:22:29"
    assert found[2] == "card:5:24"
    assert found[3] == "phone:0:17,local_phone:26:38"
    assert found[4] == "iban:7:34"
    assert [found[i] for i in range(5, 9)] == [""] * 4
    masked = dict(pii.mask_personal_data(table).select("doc_id", "text").collect())
    assert masked[0] == "mail [EMAIL][EMAIL] now" and masked[2].startswith("card [CARD],") and masked[5] is None
