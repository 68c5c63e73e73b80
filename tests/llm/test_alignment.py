"""Token alignment and its perfect hash against plain versions."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from ticketscope.llm import alignment


def test_every_key_has_a_place_of_its_own():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 10, 1000, 20_000):
        keys = np.unique(rng.integers(0, 2**32, n))
        pairs = alignment.Pairs(np.zeros(alignment.PARTS, int), np.full(alignment.PARTS, len(keys)), alignment.perfect_hash(keys), np.full(len(keys), -1))
        places = pairs.places(keys)[0]
        assert sorted(places) == list(range(len(keys)))
        pairs.keys[places] = keys
        assert pairs.places(keys)[1].all()
        strange = np.setdiff1d(rng.integers(0, 2**32, 1000), keys)
        assert not pairs.places(strange)[1].any()


def plain_alignment(rows, a, b, sizes_a, bytes_b):
    """Groups and links of every row, one token after the other."""
    found, counts = [], Counter()
    for doc_id, text, *_ in rows:
        groups, raw = [], " " + (text or "")
        first, second = a.encode(raw, add_special_tokens=False).ids, b.encode(text or "")
        if text and b"".join(bytes_b[i] for i in second) == raw.encode():
            i = j = end_a = end_b = 0
            while i < len(first):
                group = ([], [])
                while not group[0] or end_a != end_b:
                    if end_a <= end_b:
                        end_a, i = end_a + sizes_a[first[i]], group[0].append(first[i]) or i + 1
                    else:
                        end_b, j = end_b + len(bytes_b[second[j]]), group[1].append(second[j]) or j + 1
                groups.append(group)
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        counts.update(links.keys())
        found.append((doc_id, groups, links))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for doc_id, groups, links in found:
        written = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups)
        yield (
            doc_id, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(links.values()),
            sum(n for p, n in links.items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in links.items()),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        )


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of vocabularies")
def test_alignment_matches_a_plain_version(spark, docs, rows, no_docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    ranks, pieces = f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model"
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    loaded = alignment.tokenizers(ranks, pieces)
    # Made-up odd texts: a special token's string, letters without pieces, the space's stand-in, long runs.
    odd = ["a <|endoftext|> b </s>", "日本語のテキスト 😀🎉", "low ▁ line", " " * 700, "\x00\r\n\t", "é é", "ab" * 3000, "a \n b\n c  d ", "x ", " x", "\n", "it's  'll\u2003 end\x1c y", "x\n \ny"]
    more = [*rows, *((500 + i, t, *rows[0][2:]) for i, t in enumerate(odd))]
    table = docs.union(spark.createDataFrame(more[len(rows) :], docs.schema))
    expected = sorted(plain_alignment(more, a, loaded.b, loaded.sizes_a, loaded.bytes_b), key=str)
    for block in (alignment.BLOCK, 700):
        assert sorted(map(tuple, alignment.align_tokenizers(table, ranks, pieces, block).collect()), key=str) == expected
    assert alignment.align_tokenizers(no_docs, ranks, pieces).count() == 0


def test_long_groups_count_repeated_tokens_at_once():
    n = 400
    group = np.zeros(n, np.int64)
    found = alignment.Aligned(np.arange(n) % 2, np.arange(n) % 3, group, group, np.array([1]))
    pairs, times, linked = found.links()
    assert times.sum() == n * n and len(pairs) == 6 and linked.tolist() == [6]
