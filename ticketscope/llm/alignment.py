"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

Both tokenizers cut a text's bytes; where both end a token, a group ends.  All tokens of
one group are linked, and a pair of ids counts in every document that links it.  Pairs
that many documents link are candidates for carrying embeddings from one vocabulary to
the other.

Documents are tokenized once and their ids stored.  The distinct pairs of the corpus get
a minimal perfect hash: each pair has a place of its own in a vector without gaps.  Each
task counts its documents in such a dense vector, and the vectors are summed in a tree.
A second pass aligns the stored ids again and looks the counts up; the pair stored at a
place tells whether the one looked up is known at all.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.llm.fingerprints import mix
from ticketscope.sources.storage import job_folder

#: Splits text before byte pairs are merged, as the vocabulary of the first tokenizer expects it.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
UNEVEN = re.compile(r" \s|^\s")  # texts with other white space beside a space are encoded whole
KEPT_WORDS = 600_000
SECOND, STRANGE = 1 << 16, 1 << 20  # mark ids of the second tokenizer, and words that one doesn't give back
PARTS = 1024  # of the pairs, each with a hash of its own
BLOCK = 8_000_000  # pairs whose counts are sent to the tasks at once
SLICE = 1 << 16  # counts in a row of a summed vector
TOKENS = 1 << 20  # tokens that are aligned at once
STEP = 0x9E3779B97F4A7C15


class Tokenizers:
    """Both tokenizers and the bytes of their tokens; ids of both fit into 16 bits."""

    def __init__(self, ranks: str, pieces: str):
        import sentencepiece
        import tiktoken

        with open(ranks, "rb") as lines:
            known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=known, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.bytes_b = [self._bytes(i) for i in range(len(self.b))]
        self.space = self.b.piece_to_id("▁")
        self.known: dict[str, bytes] = {}
        by_rank = {rank: len(token) for token, rank in known.items()}
        self.sizes_a = np.array([by_rank.get(i, 0) for i in range(max(by_rank) + 1)])
        self.sizes_b = np.array(list(map(len, self.bytes_b)))
        if max(len(self.sizes_a), len(self.sizes_b)) > 1 << 16:
            raise ValueError("vocabularies of over 65536 tokens are not supported")

    def _bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        if self.b.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        return b"" if self.b.is_control(i) or self.b.is_unknown(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Ids of both as unsigned 16-bit numbers; none where a tokenizer does not give the text back.

        Neither tokenizer joins anything across a single space, so ids are kept for each
        distinct word with the space before it.
        """
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        found = []
        words = [None if UNEVEN.search(t) else t.split(" ") for t in texts]
        rows = [None if row is None else list(map(self.known.get, row)) for row in words]
        new = list({w for row, ids in zip(words, rows) if row and None in ids for w, known in zip(row, ids) if known is None})
        for i in range(0, len(new), 1000):
            self._learn(new[i : i + 1000])
        for text, row, ids in zip(texts, words, rows):
            if row and None in ids:
                ids = map(self.known.__getitem__, row)
            both = np.frombuffer(b"".join(ids) if row else self._whole(text), "<u4")
            second = both >= SECOND
            given_back = text and both.max() < STRANGE
            found.append((both[~second].astype("<u2").tobytes(), (both[second] - SECOND).astype("<u2").tobytes()) if given_back else (b"", b""))
        return tuple(zip(*found))

    def _ids(self, text: str) -> tuple[np.ndarray, np.ndarray, bool]:
        """Ids of both, and whether both give the text back."""
        a, b, raw = self.a.encode_ordinary(" " + text), self.b.encode(text) or [self.space], b" " + text.encode()
        same = b"".join(map(self.bytes_b.__getitem__, b)) == raw == self.a.decode_bytes(a)
        return np.array(a, np.uint32), np.array(b, np.uint32), same

    def _whole(self, text: str) -> bytes:
        """The first tokenizer's ids, then the second's plus ``SECOND``; ``STRANGE`` alone if one doesn't give the text back."""
        a, b, same = self._ids(text)
        return (np.r_[a, b + np.uint32(SECOND)] if same else np.array([STRANGE])).astype("<u4").tobytes()

    def _learn(self, new: list[str]) -> None:
        """Encode many words as one text and cut the ids where words end."""
        a, b, same = self._ids(" ".join(new))
        if "" in new or not same:
            self.known.update(zip(new, map(self._whole, new)))
            return
        ends = np.cumsum([len(w.encode()) + 1 for w in new])
        word = np.r_[np.searchsorted(ends, np.cumsum(self.sizes_a[a])), np.searchsorted(ends, np.cumsum(self.sizes_b[b]))]
        ids = np.r_[a, b + np.uint32(SECOND)][np.argsort(word, kind="stable")].astype("<u4").tobytes()
        borders = (4 * np.cumsum(np.bincount(word))).tolist()
        self.known.update((w, ids[i:j]) for w, i, j in zip(new, [0, *borders], borders))


_loaded: dict[tuple[str, str], Tokenizers] = {}


def tokenizers(ranks: str, pieces: str) -> Tokenizers:
    """Loaded once in each Python worker."""
    if (ranks, pieces) not in _loaded:
        _loaded[ranks, pieces] = Tokenizers(ranks, pieces)
    return _loaded[ranks, pieces]


@dataclass
class Aligned:
    """Tokens of several texts in one row, with the group of each token and each text's number of groups."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    groups: np.ndarray

    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of both kinds in every group."""
        n = int(self.groups.sum())
        return np.bincount(self.group_a, minlength=n), np.bincount(self.group_b, minlength=n)

    def in_texts(self, values: np.ndarray) -> np.ndarray:
        """Sums for each text of one value a group."""
        sums = np.r_[0, np.cumsum(values)]
        ends = np.cumsum(self.groups)
        return sums[ends] - sums[ends - self.groups]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Linked pairs text by text (first id times 65536 plus second), how often each counts, and pairs in every text."""
        a, b, group_a, group_b, times = self.a, self.b, self.group_a, self.group_b, None
        size_a, size_b = self.sizes()
        if len(a) and (size_a * size_b).max() > SLICE:
            # Very long groups repeat their tokens, which then count at once.
            (group_a, a, times_a), (group_b, b, times_b) = _once(group_a, a), _once(group_b, b)
            size_a, size_b = np.bincount(group_a, minlength=len(size_a)), np.bincount(group_b, minlength=len(size_a))
            times = times_a, times_b
        # Every first token meets all second tokens of its group.
        partners = size_b[group_a]
        first = (np.cumsum(size_b) - size_b)[group_a]
        right = np.arange(partners.sum()) + np.repeat(first - np.cumsum(partners) + partners, partners)
        pairs = np.repeat(a << 16, partners) | b[right]
        times = np.ones(1, np.int64) if times is None else np.repeat(times[0], partners) * times[1][right]
        return pairs, times, self.in_texts(size_a * size_b)


def _once(group: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    key, times = np.unique(group << 16 | token, return_counts=True)
    return key >> 16, key & 0xFFFF, times


def align(a: list[bytes], b: list[bytes], loaded: Tokenizers) -> Aligned:
    """Align stored ids of several texts; both sides of a text have equally many bytes."""
    first, second = (np.frombuffer(b"".join(x), "<u2").astype(np.int64) for x in (a, b))
    ends_a, ends_b = np.cumsum(loaded.sizes_a[first]), np.cumsum(loaded.sizes_b[second])
    both = np.zeros(ends_a[-1] + 1 if len(ends_a) else 1, np.int8)
    both[ends_a] += 1
    both[ends_b] += 1
    closed_a, closed_b = both[ends_a] == 2, both[ends_b] == 2
    upto = np.r_[0, np.cumsum(closed_a)]
    groups = np.diff(upto[np.r_[0, np.cumsum([len(x) // 2 for x in a])]])
    return Aligned(first, second, upto[:-1], np.cumsum(closed_b) - closed_b, groups)


class Written:
    """Groups of tokens as text: ``1,2|3;4|5`` for two tokens with one, and one with one."""

    def __init__(self, tokens: int):
        self.marked = [b"%d%s" % (i, mark) for i in range(tokens) for mark in (b",", b"|", b";")]

    def digests(self, found: Aligned) -> list[str]:
        """Hashes of each text's groups, empty where a text has no tokens."""
        a, b = found.group_a, found.group_b
        size_a, size_b = found.sizes()
        row = np.empty(len(a) + len(b), np.int64)
        # A group's first tokens come before its second ones, and after all earlier groups.
        row[np.arange(len(a)) + (np.cumsum(size_b) - size_b)[a]] = 3 * found.a + np.r_[a[1:] != a[:-1], True][: len(a)]
        row[np.arange(len(b)) + np.cumsum(size_a)[b]] = 3 * found.b + 2 * np.r_[b[1:] != b[:-1], True][: len(b)]
        ends = np.cumsum(found.in_texts(size_a + size_b)).tolist()
        marked = list(map(self.marked.__getitem__, row.tolist()))
        return [hashlib.sha256(b"".join(marked[i:j])[:-1]).hexdigest() if j > i else "" for i, j in zip([0, *ends], ends)]


def slices(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Neighbouring rows of about ``most`` together."""
    number = np.cumsum(sizes) // most
    borders = np.flatnonzero(np.r_[True, number[1:] != number[:-1], True]) if len(sizes) else []
    return (slice(i, j) for i, j in zip(borders, borders[1:]))


def _stored(docs: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """Ids of both tokenizers for every document with its counts, written to the shared folder."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = tokenizers(ranks, pieces)
        written = Written(max(len(loaded.sizes_a), len(loaded.sizes_b)))
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for rows in slices(sizes, 2 * TOKENS):
                part = batch.slice(rows.start, rows.stop - rows.start)
                a, b = loaded.encode(part.column("text").to_pylist())
                found = align(a, b, loaded)
                size_a, size_b = found.sizes()
                counts = [found.in_texts(size_a), found.in_texts(size_b), found.groups, found.in_texts(size_a * size_b)]
                columns = [part.column("doc_id"), *map(pa.array, counts), pa.array(written.digests(found)), pa.array(a, pa.binary()), pa.array(b, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "a", "b"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("size", F.octet_length("text"))
    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a binary, b binary"
    folder = f"{job_folder(docs.sparkSession, 'token_alignment')}/tokens"
    numbered = texts.mapInArrow(scan, kind).withColumn("row", F.monotonically_increasing_id())
    numbered.write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _aligned(batches: Iterator[pa.RecordBatch], loaded: Tokenizers) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
    """Stored documents, some at a time, with their alignment."""
    for batch in batches:
        for rows in slices(batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy(), TOKENS):
            part = batch.slice(rows.start, rows.stop - rows.start)
            yield part, align(part.column("a").to_pylist(), part.column("b").to_pylist(), loaded)


def distinct_pairs(stored: DataFrame, load: Callable[[], Tokenizers]) -> DataFrame:
    """All linked pairs of the corpus: part, pair."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A table of fixed size knows most pairs that the task has sent; others that repeat cost a row only.
        sent = np.full(1 << 20, -1)
        for _, found in _aligned(batches, load()):
            pairs = found.links()[0]
            pairs = np.unique(pairs[sent[_slot(pairs)] != pairs])
            sent[_slot(pairs)] = pairs
            yield pa.RecordBatch.from_arrays([pa.array(part_of(pairs)), pa.array(pairs)], names=["part", "pair"])

    return stored.select("n_a", "n_b", "a", "b").mapInArrow(scan, "part long, pair long").distinct()


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs ^ pairs >> 11) & (1 << 20) - 1


def part_of(pairs: np.ndarray) -> np.ndarray:
    return (mix(pairs.astype(np.uint64), 7) % np.uint64(PARTS)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> np.ndarray:
    """Seeds that give each of n different keys a place of its own from 0 to n - 1.

    A key's bucket holds a seed, which hashes all its keys to free places; a bucket with
    one key holds the place itself, as a negative number.  Large buckets choose first.
    """
    n = len(keys)
    keys = keys.astype(np.uint64)
    bucket = (mix(keys, 8) % np.uint64(n)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    keys, bucket = keys[order], bucket[order]
    size = np.bincount(bucket, minlength=n)
    seeds, taken = np.zeros(n, np.int64), np.zeros(n, bool)
    for count in range(int(size.max()), 1, -1):
        inside = size[bucket] == count
        waiting, owner, seed = keys[inside].reshape(-1, count), bucket[inside][::count], 0
        while len(waiting):
            place = (mix(waiting + np.uint64(seed * STEP % 2**64), 9) % np.uint64(n)).astype(np.int64)
            # Of buckets that want the same place now, the first gets it; the others try the next seed.
            claim = np.full(n, -1)
            claim[place[::-1]] = np.arange(len(place))[::-1, None]
            ordered = np.sort(place, axis=1)
            settled = (claim[place] == np.arange(len(place))[:, None]).all(1) & ~taken[place].any(1) & (ordered[:, 1:] != ordered[:, :-1]).all(1)
            taken[place[settled]], seeds[owner[settled]] = True, seed
            waiting, owner, seed = waiting[~settled], owner[~settled], seed + 1
    seeds[bucket[size[bucket] == 1]] = -1 - np.flatnonzero(~taken)
    return seeds


@dataclass
class Pairs:
    """A block of pairs by their perfect hash; ``begin`` and ``size`` are those of each part, 0 for parts of other blocks."""

    begin: np.ndarray
    size: np.ndarray
    seeds: np.ndarray
    keys: np.ndarray
    counts: np.ndarray | None = None

    def places(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each pair, and whether that pair is in the block at all."""
        part, keys = part_of(pairs), pairs.astype(np.uint64)
        begin, size = self.begin[part], np.maximum(self.size[part], 1).astype(np.uint64)
        seed = self.seeds[begin + (mix(keys, 8) % size).astype(np.int64)]
        hashed = (mix(keys + np.maximum(seed, 0).astype(np.uint64) * np.uint64(STEP), 9) % size).astype(np.int64)
        place = np.minimum(begin + np.where(seed < 0, -1 - seed, hashed), len(self.keys) - 1)
        return place, (self.keys[place] == pairs) & (self.size[part] > 0)


def _hashed(pairs: DataFrame, block: int) -> Iterator[Pairs]:
    """Perfect hashes of all pairs, built part by part in tasks and fetched in blocks of bounded size."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows.pair.to_numpy()
        found = Pairs(np.zeros(PARTS, np.int64), np.full(PARTS, len(keys)), perfect_hash(keys), keys)
        ordered = np.empty_like(keys)
        found.keys = np.full(len(keys), -1)
        ordered[found.places(keys)[0]] = keys
        return pd.DataFrame({"part": rows.part[:1], "n": len(keys), "seeds": [found.seeds.astype("<i4").tobytes()], "keys": [ordered.astype("<u4").tobytes()]})

    built = pairs.groupBy("part").applyInPandas(build, "part long, n long, seeds binary, keys binary").checkpoint()
    size = np.zeros(PARTS, np.int64)
    for part, n in built.select("part", "n").collect():
        size[part] = n
    for parts in slices(size, block):
        rows = built.where(F.col("part").between(parts.start, parts.stop - 1)).orderBy("part").collect()
        if rows:
            own = np.zeros(PARTS, np.int64)
            own[parts] = size[parts]
            seeds, keys = (np.frombuffer(b"".join(r[c] for r in rows), kind) for c, kind in (("seeds", "<i4"), ("keys", "<u4")))
            # Parts without pairs point behind the end.
            yield Pairs(np.minimum(np.cumsum(own) - own, len(keys) - 1), own, seeds, keys)


def count_documents(stored: DataFrame, load: Callable[[], Tokenizers], pairs: Pairs) -> np.ndarray:
    """In how many documents each pair of the block is linked, summed in a tree of dense vectors."""
    spark, total = stored.sparkSession, len(pairs.keys)
    sent = spark.sparkContext.broadcast(pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros((total // SLICE + 1) * SLICE, np.int64)
        for _, found in _aligned(batches, load()):
            pairs, _, counts = found.links()
            place, known = sent.value.places(pairs)
            place[~known] = total  # behind the last pair
            ends = np.cumsum(counts)
            for begin, end in zip((ends - counts).tolist(), ends.tolist()):
                vector[place[begin:end]] += 1  # once for a pair that the text repeats
        vector[total:] = 0
        yield from rows(enumerate(vector.reshape(-1, SLICE)))

    def rows(vectors) -> Iterator[pa.RecordBatch]:
        kept = [(i, v.astype("<i8").tobytes()) for i, v in vectors if v.any()]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in kept], pa.int64()), pa.array([v for _, v in kept], pa.binary())], names=["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, v in zip(batch.column("slice").to_pylist(), batch.column("counts")):
                sums[i] = sums.get(i, 0) + np.frombuffer(v.as_buffer(), "<i8")
        yield from rows(sums.items())

    vectors = stored.select("n_a", "n_b", "a", "b").mapInArrow(count, "slice long, counts binary")
    # Each of the tree's levels has a sixteenth of the vectors of the one before.
    for branches in (16, 1):
        vectors = vectors.repartition("slice", F.pmod(F.xxhash64("counts"), F.lit(branches))).mapInArrow(add, "slice long, counts binary")
    counts = np.zeros((total // SLICE + 1) * SLICE, np.int64)
    for i, v in vectors.collect():
        counts[i * SLICE : (i + 1) * SLICE] = np.frombuffer(v, "<i8")
    sent.destroy()
    return counts[:total]


def _look_up(stored: DataFrame, load: Callable[[], Tokenizers], sent: Broadcast, best: np.ndarray) -> DataFrame:
    """What a block's pairs add to each document: row, n_best, count_sum."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, aligned in _aligned(batches, load()):
            pairs, times, linked = aligned.links()
            place, known = sent.value.places(pairs)
            counts, ends = np.where(known, sent.value.counts[place], 0), np.cumsum(linked)
            upto = (np.r_[0, np.cumsum(x * times)] for x in (known & (counts == best[pairs >> 16]), counts))
            sums = [x[ends] - x[ends - linked] for x in upto]
            yield pa.RecordBatch.from_arrays([rows.column("row"), *map(pa.array, sums)], names=["row", "n_best", "count_sum"])

    return stored.select("row", "n_a", "n_b", "a", "b").mapInArrow(add, "row long, n_best long, count_sum long")


def align_tokenizers(docs: DataFrame, ranks: str, pieces: str, block: int = BLOCK) -> DataFrame:
    """How two tokenizers align on every document, and how common its links are in the corpus.

    ``ranks`` is a file of byte-pair ranks, ``pieces`` a sentence-piece model that puts a
    space before a text; both must be readable by every executor.  Returns doc_id, n_a and
    n_b (tokens), n_groups, n_links, n_best (links whose count is the highest of their first
    id), count_sum (over links) and groups_sha256.  Texts that are null, empty or not given
    back by a tokenizer have no tokens, zeros and an empty hash.  Every row is a document of
    its own, repeated or without an id as it may be; an empty table gives no rows.
    """
    def load() -> Tokenizers:
        return tokenizers(ranks, pieces)

    stored = _stored(docs, ranks, pieces)
    blocks, best = [], np.zeros(1 << 16, np.int64)
    for pairs in _hashed(distinct_pairs(stored, load), block):
        pairs.counts = count_documents(stored, load, pairs)
        np.maximum.at(best, pairs.keys >> 16, pairs.counts)
        blocks.append(stored.sparkSession.sparkContext.broadcast(pairs))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    found = stored.select("row", F.struct(*columns).alias("doc"), *[F.lit(0).cast("long").alias(c) for c in ("n_best", "count_sum")])
    # One task looks up one block, however many there are.
    for sent in blocks:
        found = found.unionByName(_look_up(stored, load, sent, best), allowMissingColumns=True)
    found = found.groupBy("row").agg(F.max("doc").alias("doc"), F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return found.select("doc.doc_id", "doc.n_a", "doc.n_b", "doc.n_groups", "doc.n_links", "n_best", "count_sum", "doc.groups_sha256")
