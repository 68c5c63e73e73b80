"""Pack tokenised documents into fixed training windows of several context sizes.

Documents are tokenised where they are read.  Full windows are cut from long
documents; every remainder is routed to the smallest context size (tier) that
holds it.  Tiers are packed from the longest down: a window is opened with the
longest piece of its tier, its gap is filled with the longest pieces of shorter
tiers that fit, and the last few tokens by cutting a piece.  So every window is
exactly full, except the last one of each task.  Windows are then dealt to step
groups, so that each step gets its share of every tier and of long pieces.

Packing needs no shuffle: each task packs the documents of its own input split
and holds one Arrow batch of them at a time.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

TIERS = (2048, 1024, 512, 256)
CACHED_WORDS = 500_000
CLOSING = ".,;:!?)]}#$%&*+-/=>@^_|~"


class WordTokenizer:
    """Token ids of whole texts by a vocabulary that never joins characters across a space.

    Ids are kept per distinct word, since most words of a corpus recur; equal to
    encoding each text whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        # For words of plain lower-case letters the steps before the vocabulary change nothing.
        plain = json.loads(self.tokenizer.to_str()) | {"normalizer": None, "added_tokens": []}
        as_bytes = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        plain["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, as_bytes]}
        self.letters = Tokenizer.from_str(json.dumps(plain))
        words = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(words.values()) + 1, bool)
        self.ends[[i for w, i in words.items() if w.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {b"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        if len(self.known) > CACHED_WORDS:
            self.known = {b"": b""}
        # A text that may spell a special token is case-sensitive: it is encoded whole.
        words = [None if "<|" in t else t.encode().lower().replace(b"\n", b" ").split(b" ") for t in texts]
        rows = [None if w is None else list(map(self.known.get, w)) for w in words]
        gaps = [[] if r is None or None not in r else [i for i, ids in enumerate(r) if ids is None] for r in rows]
        self._learn({w[i] for w, missing in zip(words, gaps) for i in missing})
        for w, row, missing in zip(words, rows, gaps):
            for i in missing:
                row[i] = self.known[w[i]]
        return [self._whole(t) if row is None else b"".join(row) for t, row in zip(texts, rows)]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, new: set[bytes]) -> None:
        split, heads = [], set()
        for word in new:
            text = word.decode()
            # Closing marks after letters are a token run of their own: only the letters may be new.
            head = text.rstrip(CLOSING)
            low = head.lower()
            # Letters before U+0250 have one form each, so none is normalised.
            if head.isalpha() and max(head) < "\u0250" and "\u0130" not in head:
                split.append((word, low.encode(), text[len(head) :].encode()))
                heads.add(low)
            else:
                self.known[word] = self._whole(text)
        plain = [h for h in heads if h.encode() not in self.known]
        groups = [plain[k : k + 500] for k in range(0, len(plain), 500)]
        found = self.letters.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        for group, encoding in zip(groups, found):
            ids = np.array(encoding.ids, "<u4")
            data, ends = ids.tobytes(), (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            self.known.update((w.encode(), data[a:b]) for w, a, b in zip(group, [0, *ends], ends))
        for word, low, tail in split:
            if tail not in self.known:
                self.known[tail] = self._whole(tail.decode())
            self.known[word] = self.known[low] + self.known[tail]


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, which keeps its words from task to task."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def fill_windows(pieces: list[tuple[int, int, int]], tiers: tuple[int, ...] = TIERS):
    """Pack pieces (length, document, start) into exactly full windows.

    Returns the windows, each a list of pieces, and the pieces of the one window
    that could not be filled (empty if none).
    """
    pool, windows = sorted(pieces), []
    for tier, shorter in zip(tiers, [*tiers[1:], 0]):
        while pool and pool[-1][0] > shorter:
            window = [pool.pop()]
            gap = tier - window[0][0]
            while gap and pool:
                at = bisect_right(pool, (gap, float("inf"), 0)) - 1
                if at >= 0:
                    piece = pool.pop(at)
                else:
                    length, doc, start = pool.pop(0)
                    piece = (gap, doc, start)
                    insort(pool, (length - gap, doc, start + gap))
                window.append(piece)
                gap -= piece[0]
            if gap:
                return windows, window
            windows.append(window)
    return windows, pool


def deal_steps(windows: list[list[tuple[int, int, int]]], step_tokens: int) -> list[int]:
    """A step group for each window.

    Windows of one size are dealt back and forth over the groups from the
    costliest (long pieces make attention costly) to the cheapest.
    """
    sizes = np.array([sum(p[0] for p in w) for w in windows])
    cost = np.array([sum(p[0] ** 2 for p in w) for w in windows])
    groups = max(1, round(sizes.sum() / step_tokens))
    turn = np.arange(len(windows)) % (2 * groups)
    dealt = np.empty(len(windows), int)
    dealt[np.lexsort((-cost, -sizes))] = np.where(turn < groups, turn, 2 * groups - 1 - turn)
    return dealt.tolist()


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int = 1, tiers: tuple[int, ...] = TIERS, step_windows: int = 32
) -> DataFrame:
    """Tokenise all documents, close each with ``end_id`` and pack them.

    One row per piece: doc_id, start (the document's tokens before it), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset within the
    sequence, tier (the window's size) and step_group.  A null or empty text is
    just the end id; repeated rows are packed as often as they occur; an empty
    table gives no rows.  ``tokenizer_path`` must be readable on every executor.
    """
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("doc_id", id_type),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("tier", T.IntegerType()),
        T.StructField("step_group", T.LongType()),
    ])
    longest, end = tiers[0], np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        base = TaskContext.get().partitionId() << 40
        sequences = groups = seen = 0
        held: dict[int, tuple[object, bytes]] = {}  # documents with pieces still to be packed
        rest: list[tuple[int, int, int]] = []

        def rows(windows):
            nonlocal sequences, groups
            out = []
            steps = deal_steps(windows, step_windows * longest)
            for window, step in zip(windows, steps):
                offset, size = 0, sum(p[0] for p in window)
                tier = min((t for t in tiers if t >= size), default=longest)
                for length, doc, start in window:
                    doc_id, ids = held[doc]
                    part = ids[4 * start : 4 * (start + length)]
                    out.append((doc_id, start, length, part, len(ids) // 4, base + sequences, offset, tier, base + groups + step))
                    offset += length
                sequences += 1
            groups += max(steps, default=-1) + 1
            columns = zip(*out) if out else [[]] * len(schema)
            return pa.RecordBatch.from_arrays(
                [pa.array(list(c), type=f.type) for c, f in zip(columns, arrow)], schema=arrow
            )

        arrow = None
        for batch in batches:
            if arrow is None:
                kinds = [batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                arrow = pa.schema(list(zip(schema.names, kinds)))
            for k in range(0, batch.num_rows, 500):
                some = batch.slice(k, 500)
                texts = [t or "" for t in some.column("text").to_pylist()]
                windows = []
                for doc_id, ids in zip(some.column("doc_id").to_pylist(), tokenizer.encode(texts)):
                    held[seen] = (doc_id, ids := ids + end)
                    full, left = divmod(len(ids) // 4, longest)
                    windows += [[(longest, seen, i * longest)] for i in range(full)]
                    if left:
                        rest.append((left, seen, full * longest))
                    seen += 1
                filled, rest = fill_windows(rest, tiers)
                yield rows(windows + filled)
                held = {doc: held[doc] for _, doc, _ in rest}
        if rest:
            yield rows([rest])

    return docs.select("doc_id", "text").mapInArrow(pack, schema)
