"""Exact removal of passages that occur earlier in the corpus, by sorting suffixes.

Every string of ``length`` bytes is a *window*.  A window that also starts earlier
(in a document with a smaller id, or further up) is a repeat, and its bytes go.

Sorting the suffixes at all positions would shuffle many times the corpus.  Instead
each window names an anchor inside it, the place of its smallest hash of a few bytes;
equal windows name equal anchors.  Neighbouring windows mostly share their anchor, so
one record stands for all windows of an anchor.  Only anchors that occur more than
once are followed up with their text, and those records are sorted by deep-shallow
sorting: a multikey sort orders the first bytes, blind tries order the groups that
still agree.  Equal records are repeats of the earliest; where records of one anchor
differ, their windows are sorted once more to find which of them are equal.

A passage that very many documents share is reduced before each shuffle: a task sends
an anchor's or a text's first occurrence and decides about all later ones itself.
A short line that very many documents share has different text around it in each.  Its
records are dealt out evenly instead of by anchor, and their windows meet by their hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketscope.sources.storage import checkpoint_root

GRAM = 24
CHUNK = 1 << 21
SHALLOW = 16
FEW = 8
SENT = (1 << 48) - 1  # bits of an anchor's hash that are shuffled; a chance match is found out when texts are compared


def anchored_runs(data: bytes, sizes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with a common anchor in joined texts: first window, number of windows, anchor's hash and distance."""
    n, width = len(data), length - GRAM + 1
    if n < length:
        return (np.empty(0, np.int64),) * 4
    eight = np.ndarray((n - 7,), "<u8", data, strides=(1,))
    count = n - GRAM + 1
    hashes = eight[:count] * np.uint64(0x9E3779B97F4A7C15)
    for k, odd in ((8, 0xC2B2AE3D27D4EB4F), (16, 0x165667B19E3779F9)):
        hashes = (hashes ^ (hashes >> np.uint64(29)) ^ eight[k : k + count]) * np.uint64(odd)
    hashes ^= hashes >> np.uint64(32)
    # Positions in the low bits let the leftmost of equal hashes win and name its place.
    low = np.uint64(1 << max(1, n.bit_length())) - np.uint64(1)
    least, span = (hashes & ~low) | np.arange(count, dtype=np.uint64), 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if span < width:
        least = np.minimum(least[: -(width - span)], least[width - span :])
    anchor = (least & low).astype(np.int64)
    ends = np.cumsum(sizes)
    crossing = np.zeros(n + 1, np.int32)
    np.add.at(crossing, np.maximum(ends - length + 1, ends - sizes), 1)
    np.add.at(crossing, ends, -1)
    inside = np.cumsum(crossing)[: len(anchor)] == 0
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])]
    starts = np.flatnonzero(new)
    counts = np.diff(np.r_[starts, len(anchor)])
    kept = inside[starts]
    starts, counts = starts[kept], counts[kept]
    return starts, counts, hashes[anchor[starts]].view(np.int64), anchor[starts] - starts


def chunks(texts: list[str]) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Texts joined to about ``CHUNK`` bytes: number of the first, bytes, and each text's size."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = text.encode()
        held.append(raw)
        size += len(raw)
        if size >= CHUNK or i + 1 == len(texts):
            yield first, b"".join(held), np.fromiter(map(len, held), np.int64, len(held))
            first, held, size = i + 1, [], 0


class BlindTrie:
    """Strings with a long common beginning, told apart by the bytes at which they part.

    Inner nodes are [position, {byte: child}], leaves are lists of equal strings'
    numbers.  Descending looks at parting positions only; one comparison with the
    leaf found then shows where a new string parts from the rest.
    """

    def __init__(self, strings: list[bytes]):
        self.strings, self.root = strings, None

    def insert(self, number: int) -> None:
        text = self.strings[number]
        if self.root is None:
            self.root = (None, [number])
            return
        node = self.root
        while node[0] is not None:
            at, children = node
            node = children.get(text[at] if at < len(text) else -1) or next(iter(children.values()))
        other = self.strings[node[1][0]]
        if other == text:
            node[1].append(number)
            return
        parting = _common(text, other)
        above, byte, node = None, None, self.root
        while node[0] is not None and node[0] < parting:
            above, byte = node, text[node[0]]
            node = node[1][byte]
        own = text[parting] if parting < len(text) else -1
        if node[0] == parting:
            node[1][own] = (None, [number])
            return
        split = (parting, {own: (None, [number]), other[parting] if parting < len(other) else -1: node})
        if above is None:
            self.root = split
        else:
            above[1][byte] = split

    def groups(self) -> Iterator[list[int]]:
        """Numbers of equal strings, in the strings' order."""
        stack = [self.root] if self.root else []
        while stack:
            at, inner = stack.pop()
            if at is None:
                yield inner
            else:
                stack += [inner[b] for b in sorted(inner, reverse=True)]


def _common(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


def equal_groups(strings: list[bytes]) -> list[list[int]]:
    """Numbers of equal strings, groups in the strings' order, by deep-shallow sorting."""
    if not strings:
        return []
    words = np.array([s[:SHALLOW].ljust(SHALLOW, b"\0") for s in strings], f"S{SHALLOW}")
    heads = np.frombuffer(words.tobytes(), ">u8").reshape(-1, SHALLOW // 8).astype(np.uint64)
    order = np.arange(len(strings))
    # Multikey sort with eight bytes as one character: each level sorts within the last one's ties.
    tied = np.zeros(len(strings), np.int64)
    for level in range(SHALLOW // 8):
        place = np.lexsort((heads[order, level], tied))
        order, tied = order[place], tied[place]
        head = heads[order, level]
        tied = np.cumsum(np.r_[0, (tied[1:] != tied[:-1]) | (head[1:] != head[:-1])])
    borders = np.flatnonzero(np.r_[True, tied[1:] != tied[:-1], True]).tolist()
    numbers, found = order.tolist(), []
    for a, b in zip(borders, borders[1:]):
        if b - a == 1:
            found.append([numbers[a]])
        else:
            trie = BlindTrie(strings)
            for number in numbers[a:b]:
                trie.insert(number)
            found += trie.groups()
    return found


def repeated_windows(records: pd.DataFrame, length: int) -> list[tuple[int, int, int, int]]:
    """Which windows repeat earlier ones, among complete groups of records by anchor.

    Records have gram, place, mark, start, lead and context.  Returns (place, mark, start,
    end) byte ranges.
    """
    rank = list(zip(records.place, records.mark, records.start))
    contexts, grams = records.context.tolist(), records.gram.tolist()
    found, first = [], {}
    for group in equal_groups(contexts):
        by_anchor: dict[int, list[int]] = {}
        for i in group:
            by_anchor.setdefault(grams[i], []).append(i)
        for gram, same in by_anchor.items():
            earliest = min(same, key=rank.__getitem__)
            first.setdefault(gram, []).append(earliest)
            found += [(*rank[i], rank[i][2] + len(contexts[i])) for i in same if rank[i] > rank[earliest]]
    # Different texts around one anchor may still share some windows: those in the stretch
    # around it on which two of them agree.  Many different texts are sorted by window instead.
    leads, crowded = records.lead.tolist(), []
    for same in first.values():
        if len(same) > FEW:
            crowded += same
            continue
        same.sort(key=rank.__getitem__)
        for n, i in enumerate(same):
            own, at = contexts[i], leads[i]
            for j in same[:n]:
                before = _common(own[:at][::-1], contexts[j][: leads[j]][::-1])
                after = _common(own[at:], contexts[j][leads[j] :])
                if before + after >= length:
                    found.append((*rank[i][:2], rank[i][2] + at - before, rank[i][2] + at + after))
    # Equal windows have their anchor at the same distance, so one distance at a time is enough.
    for distance in range(length - GRAM + 1 if crowded else 0):
        owners = [(i, leads[i] - distance) for i in crowded if 0 <= leads[i] - distance <= len(contexts[i]) - length]
        for group in equal_groups([contexts[i][k : k + length] for i, k in owners]):
            if len(group) > 1:
                spots = sorted((*rank[owners[g][0]][:2], rank[owners[g][0]][2] + owners[g][1]) for g in group)
                found += [(*spot, spot[2] + length) for spot in spots if spot > spots[0]]
    return found


def hashed_windows(records: pd.DataFrame, length: int) -> Iterator[pd.DataFrame]:
    """Every window of the records: place, mark, start, end, the halves of its 128-bit hash, and sure.

    ``sure`` marks windows that repeat an earlier one of the same few hundred records,
    so a window that all records share is sent on once for each of these portions.
    """
    import xxhash

    for at in range(0, len(records), 500):
        some = records.iloc[at : at + 500]
        contexts = some.context.tolist()
        counts = np.array([len(c) - length + 1 for c in contexts])
        digests = b"".join(xxhash.xxh3_128_digest(c[k : k + length]) for c, n in zip(contexts, counts.tolist()) for k in range(n))
        one, two = np.frombuffer(digests, "<i8").reshape(-1, 2).T
        place, mark, start = (np.repeat(some[c].to_numpy(), counts) for c in ("place", "mark", "start"))
        start = start + np.arange(len(start)) - np.repeat(np.cumsum(counts) - counts, counts)
        order = np.lexsort((start, mark, place, two, one))
        one, two, place, mark, start = (x[order] for x in (one, two, place, mark, start))
        new = np.r_[True, (one[1:] != one[:-1]) | (two[1:] != two[:-1])]
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        sure = (place != place[first]) | (mark != mark[first]) | (start != start[first])
        yield pd.DataFrame({"place": place, "mark": mark, "start": start, "end": start + length, "one": one, "two": two, "sure": sure})


def _texts(docs: DataFrame) -> DataFrame:
    """doc_id, text, and what places a document in the corpus: place (its id, null last) and mark (of its text)."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", F.coalesce("doc_id", F.lit(2**63 - 1)).cast("long").alias("place"), F.hash(text).alias("mark"), text.alias("text")
    )


def _within(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(ordered, values), max(0, len(ordered) - 1))
    return ordered[at] == values if len(ordered) else np.zeros(len(values), bool)


def _keys(texts: DataFrame) -> DataFrame:
    """place, mark, hash of the whole text and size of every document."""
    checkpoint_root(texts.sparkSession)
    return texts.select("place", "mark", F.xxhash64("text").alias("whole"), F.octet_length("text").alias("size")).checkpoint()


def _places_suffice(keys: DataFrame) -> bool:
    """Whether no two different texts share an id."""
    return keys.groupBy("place").agg(F.min("mark").alias("a"), F.max("mark").alias("b")).where("a <> b").isEmpty()


def _later_copies(keys: DataFrame) -> DataFrame:
    """place, mark and size of documents whose whole text has an earlier copy."""
    first = keys.groupBy("whole", "size").agg(F.min(F.struct("place", "mark")).alias("first"), F.count("*").alias("copies"))
    found = keys.join(first.where("copies > 1"), ["whole", "size"])
    return found.where(F.struct("place", "mark") != F.col("first")).select("place", "mark", "size").distinct()


def _anchors(texts: DataFrame, length: int) -> DataFrame:
    """A row for each anchor: gram, times, place, mark and start of its first window.

    An anchor's first occurrence in a task is sent to where all tasks' meet, with
    times 1; once the task has seen a second one, it tells that place so with times 2.
    All others are known to repeat: they have times 0 and are dealt out evenly.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = told = np.empty(0, np.int64)
        salt = TaskContext.get().partitionId()
        for batch in batches:
            place, mark = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("place", "mark"))
            for first, data, sizes in chunks(batch.column("text").to_pylist()):
                starts, _, grams, _ = anchored_runs(data, sizes, length)
                if not len(starts):
                    continue
                ends = np.cumsum(sizes)
                grams = grams & SENT
                order = np.argsort(grams, kind="stable")
                starts, grams = starts[order], grams[order]
                doc = np.searchsorted(ends, starts, "right")
                new, more = np.r_[True, grams[1:] != grams[:-1]], np.r_[grams[1:] == grams[:-1], False]
                again = more | _within(grams, seen)
                times = np.where(new & ~_within(grams, told), np.where(again, 2, 1), 0)
                seen, told = np.union1d(seen, grams[new]), np.union1d(told, grams[times == 2])
                deal = np.where(times > 0, grams, (starts + 7919 * salt) * 2654435761 & SENT)
                columns = (deal, times.astype(np.int8), place[first + doc], mark[first + doc], (starts - (ends - sizes)[doc]).astype(np.int32))
                # In the order of the text, neighbouring rows have most of their bytes in common.
                in_text = np.argsort(order)
                yield pa.RecordBatch.from_arrays([pa.array(c[in_text]) for c in columns], names=["gram", "times", "place", "mark", "start"])

    return texts.select("place", "mark", "text").mapInArrow(scan, "gram long, times tinyint, place long, mark int, start int")


def _records(followed: DataFrame, length: int, crowd: int) -> DataFrame:
    """The text around each anchor in ``spots``: gram, place, mark, start, size, lead (to the anchor), context, crowded.

    A task sends ``crowd`` different texts around one anchor to where all tasks' meet;
    the last of them is marked as crowded.  Further ones are too, and are dealt out evenly.

    Where this task has sent the same text from an earlier place, the row has no
    context: its windows are known to repeat, and ``size`` tells how far they reach.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earliest: dict[bytes, tuple[int, int, int]] = {}
        sent: dict[int, int] = {}
        for batch in batches:
            place, mark = batch.column("place").to_pylist(), batch.column("mark").to_pylist()
            spots = batch.column("spots").to_pylist()
            for first, data, sizes in chunks(batch.column("text").to_pylist()):
                starts, counts, grams, leads = anchored_runs(data, sizes, length)
                begins = np.cumsum(sizes) - sizes
                wanted = np.concatenate([np.array(spots[first + i], np.int64) + b for i, b in enumerate(begins.tolist())])
                kept = np.isin(starts, wanted)
                starts, counts, grams, leads = starts[kept], counts[kept], grams[kept], leads[kept]
                doc = np.searchsorted(begins + sizes, starts, "right")
                rows, reach = [], []
                for gram, d, start, size, lead in zip(*(x.tolist() for x in (grams, doc, starts, counts + length - 1, leads))):
                    context, rank = data[start : start + size], (place[first + d], mark[first + d], start - int(begins[d]))
                    known = earliest.get(context)
                    if known is None or rank <= known:
                        earliest[context] = rank
                        times = sent[gram] = sent.get(gram, 0) + 1
                        rows.append((gram if times <= crowd else start * 2654435761, *rank, size, lead, context, times >= crowd))
                    elif reach and reach[0] == d and rank[2] <= reach[1]:
                        # It goes on where the last known repeat ends.
                        reach[1], begun = rank[2] + size, rows[reach[2]]
                        rows[reach[2]] = (*begun[:4], reach[1] - begun[3], 0, None, False)
                    else:
                        reach = [d, rank[2] + size, len(rows)]
                        rows.append((start * 2654435761, *rank, size, 0, None, False))
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int8(), pa.binary(), pa.bool_())
                columns = zip(*rows) if rows else [[]] * 8
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)],
                    names=["gram", "place", "mark", "start", "size", "lead", "context", "crowded"],
                )

    return followed.mapInArrow(scan, "gram long, place long, mark int, start int, size int, lead tinyint, context binary, crowded boolean")


def _ranges(records: DataFrame, length: int) -> DataFrame:
    """Byte ranges of repeated windows: place, mark, start, end."""
    names = ["place", "mark", "start", "end"]

    def known(ranges: pd.DataFrame) -> pd.DataFrame:
        # They need not meet others, so their places deal them out.
        deal = ranges.place.to_numpy(np.int64) * 2654435761 + ranges.start.to_numpy(np.int64)
        return ranges.assign(one=deal, two=0, sure=True)

    def resolved(records: pd.DataFrame) -> Iterator[pd.DataFrame]:
        crowded = records.gram.isin(records.gram[records.crowded.astype(bool)])
        yield known(pd.DataFrame(repeated_windows(records[~crowded], length), columns=names))
        yield from hashed_windows(records[crowded], length)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            repeats = batch[batch.context.isna()]
            yield known(repeats.assign(end=repeats.start + repeats["size"])[names])
            batch = batch[batch.context.notna()]
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if len(held):
                # The last anchor may go on in the next batch.
                whole = held.gram != held.gram.iloc[-1]
                yield from resolved(held[whole])
                held = held[~whole]
        if held is not None and len(held):
            yield from resolved(held)

    found = records.repartition("gram").sortWithinPartitions("gram").mapInPandas(
        scan, "place long, mark int, start int, end int, one long, two long, sure boolean"
    )
    spot = F.struct("place", "mark", "start")
    earliest = F.min(F.when(~F.col("sure"), spot)).over(Window.partitionBy("one", "two"))
    return found.withColumn("repeats", F.col("sure") | (spot > earliest)).where("repeats").select(names)


def remove_ranges(text: str, starts: list[int], ends: list[int]) -> tuple[bytes, int, int]:
    """The text's bytes without the given ranges, the number of bytes removed and of gaps."""
    raw = text.encode()
    kept, at, removed, spans = [], 0, 0, 0
    for start, end in sorted(zip(starts, ends)):
        if start > at or not spans:
            kept.append(raw[at:start])
            removed, spans, at = removed + end - start, spans + 1, end
        elif end > at:
            removed, at = removed + end - at, end
    return b"".join([*kept, raw[at:]]), removed, spans


def remove_repeats(docs: DataFrame, length: int = 100, crowd: int = 256) -> DataFrame:
    """Every document without the bytes of passages that start earlier in the corpus.

    Returns doc_id, n_bytes, n_removed, n_spans (gaps) and kept (the remaining bytes,
    which may end inside a character).  Matches never cross documents.  A null text
    is empty; documents without an id come last; rows that repeat an id and its text
    are one document and share its result; an empty table gives no rows.  Anchors with
    ``crowd`` different texts around them in one task are spread over many tasks.
    """
    texts = _texts(docs)
    keys = _keys(texts)
    if _places_suffice(keys):
        # Every shuffle below is smaller with one mark for all.
        texts, keys = texts.withColumn("mark", F.lit(0)), keys.withColumn("mark", F.lit(0))
    anchors = _anchors(texts, length).withColumn("met", F.sum("times").over(Window.partitionBy("gram")))
    spots = anchors.where("times <> 1 or met > 1").groupBy("place", "mark").agg(F.collect_set("start").alias("spots"))
    # A copy of a whole document goes as one piece; only other documents are followed up.
    copies = _later_copies(keys)
    spots = spots.join(copies, ["place", "mark"], "left_anti")
    # Both joins deal the texts out in the same way, so Spark shuffles them once.
    ranges = _ranges(_records(texts.join(spots.hint("shuffle_hash"), ["place", "mark"]), length, crowd), length)
    whole = copies.where(F.col("size") >= length).select("place", "mark", F.lit(0).alias("start"), F.col("size").alias("end"))
    gaps = ranges.union(whole).groupBy("place", "mark").agg(F.collect_list(F.struct("start", "end")).alias("gaps"))

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def remove(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = [remove_ranges(t, [] if a is None else a, [] if b is None else b) for t, a, b in zip(text, starts, ends)]
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    found = texts.join(gaps.hint("shuffle_hash"), ["place", "mark"], "left")
    found = found.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), remove("text", "gaps.start", "gaps.end").alias("found"))
    return found.select("doc_id", "n_bytes", "found.n_removed", "found.n_spans", "found.kept")
