"""Finds benchmark passages in documents by a prefix-filtered set join.

Every ``length`` neighbouring words of a benchmark item are a window.  A document can
only hold a window if it holds all the window's shingles, so one of them is enough to
look for: the one that is rarest in the documents.  Documents are joined with these
shingles alone; the place of the shingle in the window and the ends of the document
bound where the window can lie, and its words are then compared one by one.

Tasks drop all other shingles before the join by a bit table of fixed size, which lets
through every shingle that is looked for and few others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.llm.fingerprints import mix
from ticketscope.operators.rollup import join_spread
from ticketscope.sources.storage import checkpoint_root

SHINGLE = 3
BITS = 26  # the bit table has 2**BITS bits
BROADCAST_WINDOWS = 100_000  # more windows than these are joined by shuffle, each shingle spread over many tasks
CHUNK = 1 << 21
_LETTERS = {c for c in range(256) if c >= 128 or chr(c).isalnum()}
#: Every byte in lower case, or a space if it belongs to no word.
PLAIN = bytes(ord(chr(c).lower()) if c < 128 and c in _LETTERS else c if c in _LETTERS else 32 for c in range(256))


class Words:
    """The words of several texts in one row: where each begins and ends in ``data``, its text, and a hash."""

    def __init__(self, texts: list[str | None]):
        self.texts = len(texts)
        raw = [(t or "").encode() for t in texts]
        # Room on both sides lets eight bytes be read anywhere.
        self.data = b" " * 8 + b" ".join(raw).translate(PLAIN) + b" " * 8
        inside = np.frombuffer(self.data, np.uint8) != 32
        borders = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.begin, self.end = borders[::2], borders[1::2]
        ends = np.cumsum([len(r) + 1 for r in raw]) + 8
        self.text = np.searchsorted(ends, self.begin, "right")
        eight, size = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,)), self.end - self.begin
        unused = np.uint64(8) * np.maximum(8 - size, 0).astype(np.uint64)
        # First and last eight bytes and the size; words that agree in them are told apart when they are compared.
        self.hashes = mix(mix(eight[self.begin] << unused, 1) ^ eight[self.end - 8] >> unused ^ size.astype(np.uint64), 2)

    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.texts)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``size`` words within a text."""
        n = max(0, len(self.hashes) - size + 1)
        hashes = np.full(n, size, np.uint64)
        for i in range(size):
            hashes = mix(hashes ^ self.hashes[i : i + n], 3)
        first = np.flatnonzero(self.text[:n] == self.text[size - 1 : size - 1 + n])
        return first, hashes[first].view(np.int64)

    def between(self, first: int, last: int) -> list[str]:
        """Words from ``first`` up to, but without, ``last``."""
        return [w.decode() for w in self.data[self.begin[first] : self.end[last - 1]].split()] if last > first else []


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Rows of about ``CHUNK`` bytes of text with their words."""
    for batch in batches:
        number = np.cumsum(batch.column("size").to_numpy()) // CHUNK
        borders = np.flatnonzero(np.r_[True, number[1:] != number[:-1], True])
        for i, j in zip(borders, borders[1:]) if len(batch) else ():
            part = batch.slice(i, j - i)
            yield part, Words(part.column("text").to_pylist())


def _sized(table: DataFrame, key: str) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return table.select(key, text.alias("text"), F.octet_length(text).alias("size"))


def windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Different windows of all items: words, shingles (hashes) and items (ids as text) that have the window."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in _chunks(batches):
            ends = np.cumsum(words.counts())
            for i, (begin, end) in enumerate(zip([0, *ends], ends)):
                if end > begin:
                    own = words.between(begin, end)
                    first, hashes = words.shingles(min(SHINGLE, end - begin))
                    columns = [part.column("item_id").slice(i, 1), pa.array([own]), pa.array([hashes[(first >= begin) & (first < end)]])]
                    yield pa.RecordBatch.from_arrays(columns, names=["item", "words", "shingles"])

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    found = _sized(items, "item_id").mapInArrow(scan, "item string, words array<string>, shingles array<long>")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    cut = F.transform(starts, lambda i: F.struct(F.slice("words", i, length).alias("words"), F.slice("shingles", i, length - SHINGLE + 1).alias("shingles")))
    return found.select("item", F.inline(cut)).groupBy("words", "shingles").agg(F.collect_set("item").alias("items"))


def bit_table(shingles: DataFrame) -> np.ndarray:
    """Bits at the places of a column ``shingle``, in numbers of 64; its size does not depend on the rows."""
    place = F.shiftrightunsigned("shingle", 64 - BITS)
    rows = shingles.groupBy(F.shiftright(place, 6).alias("row")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))).alias("bits"))
    table, rows = np.zeros(1 << BITS - 6, np.int64), rows.toPandas()
    table[rows.row.to_numpy(np.int64)] = rows.bits
    return table.view(np.uint64)


def listed(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether the table has each shingle's bit."""
    place = hashes.view(np.uint64) >> np.uint64(64 - BITS)
    return table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1


def _rarest(found: DataFrame, texts: DataFrame, sizes: list[int]) -> DataFrame:
    """For each window the shingle that fewest places in the documents have: words, items, shingle, offset.

    Windows with a shingle that no document has are left out.
    """
    each = found.select("words", "items", F.posexplode("shingles").alias("offset", "shingle"))
    sent = texts.sparkSession.sparkContext.broadcast(bit_table(each))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _chunks(batches):
            hashes = np.concatenate([words.shingles(size)[1] for size in sizes])
            known, times = np.unique(hashes[listed(hashes, sent.value)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(times)], names=["shingle", "times"])

    counts = texts.select("text", "size").mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    least = F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "offset", "shingle")).alias("least")
    rarest = each.join(counts, "shingle", "left").groupBy("words", "items").agg(least)
    return rarest.where("least.times > 0").select("words", "items", "least.shingle", "least.offset").checkpoint()


def _candidates(texts: DataFrame, looked_for: DataFrame, sizes: list[int], length: int) -> DataFrame:
    """doc_id, n_words and spots of every document: shingles that are looked for, with the words around them."""
    sent = texts.sparkSession.sparkContext.broadcast(bit_table(looked_for))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in _chunks(batches):
            counts = words.counts()
            ends, spots = np.cumsum(counts), [[] for _ in counts]
            for size in sizes:
                first, hashes = words.shingles(size)
                kept = listed(hashes, sent.value)
                for at, shingle in zip(first[kept].tolist(), hashes[kept].tolist()):
                    text = words.text[at]
                    begin = max(at - length + 1, ends[text] - counts[text])
                    around = words.between(begin, min(at + length, ends[text]))
                    spots[text].append({"shingle": shingle, "at": at - ends[text] + counts[text], "before": at - begin, "around": around})
            columns = [part.column("doc_id"), pa.array(counts), pa.array(spots, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "spots"])

    kind = pa.list_(pa.struct({"shingle": pa.int64(), "at": pa.int32(), "before": pa.int32(), "around": pa.list_(pa.string())}))
    columns = "n_words long, spots array<struct<shingle: long, at: int, before: int, around: array<string>>>"
    found = texts.mapInArrow(scan, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {columns}")
    return found.withColumn("row", F.monotonically_increasing_id()).checkpoint()


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Which words of every document lie in passages of ``length`` words that a benchmark item has too.

    Words are runs of letters, digits and all non-ASCII characters, A to Z in lower case.  An
    item with fewer words is looked for as a whole.  Returns doc_id, n_words, n_hit (words in
    such passages) and items (ids as text, sorted).  Null and empty texts have no words; every
    row is a document of its own, also where it repeats another; items that repeat an id
    are one; an empty benchmark is found nowhere and an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    texts = _sized(docs, "doc_id")
    found = windows(benchmark, length).checkpoint()
    sizes = sorted(r.size for r in found.select(F.least(F.size("words"), F.lit(SHINGLE)).alias("size")).distinct().collect()) or [SHINGLE]
    looked_for = _rarest(found, texts, sizes)
    documents = _candidates(texts, looked_for, sizes, length)
    spots = documents.where(F.size("spots") > 0).select("row", F.inline("spots"))
    if looked_for.count() <= BROADCAST_WINDOWS:
        met = spots.join(F.broadcast(looked_for), "shingle")
    else:
        met = join_spread(spots, looked_for, "shingle", "row")
    begin, size = F.col("before") - F.col("offset"), F.size("words")
    within = met.where((begin >= 0) & (begin + size <= F.size("around")))
    hits = within.where(F.slice("around", begin + 1, size) == F.col("words")).select(
        "row", "items", F.struct((F.col("at") - F.col("offset")).alias("begin"), (F.col("at") - F.col("offset") + size).alias("end")).alias("range"))
    hits = hits.groupBy("row").agg(F.array_sort(F.collect_set("range")).alias("ranges"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate(
        "ranges", F.struct(F.lit(0).alias("upto"), F.lit(0).alias("hit")),
        lambda a, r: F.struct(F.greatest(a["upto"], r["end"]).alias("upto"), (a["hit"] + F.greatest(r["end"] - F.greatest(a["upto"], r["begin"]), F.lit(0))).alias("hit")),
    )
    return documents.join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce(covered["hit"], F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
