"""SimHash fingerprints and the groups of documents whose fingerprints nearly agree.

Fingerprints within d bits are found by equality alone.  The 64 bits are cut into
just enough segments that two such fingerprints differ by at most one bit in some
segment.  Each segment is indexed under its variants with one bit blanked, so the
two fingerprints meet under a common variant, where the whole distance is checked.

Copies share one fingerprint and are indexed once.  Fingerprints that meet under
one variant are joined by a spanning forest, not by all their pairs, and the
forest's links lead to connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.llm.components import connected_components
from ticketscope.sources.storage import checkpoint_root

BYTE_BITS = np.array([[b >> i & 1 for i in range(8)] for b in range(256)])


def fingerprint(text: str | None, words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of one text; 0 without any word."""
    import xxhash

    # bytes.split() cuts at exactly the six ASCII white-space characters.
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined, hashed = b" ".join(parts), xxhash.xxh64_intdigest
    if len(parts) <= words:
        return hashed(joined, 42)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    hashes = np.array([hashed(joined[a:b], 42) for a, b in zip(starts, ends[words - 1 :].tolist())], "<u8")
    lanes = hashes.view(np.uint8).reshape(-1, 8)
    result = 0
    for i in range(8):
        set_bits = np.bincount(lanes[:, i], minlength=256) @ BYTE_BITS
        result |= sum(1 << int(b) for b in np.flatnonzero(2 * set_bits > len(hashes))) << 8 * i
    return result


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id, mark (a hash of the text) and the fingerprint as a signed long, one row for each row."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("mark"), pa.array(found.view(np.int64))], names=["doc_id", "mark", "fp"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("mark"), "text").mapInArrow(scan, f"doc_id {kind}, mark long, fp long")


def blanked_variants(fps: DataFrame, bits: int) -> DataFrame:
    """Every fingerprint under each segment variant with one bit blanked: columns variant, fp."""
    segments = bits // 2 + 1
    borders = [64 * i // segments for i in range(segments + 1)]
    variants = []
    for low, high in zip(borders, borders[1:]):
        segment = F.shiftrightunsigned("fp", low).bitwiseAND((1 << high - low) - 1) if high - low < 64 else F.col("fp")
        for bit in range(high - low):
            rest = segment.bitwiseAND(~(1 << bit))
            # The segment, the blanked bit and the blanked value name the variant.
            variants.append(F.xxhash64(F.lit(low + bit), rest) if high - low > 57 else rest + F.lit((low + bit) << (high - low)))
    return fps.select(F.explode(F.array(*variants)).alias("variant"), "fp")


def spanning_links(fps: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """A spanning forest of distinct fingerprints (unsigned) linked at ``bits`` or fewer differing bits.

    Each fingerprint looks for new neighbours among those not yet reached.  In a
    large group it looks up the values that may lie near instead, so the work grows
    with the group's size, not its square.
    """
    fps = np.sort(fps)
    varying = int(np.bitwise_or.reduce(fps ^ fps[0]))
    places = [1 << i for i in range(64) if varying >> i & 1]
    near = None
    if len(fps) > 20_000 and len(places) <= 40:
        near = np.array([sum(c) for k in range(1, bits + 1) for c in combinations(places, k)], np.uint64)
    links, rest = [], np.ones(len(fps), bool)
    for first in range(len(fps)):
        if not rest[first]:
            continue
        rest[first], queue = False, [first]
        while queue:
            at = queue.pop()
            if near is not None:
                wanted = fps[at] ^ near
                found = np.minimum(np.searchsorted(fps, wanted), len(fps) - 1)
                found = found[(fps[found] == wanted) & rest[found]]
            else:
                left = np.flatnonzero(rest)
                found = left[np.bitwise_count(fps[left] ^ fps[at]) <= bits]
            rest[found] = False
            links += [(int(fps[at]), int(fps[i])) for i in found]
            queue += found.tolist()
    return links


def near_links(fps: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``bits`` bits of each other, directly or by others."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = np.empty(0, np.int64), np.empty(0, np.uint64)

        def link(keys, values):
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, int)
            sizes = np.diff(np.r_[starts, len(keys)])
            pairs = starts[sizes == 2]
            pairs = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= bits]
            a, b = [values[pairs]], [values[pairs + 1]]
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                if found := spanning_links(values[start : start + size], bits):
                    x, y = np.array(found, np.uint64).T
                    a.append(x)
                    b.append(y)
            sides = (pa.array(np.concatenate(x).view(np.int64)) for x in (a, b))
            return pa.RecordBatch.from_arrays(list(sides), names=["a", "b"])

        for batch in batches:
            keys = np.concatenate([held_keys, batch.column("variant").to_numpy(zero_copy_only=False)])
            values = np.concatenate([held, batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint64)])
            # The last variant may go on in the next batch.
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            held_keys, held = keys[cut:], values[cut:]
            yield link(keys[:cut], values[:cut])
        yield link(held_keys, held)

    variants = blanked_variants(fps, bits)
    return variants.repartition("variant").sortWithinPartitions("variant").mapInArrow(scan, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """Groups of documents connected by fingerprints that differ in ``bits`` or fewer bits.

    Returns for each row doc_id, mark, fp (signed), component_id (the smallest doc_id
    of its group) and first (whether the row stands for its group: that doc_id and,
    among its texts, the smallest mark).  Null and blank texts have fingerprint 0 and
    are linked like any other; ids that are null count last, so component_id is null
    only where a whole group has none; an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, words).checkpoint()
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "mark")
    distinct = prints.groupBy("fp").agg(F.min(place).alias("first")).checkpoint()
    roots = connected_components(near_links(distinct.select("fp"), bits))
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("first"))
    names = rooted.select("fp", "root").join(groups, "root").select("fp", "first")
    return prints.join(names, "fp").select(
        "doc_id", "mark", "fp", F.col("first.doc_id").alias("component_id"), (place == F.col("first")).alias("first")
    )


def keep_one_of_each(docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """The documents without all but one of each group of near duplicates, columns unchanged.

    The one with the smallest doc_id stays; of rows repeated whole, one.
    """
    kept = near_duplicates(docs, words, bits).where("first").select("doc_id", "mark").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_mark"))
    same = rows.id.eqNullSafe(kept.doc_id) & (rows.text_mark == kept.mark)
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "text_mark"]).select("row.*")
