"""Fingerprints that can be subtracted: invertible Bloom lookup tables of a text's passages.

A text is cut into short passages at places that its own letters choose, so an edit
changes only the passages it touches.  Each passage is hashed into three cells of a
small table; a cell keeps a count, the exclusive or of its digests and a check.
Subtracting two tables leaves what differs between two versions, and peeling cells
with one passage left recovers the differing digests.  If a table is too small for
the difference, peeling gets stuck and is tried again with one that is large enough.

All texts of a batch are worked on together in numpy arrays.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

CELLS = 10  # in each of the three parts of a stored table
RETRIES = 12  # larger tables tried for a difference that a stored table can't hold
UNBROKEN = 64  # bytes without white space after which other places can end a passage
LONGEST = 1024  # bytes of a passage
POWERS = np.cumprod(np.full(LONGEST, 0x9E3779B97F4A7C15, np.uint64))
LENGTH = np.uint64(0xFFFF)
CHECK = np.uint64(0xFFFFFFFF)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well spread 64-bit hash of 64-bit numbers."""
    x = x + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Passages:
    """Digests of the passages of many texts; the low 16 bits of a digest hold the passage's bytes."""

    text: np.ndarray  # number of the text, ascending
    digest: np.ndarray
    texts: int

    def lengths(self) -> np.ndarray:
        return np.bincount(self.text, (self.digest & LENGTH).astype(float), self.texts)


def _counted(begins: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """From each beginning as many numbers as its count says, ``step`` apart."""
    return np.repeat(begins, counts) + step * (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))


def passages(texts: list[str | None]) -> Passages:
    """Cut texts after white space where the sum of the three bytes before is divisible by four; hash each passage.

    Long stretches without white space, as in Chinese or encoded data, are cut where a
    hash of the eight bytes before says so, about every 32 bytes.  What repeats so
    evenly that no place stands out is cut every ``LONGEST`` bytes.
    A passage that repeats within a text counts each time, with a digest of its own.
    """
    raw = [(t or "").encode() for t in texts]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    data = np.frombuffer(b"".join(raw), np.uint8)
    if not len(data):
        return Passages(np.empty(0, np.int64), np.empty(0, np.uint64), len(texts))
    borders = np.cumsum(sizes)
    first = np.zeros(len(data), bool)
    first[(borders - sizes)[sizes > 0]] = True
    first[4:] |= ((data[3:-1] == 32) | (data[3:-1] == 10)) & ((data[:-4] + data[1:-3] + data[2:-2]) & 3 == 0)
    breaks = np.flatnonzero(first | (data == 32) | (data == 10))
    unbroken = np.diff(np.r_[breaks, len(data)]) - UNBROKEN
    inside = _counted(breaks[unbroken > 0] + UNBROKEN, unbroken[unbroken > 0])
    if len(inside):
        before = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))[inside - 8]
        first[inside[mix(before, 6) & np.uint64(31) == 0]] = True
    starts = np.flatnonzero(first)
    more = (np.diff(np.r_[starts, len(data)]) - 1) // LONGEST
    first[_counted(starts[more > 0] + LONGEST, more[more > 0], LONGEST)] = True
    starts = np.flatnonzero(first)
    lengths = np.diff(np.r_[starts, len(data)])
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    terms = (data.astype(np.uint64) + np.uint64(1)) * POWERS[place]
    digest = mix(np.add.reduceat(terms, starts) ^ lengths.astype(np.uint64))
    text = np.searchsorted(borders, starts, "right")
    order = np.lexsort((digest, text))
    text, digest, lengths = text[order], digest[order], lengths[order]
    again = np.r_[False, (text[1:] == text[:-1]) & (digest[1:] == digest[:-1])]
    run = np.arange(len(text)) - np.maximum.accumulate(np.where(again, 0, np.arange(len(text))))
    digest = np.where(run > 0, mix(digest + run.astype(np.uint64), 1), digest)
    return Passages(text, (digest & ~LENGTH) | lengths.astype(np.uint64), len(texts))


@dataclass
class Tables:
    """Tables of many texts in flat arrays; table i has three parts of ``part[i]`` cells, chosen by hashes of ``seed``."""

    part: np.ndarray
    count: np.ndarray
    digests: np.ndarray
    checks: np.ndarray
    seed: int = 0

    def cells(self, table: np.ndarray, digest: np.ndarray) -> np.ndarray:
        """The three cells of each digest, one row a part."""
        begin = 3 * (np.cumsum(self.part) - self.part)
        part = self.part[table]
        return np.array([begin[table] + j * part + (mix(digest, 10 + 3 * self.seed + j) % part.astype(np.uint64)).astype(np.int64) for j in range(3)])

    def add(self, table: np.ndarray, digest: np.ndarray, sign: np.ndarray | int) -> None:
        check = mix(digest, 5) & CHECK
        for cell in self.cells(table, digest):
            np.add.at(self.count, cell, sign)
            np.bitwise_xor.at(self.digests, cell, digest)
            np.bitwise_xor.at(self.checks, cell, check)


def tables(part: np.ndarray, seed: int = 0) -> Tables:
    cells = 3 * int(part.sum())
    return Tables(part, np.zeros(cells, np.int64), np.zeros(cells, np.uint64), np.zeros(cells, np.uint64), seed)


def sketch(found: Passages, cells: int = CELLS) -> Tables:
    """One table of the stored size for each text."""
    result = tables(np.full(found.texts, cells))
    result.add(found.text, found.digest, 1)
    return result


def written(sketched: Tables) -> list[str]:
    """Each table as text: counts (modulo 256), digests and checks of its cells."""
    n = len(sketched.part)
    columns = [sketched.count.astype("u1"), sketched.digests.astype("<u8"), sketched.checks.astype("<u4")]
    rows = [c.reshape(n, -1) for c in columns]
    return [base64.b64encode(b"".join(r[i].tobytes() for r in rows)).decode() for i in range(n)]


def peel(left: Tables, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of differing passages recovered from each subtracted table, and whether all were.

    ``most`` is the number of passages that can differ at all.  Several passages in one
    cell can pass for a single one by chance; taken out, that false digest is found again
    in its other cells, without end.  A table that gives more than ``most`` is stuck.
    """
    owner = np.repeat(np.arange(len(left.part)), 3 * left.part)
    bytes_found, taken = np.zeros(len(left.part)), np.zeros(len(left.part), np.int64)
    look = np.arange(len(owner))
    while len(look):
        single = look[(np.abs(left.count[look]) == 1) & (taken <= most)[owner[look]]]
        digest = left.digests[single]
        own = (left.cells(owner[single], digest) == single).any(axis=0)
        single = single[own & (mix(digest, 5) & CHECK == left.checks[single])]
        if not len(single):
            break
        # A passage may be alone in more than one of its cells.
        order = np.lexsort((left.digests[single], owner[single]))
        single = single[order]
        new = np.r_[True, (owner[single][1:] != owner[single][:-1]) | (left.digests[single][1:] != left.digests[single][:-1])]
        single = single[new]
        table, digest, sign = owner[single], left.digests[single].copy(), -left.count[single]
        bytes_found += np.bincount(table, (digest & LENGTH).astype(float), len(left.part))
        taken += np.bincount(table, minlength=len(left.part))
        left.add(table, digest, sign)
        look = np.unique(left.cells(table, digest))
    filled = np.bincount(owner, (left.count != 0) | (left.digests != 0), len(left.part)) > 0
    return bytes_found, ~filled & (taken <= most)


def likeness(a: Passages, b: Passages, table_a: Tables, table_b: Tables) -> np.ndarray:
    """The share of text that texts i of both sides have in common, from 0 to 1; 1 for two empty texts.

    Only different passages with one digest (a chance of 1 in 2**48 for a pair) resist
    every larger table; they then count as common.
    """
    total = a.lengths() + b.lengths()
    left = tables(table_a.part)
    left.count, left.digests, left.checks = table_a.count - table_b.count, table_a.digests ^ table_b.digests, table_a.checks ^ table_b.checks
    sizes = np.bincount(a.text, minlength=a.texts) + np.bincount(b.text, minlength=b.texts)
    differing, whole = peel(left, sizes)
    larger = 0.5
    for seed in range(1, RETRIES):
        if whole.all():
            break
        again = np.flatnonzero(~whole)
        number = np.full(len(whole), -1)
        number[again] = np.arange(len(again))
        left = tables((sizes[again] * larger).astype(np.int64) + 8, seed)
        for side, sign in ((a, 1), (b, -1)):
            own = number[side.text] >= 0
            left.add(number[side.text[own]], side.digest[own], sign)
        differing[again], whole[again] = peel(left, sizes[again])
        larger = min(2 * larger, 4)
    return np.where(total > 0, 1 - differing / np.maximum(total, 1), 1.0).clip(0, 1)


def fingerprint_versions(text: Column, *versions: Column) -> Column:
    """Fingerprints of a text and of its versions, and how alike the text is to each version.

    A struct of fingerprints (the text's first) and likeness (one for each version).
    Equal texts have equal fingerprints; a null text counts as empty.
    """
    @F.pandas_udf("fingerprints array<string>, likeness array<double>")
    def compare(*columns: pd.Series) -> pd.DataFrame:
        prints, likes = [], []
        sizes = sum(c.str.len().fillna(0) for c in columns).cumsum().to_numpy()
        # About 400,000 characters at a time bound the arrays.
        for _, rows in pd.Series(range(len(sizes))).groupby(sizes // 400_000):
            found = [passages(c.iloc[rows.iloc[0] : rows.iloc[-1] + 1].tolist()) for c in columns]
            sketched = [sketch(f) for f in found]
            prints += zip(*map(written, sketched))
            likes += zip(*(likeness(found[0], f, sketched[0], s) for f, s in zip(found[1:], sketched[1:])))
        return pd.DataFrame({"fingerprints": [list(x) for x in prints], "likeness": [list(x) for x in likes]})

    return compare(text, *versions)
