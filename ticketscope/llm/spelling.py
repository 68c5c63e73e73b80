"""Groups spelling variants: words that differ by one letter, and the frequent word each stands for.

One edit changes the letter counts of a word by one letter more, one fewer, or both, so
their L1 distance is at most two.  A k-d tree over letter counts splits words by how often
they hold a letter; a search enters only boxes that one edit can reach, once for words of
the same length and once for words that are one letter longer.  The letters' order is
compared within the boxes.

The first levels of the trees cut each length's words into blocks of bounded size, which
tasks search on their own; every word is sent to all blocks that hold words near it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.sources.storage import checkpoint_root

LETTERS = 64  # counts of a word; letters whose numbers agree modulo 64 share one
BOX = 16  # words in the smallest boxes
BLOCK = 50_000  # words that one task searches at once
SAMPLE = 200_000  # words, about, whose letter counts decide where blocks are cut; it never changes what is found
AT_ONCE = 1 << 20  # pairs of words that are compared at once
LOW, HIGH = np.uint64(0x7F7F7F7F7F7F7F7F), np.uint64(0x8080808080808080)


def document_words(docs: DataFrame) -> DataFrame:
    """doc_id and word for each run of Latin letters in the documents, A to Z in lower case; a null text has none."""
    low = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(low, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def codes(words: np.ndarray | list[str], length: int) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(-1, length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each word holds each letter."""
    spots = np.arange(len(letters))[:, None] * LETTERS + letters % LETTERS
    counts = np.bincount(spots.ravel(), minlength=len(letters) * LETTERS)
    return np.minimum(counts, 127).astype(np.int8).reshape(-1, LETTERS)


@dataclass
class Tree:
    """Inner nodes hold a letter and a count; words with more of that letter go to ``more``, others to ``fewer``.

    A child below zero is a box, -1 the first.
    """

    letter: np.ndarray
    count: np.ndarray
    fewer: np.ndarray
    more: np.ndarray

    def near(self, counts: np.ndarray, added: int, removed: int) -> tuple[np.ndarray, np.ndarray]:
        """Boxes with words that have up to ``added`` letters more and ``removed`` fewer: numbers of words and boxes."""
        found = []
        word, node = np.arange(len(counts)), np.zeros(len(counts), np.int64) - (len(self.letter) == 0)
        plus, minus = np.full(len(counts), added, np.int8), np.full(len(counts), removed, np.int8)
        while len(word):
            boxed = node < 0
            found.append((word[boxed], -1 - node[boxed]))
            word, node, plus, minus = (x[~boxed] for x in (word, node, plus, minus))
            over = counts[word, self.letter[node]] - self.count[node]
            own = np.where(over > 0, self.more[node], self.fewer[node])
            # One letter more or fewer crosses a border that is that near.
            up, down = (over == 0) & (plus > 0), (over == 1) & (minus > 0)
            word = np.concatenate([word, word[up], word[down]])
            node = np.concatenate([own, self.more[node[up]], self.fewer[node[down]]])
            plus, minus = np.concatenate([plus, plus[up] - 1, plus[down]]), np.concatenate([minus, minus[up], minus[down] - 1])
        words, boxes = zip(*found) if found else ((word,), (node,))
        return np.concatenate(words), np.concatenate(boxes)


def grow(counts: np.ndarray, most: int) -> tuple[Tree, np.ndarray]:
    """A tree whose boxes hold about ``most`` words at most, and each word's box."""
    nodes, box = [], np.zeros(len(counts), np.int64)
    boxes, waiting = 0, [(np.arange(len(counts)), None, 0)]
    while waiting:
        rows, parent, side = waiting.pop()
        # A thousand of a node's words tell well enough which border halves it.
        some = counts[rows[:: len(rows) // 1000 + 1]]
        shares = np.array([(some > t).mean(0) for t in range(4)]) if len(rows) > most else np.zeros((1, 1))
        count, letter = np.unravel_index(np.abs(shares - 0.5).argmin(), shares.shape)
        more = counts[rows, letter] > count
        if len(rows) <= most or more.all() or not more.any():
            boxes, place = boxes + 1, -1 - boxes
            box[rows] = boxes - 1
        else:
            place = len(nodes)
            nodes.append([letter, count, 0, 0])
            waiting += [(rows[~more], place, 2), (rows[more], place, 3)]
        if parent is not None:
            nodes[parent][side] = place
    return Tree(*np.array(nodes, np.int64).reshape(-1, 4).T), box


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words of the same length, eight folded letters a number, may differ in one letter alone."""
    differing = np.zeros(len(a), np.uint8)
    for x in (a ^ b).T:
        differing += np.bitwise_count(((x & LOW) + LOW | x) & HIGH)
    return differing <= 1


def folded(letters: np.ndarray) -> np.ndarray:
    """A byte for each letter, eight of them in one number."""
    small = ((letters ^ letters >> 8) & 0xFF).astype(np.uint8)
    return np.pad(small, ((0, 0), (0, -small.shape[1] % 8))).view("<u8")


def one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the longer word is the shorter one with one letter inserted."""
    before = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(1)
    after = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return before + after >= short.shape[1]


def near_words(words: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of ``others`` and ``words`` that are one edit apart; others are as long as the words or one letter shorter."""
    length, size = len(words[0]), len(others[0])
    known, asked = codes(words, length), codes(others, size)
    tree, box = grow(letter_counts(known), BOX)
    order = np.argsort(box, kind="stable")
    known, held = known[order], np.bincount(box)
    begin = np.cumsum(held) - held
    small = (folded(known), folded(asked))
    found = []
    for start in range(0, len(asked), 4096):
        word, reached = tree.near(letter_counts(asked[start : start + 4096]), 1, int(size == length))
        ends = np.cumsum(held[reached])
        borders = np.searchsorted(ends, np.arange(0, ends[-1] + AT_ONCE, AT_ONCE))
        for i, j in zip(borders, borders[1:]):
            times = held[reached[i:j]]
            left = start + np.repeat(word[i:j], times)
            right = np.arange(len(left)) + np.repeat(begin[reached[i:j]] - np.cumsum(times) + times, times)
            if size == length:
                kept = one_replaced(small[1][left], small[0][right])
                left, right = left[kept], right[kept]
                kept = (asked[left] != known[right]).sum(1) == 1
            else:
                kept = one_inserted(asked[left], known[right])
            found.append((left[kept], order[right[kept]]))
    left, right = zip(*found)
    return np.concatenate(left), np.concatenate(right)


def _blocks(words: DataFrame) -> dict[int, Tree]:
    """For each length with more words than a block holds, the tree that cuts them into blocks."""
    many = dict(words.groupBy("length").count().where(F.col("count") > BLOCK).collect())
    drawn = F.pmod(F.xxhash64("word"), F.lit(max(1, sum(many.values())))) < SAMPLE
    sample = words.where(F.col("length").isin(list(many)) & drawn).select("word", "length").toPandas()
    return {length: grow(letter_counts(codes(own.word, length)), max(1, len(own) * BLOCK // many[length]))[0] for length, own in sample.groupby("length")}


def _sent(words: DataFrame) -> DataFrame:
    """Every word with the blocks that it is in or near to: size (letters of the block's words), block, own, word, n."""
    trees = _blocks(words)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby("length"):
                counts = letter_counts(codes(rows.word, length))
                for size, removed in ((length, 1), (length + 1, 0)):
                    row, block, own = np.arange(len(rows)), np.zeros(len(rows), np.int64), np.full(len(rows), size == length)
                    if size in trees:
                        row, block = trees[size].near(counts, 1, removed)
                        home = np.empty(len(rows), np.int64)
                        home[trees[size].near(counts, 0, 0)[0]] = trees[size].near(counts, 0, 0)[1]
                        own = (block == home[row]) & (size == length)
                    sent = pd.DataFrame({"size": size, "block": block, "own": own, "word": rows.word.to_numpy()[row], "n": rows.n.to_numpy()[row]})
                    yield sent.drop_duplicates(["block", "word"])

    return words.mapInPandas(send, "size int, block int, own boolean, word string, n long")


def near_pairs(words: DataFrame) -> DataFrame:
    """Each word with each other one that is one edit away: word, near, near_n.  ``words`` has word, n and length."""
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        word, n, own = rows.word.to_numpy(object), rows.n.to_numpy(), np.flatnonzero(rows.own)
        same = (rows.word.str.len() == rows["size"]).to_numpy()
        found = [np.empty((2, 0), np.int64)]
        for others in (np.flatnonzero(same), np.flatnonzero(~same)):
            if len(own) and len(others):
                i, j = near_words(word[own], word[others])
                found.append(np.array([others[i], own[j]]))
        # Words of one length find each other from both sides.
        one, other = np.concatenate([*found, *(f[::-1] for f in found if len(f[0]) and not same[f[0][0]])], axis=1)
        return pd.DataFrame({"word": word[one], "near": word[other], "near_n": n[other]})

    return _sent(words).groupBy("size", "block").applyInPandas(search, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one: word, root.

    A form is at least as frequent as the word times a factor above one, so chains are
    short and have no circles; each round doubles how far a word has come.
    """
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def spelling_variants(occurrences: DataFrame, shortest: int = 7, least: int = 2, factor: int = 10) -> DataFrame:
    """Spelling variants among the words of a corpus, from a column ``word`` with a row for each occurrence.

    Words of at least ``shortest`` letters that occur ``least`` times are compared.  Returns
    word, form (the most frequent word one edit away, if it occurs at least ``factor`` times
    as often; of equally frequent ones the first in code-point order), root (the form of the
    form and so on; the word itself if it has none), n, n_near (words one edit away) and
    form_n.  Null words don't count; an empty table gives no rows.
    """
    checkpoint_root(occurrences.sparkSession)
    counted = occurrences.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = counted.where(F.col("n") >= least).withColumn("length", F.char_length("word")).checkpoint()
    # The greatest count, then the smallest word, is the smallest of (-count, word).
    near = near_pairs(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    frequent = -F.col("best.n") >= factor * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, -F.col("best.n")).alias("form_n"),
    ).checkpoint()
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
