"""Text quality by regularised quadratic discriminant analysis.

Each document is described by a fixed set of statistics, brought near a normal
shape by logarithms and square roots.  For each class a mean and a covariance are
estimated over all labelled documents (tasks send sums, not rows), the covariance
shrunk towards the pooled one and a diagonal.  A document's score compares its two
Mahalanobis log-densities, computed with Cholesky factors that are kept in the
model.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketscope.llm.labels import learnable
from ticketscope.sources.storage import checkpoint_root

SENTENCE_END = re.compile(rb"[.!?]+")
SYMBOLS = np.zeros(256, bool)
SYMBOLS[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"!?()-"]] = True
FEATURES = (
    "words", "mean_word", "upper", "digits", "symbols", "marks", "other_bytes", "distinct_words",
    "distinct_lines", "words_per_sentence", "symbol_words", "commonest_word", "letter_evenness", "distinct_sentences",
)


def describe(text: str | None) -> np.ndarray:
    """The transformed statistics of one whole text; all are finite for any text."""
    raw = (text or "").encode()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = raw.split(), raw.split(b"\n")
    solid, number = max(1, len(raw) - int(counts[[9, 10, 11, 12, 13, 32]].sum())), max(1, len(words))
    sentences = SENTENCE_END.split(raw)
    seen: dict[bytes, int] = {}
    for word in words:
        seen[word] = seen.get(word, 0) + 1
    letters = counts[97:123] + counts[65:91]
    share = letters[letters > 0] / max(1, letters.sum())
    ends = np.bincount(np.frombuffer(bytes(w[-1] for w in words), np.uint8), minlength=256)
    return np.array([
        np.log1p(len(words)),
        np.log(solid / number),
        np.sqrt(counts[65:91].sum() / solid),
        np.sqrt(counts[48:58].sum() / solid),
        np.sqrt(counts[SYMBOLS].sum() / solid),
        np.sqrt((counts[33] + counts[63] + counts[44] + counts[46]) / solid),
        np.sqrt(counts[128:].sum() / solid),
        len(seen) / number**0.85,
        np.sqrt(len(set(lines)) / len(lines)),
        np.log(number / len(sentences)),
        np.sqrt(ends[SYMBOLS].sum() / number),
        np.log(max(seen.values(), default=1) / number),
        -(share * np.log(share)).sum(),
        np.sqrt(len(set(sentences)) / len(sentences)),
    ])


def describe_documents(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of every document, stored so that texts are read once."""
    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([describe(t) for t in texts])

    checkpoint_root(docs.sparkSession)
    return docs.select("doc_id", statistics("text").alias("x")).checkpoint()


@dataclass(frozen=True)
class QualityModel:
    """Both classes' means and Cholesky factors of their covariances, and the log prior odds."""

    means: tuple[np.ndarray, np.ndarray]
    factors: tuple[np.ndarray, np.ndarray]
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Score of class 1 (0 to 1) for rows of statistics.

        Log-densities are averaged over the statistics, which keeps far-off documents
        in order instead of rounding their scores to 0 or 1.
        """
        density = []
        for mean, factor in zip(self.means, self.factors):
            z = np.linalg.solve(factor, (x - mean).T)
            density.append(-0.5 * (z**2).sum(0) - np.log(np.diag(factor)).sum())
        odds = (density[1] - density[0] + self.prior) / x.shape[1]
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit(moments: dict[int, tuple[int, np.ndarray, np.ndarray]], pooled: float = 0.1, ridge: float = 0.02) -> QualityModel:
    """A model from each class's count, sum and sum of outer products.

    ``pooled`` and ``ridge`` are the shares of the pooled covariance and of its
    diagonal in each class's own.  A class without documents takes the other's
    place, so that every score is then 0.5.
    """
    size = len(FEATURES)
    empty = (0, np.zeros(size), np.zeros((size, size)))
    both = [moments.get(label, empty) for label in (0, 1)]
    if not all(n for n, _, _ in both):
        both = [max(both, key=lambda m: m[0])] * 2
    means = [s / max(1, n) for n, s, _ in both]
    scatter = [ss - n * np.outer(m, m) for (n, _, ss), m in zip(both, means)]
    total = sum(n for n, _, _ in both)
    common = sum(scatter) / max(1, total)
    diagonal = np.diag(np.diag(common) + 1e-4)
    factors = [
        np.linalg.cholesky((1 - pooled - ridge) * s / max(1, n) + pooled * common + ridge * diagonal + 1e-6 * np.eye(size))
        for s, (n, _, _) in zip(scatter, both)
    ]
    return QualityModel(tuple(means), tuple(factors), float(np.log((both[1][0] + 1) / (both[0][0] + 1))))


def learn(described: DataFrame, labels: DataFrame, parts: int = 3, part: int = 1) -> QualityModel:
    """Fit on every labelled document outside the held-out part."""
    size = len(FEATURES)

    def sums(batches):
        total = {0: np.zeros(1 + size + size * size), 1: np.zeros(1 + size + size * size)}
        for batch in batches:
            for label in (0, 1):
                x = np.array(batch.x[batch.label == label].tolist()).reshape(-1, size)
                total[label] += np.r_[len(x), x.sum(0), (x.T @ x).ravel()]
        yield pd.DataFrame({"label": [0, 1], "sums": [total[0].tolist(), total[1].tolist()]})

    known = described.join(learnable(labels, "quality", parts, part), "doc_id").select("label", "x")
    by_place = known.mapInPandas(sums, "label int, sums array<double>").select("label", F.posexplode("sums").alias("place", "value"))
    totals: dict[int, np.ndarray] = {}
    for row in by_place.groupBy("label", "place").agg(F.sum("value").alias("value")).collect():
        totals.setdefault(row.label, np.zeros(1 + size + size * size))[row.place] = row.value
    return fit({label: (int(t[0]), t[1 : 1 + size], t[1 + size :].reshape(size, size)) for label, t in totals.items() if t[0]})


def quality(x: Column, model: QualityModel) -> Column:
    """Quality score of a column of statistics."""
    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array(rows.tolist())) if len(rows) else [], dtype=float)

    return score(x)


def score_documents(docs: DataFrame, labels: DataFrame, parts: int = 3, part: int = 1) -> DataFrame:
    """doc_id and quality score of every document.

    Null and empty texts are scored by the same statistics, all of them near 0;
    repeated rows score alike; without labels of both classes every score is 0.5.
    """
    described = describe_documents(docs)
    return described.select("doc_id", quality(F.col("x"), learn(described, labels, parts, part)).alias("score"))
