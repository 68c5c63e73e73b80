"""Toxic spans and scores by a linear-chain conditional random field.

Documents are labelled, words are not.  A word counts as toxic in a toxic
document if it stands in many different surroundings there and in few elsewhere.
Each document names one pair of neighbours for each of its words, the one with the
smallest hash; copies name the same pair, so they cannot vouch for their words.
Word beginnings are judged in the same way, so the model also knows a toxic word by a
form that it never saw.  On sentences labelled in this way a two-state chain
(clean, toxic) learns weights for words, their neighbours and state changes.

Forward-backward gives every word its probability of being toxic.  Their sum over
known words is the number of toxic words to expect in a document, and a logistic curve over that number
and the document's length, fitted to the labels, turns it into a score: one doubtful
word in a long text is chance, two in a short one are not.  Sentences without a word
that the model knows are clean by construction and are not run through the chain.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketscope.llm.labels import learnable
from ticketscope.sources.storage import computed_once

WORD = re.compile(r"\w+")
SENTENCE = re.compile(r"[^.!?\n]+")
BLANK_SCORE = 0.001
# Lengths of the word beginnings that can count as toxic.
SHORTEST, LONGEST = 5, 8


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the toxic state against the clean one."""

    words: dict[str, float]  # a trailing * marks a word's beginning
    bias: float
    neighbour: float
    changes: np.ndarray  # log weights from state to state
    document: tuple[float, float, float] = (4.0, 0.0, 3.0)  # weights of toxic words, of length, and constant


def forms(word: str) -> list[str]:
    """The word and its beginnings, longest first."""
    return [word, *(word[:k] + "*" for k in range(min(LONGEST, len(word) - 1), SHORTEST - 1, -1))]


def known_form(word: str, known) -> str | None:
    """The longest form of ``word`` that is among the known ones."""
    return next((f for f in forms(word) if f in known), None)


def marginals(scores: np.ndarray, lengths: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over a batch of padded chains.

    ``scores`` (chains, steps) favours the toxic state.  Returns each step's
    probability of that state, and for neighbouring steps the four pairs' (0 beyond
    a chain's end).
    """
    n, steps = scores.shape
    local, move = np.ones((n, steps, 2)), np.exp(changes)
    top = np.maximum(scores, 0)
    local[..., 0], local[..., 1] = np.exp(-top), np.exp(scores - top)
    forward, backward = np.empty((n, steps, 2)), np.ones((n, steps, 2))
    for t in range(steps):
        now = local[:, t] * (forward[:, t - 1] @ move if t else 1)
        forward[:, t] = now / now.sum(1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        now = (local[:, t + 1] * backward[:, t + 1]) @ move.T
        inside = (t + 1 < lengths)[:, None]
        backward[:, t] = np.where(inside, now / now.sum(1, keepdims=True), 1)
    both = forward * backward
    toxic = both[..., 1] / both.sum(-1)
    pairs = forward[:, :-1, :, None] * move * (local[:, 1:] * backward[:, 1:])[:, :, None, :]
    pairs /= pairs.sum((2, 3), keepdims=True)
    pairs *= (np.arange(1, steps) < lengths[:, None])[:, :, None, None]
    return toxic, pairs


def _padded(chains: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(c) for c in chains])
    table = np.zeros((len(chains), lengths.max()), chains[0].dtype)
    for row, chain in zip(table, chains):
        row[: len(chain)] = chain
    return table, lengths


def train(
    sentences: list[tuple[list[str], bool]], toxic_words: list[str], rounds: int = 150, counts_as: tuple[float, float] = (1.0, 1.0)
) -> ToxicityModel:
    """Fit the chain to sentences, each with whether it comes from a toxic document.

    ``counts_as`` has the weight of a sentence from a clean and from a toxic document.
    """
    number = {w: i + 1 for i, w in enumerate(toxic_words)}
    weights, changes = np.zeros(len(toxic_words) + 3), np.zeros((2, 2))
    if sentences:
        ids, lengths = _padded([np.array([number.get(known_form(w, number), 0) for w in words]) for words, _ in sentences])
        real = np.arange(ids.shape[1]) < lengths[:, None]
        known = ids > 0
        origin = np.array([toxic for _, toxic in sentences])[:, None]
        truth, weight = known & origin, np.where(origin, counts_as[1], counts_as[0])
        beside = np.zeros(ids.shape)
        beside[:, 1:] += known[:, :-1]
        beside[:, :-1] += known[:, 1:]
        state = truth.astype(int)
        seen = np.zeros((2, 2))
        np.add.at(seen, (state[:, :-1][real[:, 1:]], state[:, 1:][real[:, 1:]]), (weight * real[:, 1:])[real[:, 1:]])
        speed = [np.zeros_like(weights), np.zeros_like(changes)]
        for step in range(rounds):
            scores = weights[ids] * known + weights[-2] + weights[-1] * beside
            toxic, pairs = marginals(scores, lengths, changes)
            off = (truth - toxic) * real * weight
            slope = np.bincount(ids.ravel(), (off * known).ravel(), len(weights))
            slope[-2], slope[-1] = off.sum(), (off * beside).sum()
            for values, gradient, mean in ((weights, slope - 0.1 * weights, speed[0]), (changes, seen - np.tensordot(weight[:, 0], pairs.sum(1), 1) - 0.1 * changes, speed[1])):
                # Steps of one size in the direction of the smoothed gradient, shrinking over time.
                mean += 0.2 * (gradient - mean)
                values += 0.3 / (1 + step / 50) * mean / (np.abs(mean) + 1)
    return ToxicityModel({w: float(weights[i]) for w, i in number.items()}, float(weights[-2]), float(weights[-1]), changes)


def learn(
    docs: DataFrame, labels: DataFrame, parts: int = 5, part: int = 0, sample: int = 4000,
    evidence: float = 25.0, odds: float = 5.0, most_sentences: int = 6000,
) -> ToxicityModel:
    """Train on labelled documents outside the held-out part.

    The fit is bounded: at most ``sample`` toxic and ``sample`` clean documents,
    chosen by hash, and ``most_sentences`` of their sentences, cut at 60 words; a quarter
    of these have no word that may be toxic.
    Where that thins out one class more than the other, its documents count for more,
    so scores hold for the labels' own share of toxic documents.
    A word is toxic if toxic documents name ``odds`` times as many pairs of neighbours
    for it as clean ones, by their numbers, and chance is ruled out by a likelihood
    ratio (G) of at least ``evidence``.
    """
    known = learnable(labels, "toxic", parts, part)
    by_hash = F.xxhash64("doc_id")
    chosen = known.where("label = 1").orderBy(by_hash).limit(sample).union(known.where("label = 0").orderBy(by_hash).limit(sample))
    # The sample's rows are bounded by its parameters, so they can go to every task.
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "label")
    # It is read three times, the documents once.
    texts = computed_once(texts)

    def surrounded(batches):
        for batch in batches:
            rows = []
            for text, label in zip(batch.text, batch.label):
                words, least = WORD.findall(text.lower()), {}
                for a, w, b in zip(["", *words], words, [*words[1:], ""]):
                    pair = hash_pair(a, b)
                    for form in forms(w):
                        if pair < least.get(form, 2**63):
                            least[form] = pair
                rows += [(w, label, pair) for w, pair in least.items()]
            yield pd.DataFrame(rows, columns=["word", "label", "pair"])

    pairs = texts.mapInPandas(surrounded, "word string, label int, pair long").distinct()
    counts = pairs.groupBy("word").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean"))
    size = {r.label: r["count"] for r in chosen.groupBy("label").count().collect()}
    share = size.get(1, 0) / max(1, sum(size.values()))
    counts_as = class_weights({r.label: r["count"] for r in known.groupBy("label").count().collect()}, size)
    found = counts.where(_surprise(F.col("toxic"), F.col("clean"), share) >= evidence)
    found = found.where(F.col("toxic") * (1 - share) >= odds * share * F.col("clean")).orderBy("word")
    toxic = {r.word: r.toxic for r in found.collect()}
    # A beginning that was seen in one known form only says no more than that form.
    single = {b for w in toxic for b in forms(w.rstrip("*"))[1:] if b != w and toxic.get(b) == toxic[w]}
    toxic_words = [w for w in toxic if w not in single]
    heads = _heads(toxic_words)

    def sentences(batches):
        for batch in batches:
            rows = []
            for text, label in zip(batch.text, batch.label):
                for part_ in SENTENCE.findall(text.lower()):
                    words = WORD.findall(part_)[:60]
                    if words:
                        rows.append((words, label, hash_pair(part_, ""), heads.isdisjoint([w[:SHORTEST] for w in words])))
            yield pd.DataFrame(rows, columns=["words", "label", "place", "plain"])

    found = texts.mapInPandas(sentences, "words array<string>, label int, place long, plain boolean").orderBy("place", "label")
    drawn = found.where("not plain").limit(3 * most_sentences // 4).union(found.where("plain").limit(most_sentences // 4))
    model = train([(list(r.words), r.label == 1) for r in drawn.collect()], toxic_words, counts_as=counts_as)
    # One small row for each document of the sample.
    facts = texts.select("label", toxicity(F.col("text"), model).alias("found")).select("label", "found.expected", "found.words").collect()
    return replace(model, document=fit_documents(*np.array(facts, float).reshape(-1, 3).T, counts_as))


def class_weights(labelled: dict[int, int], drawn: dict[int, int]) -> tuple[float, float]:
    """How much a drawn clean and a drawn toxic document count, 1 on average, to stand for all labelled ones."""
    scale = sum(drawn.values()) / max(1, sum(labelled.values()))
    return tuple(scale * labelled[k] / drawn[k] if drawn.get(k) else 1.0 for k in (0, 1))


def _heads(known) -> set[str]:
    """The first letters that every word with a known form begins with."""
    return {w.rstrip("*")[:SHORTEST] for w in known}


def _evidence(expected: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.log(expected + 0.1), np.log(words + 1), np.ones(len(words))], 1)


def fit_documents(
    label: np.ndarray, expected: np.ndarray, words: np.ndarray, counts_as: tuple[float, float] = (1.0, 1.0)
) -> tuple[float, float, float]:
    """Logistic regression of labels on expected toxic words and length, by Newton steps."""
    facts, weights = _evidence(expected, words), np.array(ToxicityModel.document)
    count = np.where(label == 1, counts_as[1], counts_as[0])
    if len(set(label)) < 2:
        return tuple(weights.tolist())
    weights = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(facts @ weights, -30, 30)))
        slope = facts.T @ (count * (label - p)) - 0.1 * weights
        weights += np.linalg.solve((facts * (count * p * (1 - p))[:, None]).T @ facts + 0.1 * np.eye(3), slope)
    return tuple(weights.tolist())


def _surprise(toxic: Column, clean: Column, share: float) -> Column:
    """G statistic of two counts, of which ``share`` and the rest were to be expected."""
    def part(count: Column, expected: float) -> Column:
        return F.when(count > 0, count * F.log(count / ((toxic + clean) * max(expected, 1e-9)))).otherwise(0.0)

    return 2 * (part(toxic, share) + part(clean, 1 - share))


def hash_pair(a: str, b: str) -> int:
    """A signed 64-bit hash that is the same in every process."""
    import xxhash

    return xxhash.xxh64_intdigest(f"{a} {b}") - 2**63


def tag(texts: list[str], model: ToxicityModel) -> list[tuple[float, list[int], list[int], float, int]]:
    """Each text's score, starts and ends (code points) of toxic spans, expected toxic words and all words."""
    heads, chains, sizes = _heads(model.words), [], np.zeros(len(texts), int)
    for i, text in enumerate(texts):
        all_words = WORD.findall(text.lower())
        sizes[i] = len(all_words)
        if heads.isdisjoint([w[:SHORTEST] for w in all_words]):
            continue
        for sentence in SENTENCE.finditer(text):
            places = [m.span() for m in WORD.finditer(text, *sentence.span())]
            words = [text[a:b].lower() for a, b in places]
            if heads.isdisjoint([w[:SHORTEST] for w in words]):
                continue
            found = [known_form(w, model.words) if w[:SHORTEST] in heads else None for w in words]
            if any(found):
                scores = np.array([model.words[f] if f else 0.0 for f in found])
                known = np.array([f is not None for f in found], float)
                beside = np.r_[0, known[:-1]] + np.r_[known[1:], 0]
                chains.append((i, places, scores + model.bias + model.neighbour * beside, known))
    expected, starts, ends = np.zeros(len(texts)), [[] for _ in texts], [[] for _ in texts]
    # Chains of like length go together, so padding stays small.
    order = sorted(range(len(chains)), key=lambda k: len(chains[k][2]))
    found = [None] * len(chains)
    for k in range(0, len(order), 256):
        some = order[k : k + 256]
        toxic, _ = marginals(*_padded([chains[c][2] for c in some]), model.changes)
        for c, row in zip(some, toxic):
            found[c] = row[: len(chains[c][2])]
    for (i, places, _, known), toxic in zip(chains, found):
        # The faint doubt about every other word must not add up in a long text.
        expected[i] += toxic @ known
        last = None
        for k in np.flatnonzero(toxic >= 0.5).tolist():
            if last == k - 1:
                ends[i][-1] = places[k][1]
            else:
                starts[i].append(places[k][0])
                ends[i].append(places[k][1])
            last = k
    scores = 1 / (1 + np.exp(-np.clip(_evidence(expected, sizes) @ np.array(model.document), -30, 30)))
    scores = np.where(expected > 0, np.maximum(scores, BLANK_SCORE), BLANK_SCORE)
    return list(zip(scores.tolist(), starts, ends, expected.tolist(), sizes.tolist()))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score (0 to 1) and offending spans of a text column: struct of score, starts, ends, expected (toxic words) and words.

    Null, empty and blank texts, and texts without a word that the model knows, get
    the lowest score and no spans.
    """
    @F.pandas_udf("score double, starts array<int>, ends array<int>, expected double, words long")
    def tagged(texts: pd.Series) -> pd.DataFrame:
        rows = [x for k in range(0, len(texts), 1000) for x in tag([t or "" for t in texts[k : k + 1000]], model)]
        return pd.DataFrame(rows, columns=["score", "starts", "ends", "expected", "words"])

    return tagged(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, columns unchanged."""
    return docs.where(toxicity(F.col("text"), model)["score"] < threshold)
