"""A quality score for documents, learned from which of two is better (Bradley-Terry).

Every labelled good document is preferred to every labelled poor one. The
chance that document a beats b is the logistic function of the difference of
their scores, and a score is a weighted sum of text features, so the weights
are those of a logistic regression on differences of features. Documents pass
from the score quantile on that the share of poor ones among the labels gives.

The pairs are never formed. What a document adds to the loss of all its pairs
depends on its own score and on how many documents of the other kind have
which score, so sums of features by score are enough for each step.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Scores between which documents are shared out, by distance, when pairs are summed.
NODES = 512
#: Labelled documents handled together.
BLOCK = 4096
#: Penalty on squared weights, per pair; keeps them finite when the labels can be told apart completely.
PENALTY = 1e-4
#: The published score of a document that stands exactly at the quantile.
PASS = 0.7

UPPER, LETTERS = bytes(range(65, 91)), bytes([*range(65, 91), *range(97, 123)])
CLASSES = {"symbols": b"#*$%&|<>@^~_=+{}[]\\/", "marks": b"!?", "stops": b".,;:", "digits": b"0123456789"}
FEATURES = ("length", "word_length", "upper", *CLASSES, "lone_signs", "same_again", "variety", "repeated", "dup_lines")


def features(text: str | None) -> list[float]:
    """What a score is made of, from the whole text; all zero without a word.

    Shares enter by their square roots, so that a few odd words in a long text
    count as well. Words are split at ASCII white space.
    """
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), sum(map(len, words))

    def count(chars: bytes) -> int:
        return len(data) - len(data.translate(None, chars))

    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = set(zip(words, words[1:], words[2:]))
    shares = [
        count(UPPER) / max(count(LETTERS), 1), *(count(chars) / size for chars in CLASSES.values()),
        sum(len(w) == 1 and not w.isalnum() for w in words) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
    ]
    return [np.log(n), np.log(size / n), *np.sqrt(shares), np.log(len(set(words))) - np.log(n),
            np.sqrt(1 - len(windows) / max(n - 2, 1)) if n > 2 else 0.0, np.sqrt(1 - len(set(lines)) / len(lines))]


@dataclass(frozen=True)
class Ranking:
    """A document's raw score is its features times ``weights``; ``cut`` is the raw score from which it passes."""

    weights: np.ndarray
    cut: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1, ``PASS`` at the cut."""
        above = np.clip((rows * self.weights).sum(axis=1) - self.cut, -500, 500)
        return 1 / (1 + np.exp(-above) * (1 - PASS) / PASS)


Block = tuple[np.ndarray, np.ndarray]  # features, and which rows are good
#: Applies a function to every block of labelled documents and combines the results.
Total = Callable[[Callable[[Block], np.ndarray], Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray]


def sums_by_score(rows: np.ndarray, scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Per node: how many rows, their sum and the sum of their outer products; a row counts for the two nodes around its score."""
    left = np.clip(np.searchsorted(nodes, scores, side="right") - 1, 0, len(nodes) - 2)
    share = np.clip((scores - nodes[left]) / (nodes[left + 1] - nodes[left]), 0, 1)
    terms = np.hstack([np.ones((len(rows), 1)), rows, (rows[:, :, None] * rows[:, None, :]).reshape(len(rows), rows.shape[1] ** 2)])
    return np.array([np.bincount(left, t * (1 - share), len(nodes)) + np.bincount(left + 1, t * share, len(nodes)) for t in terms.T]).T


def preference_weights(total: Total, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Weights under which good rows most likely beat poor ones: the logistic loss of all pairs' differences, by Newton's steps.

    ``low`` and ``high``: the least and greatest value of every feature.
    """
    size, middle = len(low), (low + high) / 2

    def kinds(weights: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, ...]:
        reach = np.abs(weights) @ ((high - low) / 2 / scale) + 1e-9
        nodes = np.linspace(-reach, reach, NODES)

        def sums(block: Block) -> np.ndarray:
            rows = (block[0] - middle) / scale
            return np.array([sums_by_score(rows[kind], rows[kind] @ weights, nodes) for kind in (block[1], ~block[1])])

        better, worse = (kind / kind[:, 0].sum() for kind in total(sums, np.add))
        return nodes, better, worse

    _, better, worse = kinds(np.zeros(size), np.ones(size))
    (_, one, square), (_, other, square_other) = (np.split(kind.sum(axis=0), [1, 1 + size]) for kind in (better, worse))
    scale = np.sqrt(np.maximum(np.diag((square + square_other).reshape(size, size)) - 2 * one * other, 0)) + 1e-12
    scale = np.where(high > low, scale, 1.0)
    weights = np.zeros(size)
    for _ in range(50):
        nodes, better, worse = kinds(weights, scale)
        lost = 1 / (1 + np.exp(np.clip(nodes[:, None] - nodes[None, :], -500, 500)))
        unsure = lost * (1 - lost)
        slope = (lost @ worse[:, 0]) @ better[:, 1:1 + size] - (better[:, 0] @ lost) @ worse[:, 1:1 + size] - PENALTY * weights
        mixed = better[:, 1:1 + size].T @ unsure @ worse[:, 1:1 + size]
        own = (unsure @ worse[:, 0]) @ better[:, 1 + size:] + (better[:, 0] @ unsure) @ worse[:, 1 + size:]
        step = np.linalg.solve(own.reshape(size, size) - mixed - mixed.T + PENALTY * np.eye(size), slope)
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-3:
            break
    return weights / scale


def middle_quantile(total: Total, weights: np.ndarray, share: float, n: int) -> float:
    """The raw score that ``share`` of the ``n`` rows stay below, midway between the two rows next to it; exact.

    Each pass counts scores in a thousand ranges and goes on in the one that holds the row.
    """
    def span(above: float, upto: float) -> np.ndarray:
        def ends(block: Block) -> np.ndarray:
            scores = (block[0] * weights).sum(axis=1)
            scores = scores[(scores > above) & (scores <= upto)]
            return np.array([scores.min(initial=np.inf), -scores.max(initial=-np.inf)])

        least, greatest = total(ends, np.minimum)
        return np.array([least, -greatest])

    def counts(edges: np.ndarray) -> np.ndarray:
        return total(lambda block: np.searchsorted(np.sort((block[0] * weights).sum(axis=1)), edges, side="right"), np.add)

    first, second = int(np.floor(share * (n - 1))), int(np.ceil(share * (n - 1)))
    low, high = span(-np.inf, np.inf)
    while low < high:
        edges = np.linspace(low, high, 1001)
        place = int(np.searchsorted(counts(edges), first + 1))
        low, high = (low, low) if place == 0 else span(edges[place - 1], edges[place])
    following = low if counts(np.array([low]))[0] > second else span(low, np.inf)[0]
    return float((low + following) / 2)


def learn(total: Total) -> Ranking:
    """The ranking that all labelled documents give; without both kinds of labels every document stands at the cut."""
    n, good = total(lambda block: np.array([len(block[1]), block[1].sum()]), np.add)
    low, high = total(lambda block: np.array([block[0].min(axis=0), -block[0].max(axis=0)]), np.minimum)
    if good in (0, n):
        return Ranking(np.zeros(len(low)), 0.0)
    weights = preference_weights(total, low, -high)
    return Ranking(weights, middle_quantile(total, weights, 1 - good / n, n))


def learn_ranking(rows: np.ndarray, good: np.ndarray) -> Ranking:
    """:func:`learn` from features and labels in memory."""
    return learn(lambda of_block, _: of_block((rows, good)))


def matrix(texts: pd.Series) -> np.ndarray:
    return np.array([features(text) for text in texts]).reshape(-1, len(FEATURES))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def text_features(texts: pd.Series) -> pd.Series:
    return pd.Series(list(matrix(texts)), dtype=object)


def blocks(rows: Iterable) -> Iterator[Block]:
    """Rows (quality, features) in blocks of at most ``BLOCK``."""
    rows = iter(rows)
    while part := list(itertools.islice(rows, BLOCK)):
        yield np.array([row.features for row in part]), np.array([row.quality == 1 for row in part])


def fit_ranking(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Learn from the documents of all labels (doc_id, quality: 0 poor, 1 good; null is ignored).

    An id labelled both ways counts as poor; rows that share an id count each.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = docs.select("doc_id", text_features("text").alias("features")).join(known, "doc_id").select("quality", "features")
    labelled = rows.rdd.mapPartitions(blocks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if labelled.isEmpty():
            return Ranking(np.zeros(len(FEATURES)), 0.0)
        return learn(lambda of_block, combine: labelled.map(of_block).treeReduce(combine))
    finally:
        labelled.unpersist()


def document_scores(text: Column, ranking: Ranking) -> Column:
    """Score of every text from 0 to 1; ``PASS`` and more is good. A null text scores as an empty one."""

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(ranking.scores(matrix(texts)))

    return score(text)


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1), predicted (1 good, 0 poor).

    ``docs``: doc_id, text; other columns are ignored. Documents whose id has
    a CRC-32 that leaves 2 when divided by 4 are held out: their labels aren't
    learned from, so they can judge the scores. Repeated rows are scored each.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    ranking = fit_ranking(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), document_scores(F.col("text"), ranking).alias("score")).withColumn(
        "predicted", (F.col("score") >= PASS).cast("int"))
