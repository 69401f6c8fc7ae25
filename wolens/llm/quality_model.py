"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text falls into a bin, and each bin adds a learned number to the score; so do the
cells of a few pairs of features. The tables are learned by boosting: every round visits all
features in turn and adds a small step of a tree with at most four leaves on that feature alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wolens.llm.labelled import held_out, labelled_texts
from wolens.llm.tables import arrow_texts, map_batches
from wolens.sources.tables import read_table

TRAINING_TEXTS = 10_000
BINS = 32
CELLS = 8
ROUNDS = 150
RATE = 0.2
PAIRS = 3
SYMBOLS = b"#*$%&|<>{}[]=~^\\/_@"
DIGITS = b"0123456789"
CAPITALS = bytes(range(65, 91))
STOPS = b".,;:!?"
FEATURES = ("words", "word_length", "distinct_words", "repeated_neighbours", "symbols", "digits", "capitals", "stops", "words_per_line", "distinct_lines")


def features(text: str | None) -> list[float]:
    """Shares and lengths that do not depend on the language; a text without words has all 0."""
    data = (text or "").encode()
    words = data.split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    lines = [line for line in data.split(b"\n") if line.strip()]
    size = sum(map(len, words))
    shares = [(len(data) - len(data.translate(None, chars))) / n for chars in (SYMBOLS, DIGITS, CAPITALS, STOPS)]
    neighbours = sum(map(bytes.__eq__, words, words[1:])) / n
    return [np.log(n), size / n, len(set(words)) / n**0.8, neighbours, *shares, n / len(lines), len(set(lines)) / len(lines)]


def cut(gain: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The best place to split neighbouring bins in two, and what the split gains."""
    if len(gain) < 2:
        return 0.0, 0
    g, w = np.cumsum(gain), np.cumsum(weight) + 1e-3
    rest = w[-1] - w[:-1] + 1e-3
    gains = g[:-1] ** 2 / w[:-1] + (g[-1] - g[:-1]) ** 2 / rest - g[-1] ** 2 / w[-1]
    best = int(gains.argmax())
    return float(gains[best]), best + 1


def shallow_tree(gain: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A step for each bin from a tree of two levels of splits."""
    out = np.zeros(len(gain))
    _, middle = cut(gain, weight)
    for a, b in ((0, middle), (middle, len(gain))):
        at = a + cut(gain[a:b], weight[a:b])[1]
        for x, y in ((a, at), (at, b)):
            if y > x:
                out[x:y] = gain[x:y].sum() / (weight[x:y].sum() + 1.0)
    return out


class QualityModel(NamedTuple):
    """Bin edges and added scores per feature, and cell scores of feature pairs."""

    level: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, side="right") for e, column in zip(self.edges, x.T)], 1)

    def pair_cells(self, bins: np.ndarray) -> np.ndarray:
        """Each feature's bins merged to at most ``CELLS``; a feature with no more bins than that keeps them all."""
        return np.stack([column * CELLS // (len(e) + 1) for e, column in zip(self.edges, bins.T)], 1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        bins = self.bins(x)
        total = np.full(len(x), self.level)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        cells = self.pair_cells(bins)
        for i, j, table in self.pairs:
            total += table[cells[:, i], cells[:, j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_additive(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> QualityModel:
    """Boost the features' tables in turn, then those of the pairs that explain most of what is left."""
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    model = QualityModel(float(np.log((weight @ y + 1) / (weight @ (1 - y) + 1))), [np.unique(np.quantile(c, quantiles)) for c in x.T], [np.zeros(BINS) for _ in x.T], [])
    bins = model.bins(x)
    total = np.full(len(y), model.level)

    def sums(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return np.bincount(cells, weight * (y - p), size), np.bincount(cells, weight * p * (1 - p), size)

    for _ in range(ROUNDS):
        for i, table in enumerate(model.tables):
            step = RATE * np.clip(shallow_tree(*sums(bins[:, i], BINS)), -4, 4)
            table += step
            total += step[bins[:, i]]
    merged = model.pair_cells(bins)
    cells = {(i, j): merged[:, i] * CELLS + merged[:, j] for i, j in combinations(range(x.shape[1]), 2)}

    def left(pair: tuple[int, int]) -> float:
        g, w = sums(cells[pair], CELLS * CELLS)
        return float((g**2 / (w + 1.0)).sum())

    for i, j in sorted(cells, key=left, reverse=True)[:PAIRS]:
        model.pairs.append((i, j, np.zeros((CELLS, CELLS))))
    for _ in range(ROUNDS // 3):
        for i, j, table in model.pairs:
            g, w = sums(cells[i, j], CELLS * CELLS)
            step = RATE * np.clip(g / (w + 1.0), -4, 4)
            table += step.reshape(CELLS, CELLS)
            total += step[cells[i, j]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, texts_per_label: int = TRAINING_TEXTS) -> QualityModel | None:
    """Learn from about ``texts_per_label`` labelled texts of each kind; None unless both kinds occur.

    Only the features of that bounded sample come to the driver, a few numbers for each text.
    """

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, texts in arrow_texts(batches, "label"):
            rows = pa.array([features(t) for t in texts.to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([label, rows], names=["label", "x"])

    texts, totals = labelled_texts(docs, labels, "quality", texts_per_label)
    if len(totals) < 2:
        return None
    rows = map_batches(texts.select("label", "text"), measure, "label int, x array<double>").toPandas()
    y = rows["label"].to_numpy()
    if len(set(y)) < 2:
        return None
    weight = np.array([totals[k] / (y == k).sum() for k in (0, 1)])[y]
    return fit_additive(np.stack(rows["x"].to_numpy()), y, weight * len(y) / weight.sum())


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, for every row; null counts as the empty text.

    Without a model all scores are 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in arrow_texts(batches, "doc_id"):
            x = np.array([features(t) for t in texts.to_pylist()])
            yield pa.RecordBatch.from_arrays([ids, pa.array(shared.value.probability(x) if shared.value else np.zeros(len(ids)))], names=["doc_id", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), score, "doc_id long, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, learned from two thirds of the labels."""
    docs = read_table(spark, root, "documents")
    model = fit_quality(docs, read_table(spark, root, "labels").filter(~held_out(1, 3)))
    return score_quality(docs, model).select("doc_id", held_out(1, 3).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
