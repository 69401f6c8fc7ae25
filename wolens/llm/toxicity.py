"""Toxic passages by maximum-scoring segment search over words.

A word's score is its log-odds between toxic and clean texts under a Dirichlet prior, less a small
toll, so that ordinary prose loses score and a toxic passage gains it. One pass over a text finds
all its maximal segments. The score that the best segment of a clean text of ``n`` words reaches by
chance follows an extreme-value law; segments beyond it count as toxic passages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wolens.llm.labelled import held_out, labelled_texts
from wolens.llm.tables import arrow_texts, map_batches, materialize
from wolens.llm.words import hashed_words
from wolens.sources.tables import read_table

SLOTS = 1 << 20
TRAINING_TEXTS = 10_000
PRIOR_WORDS = 2000.0
SIGNIFICANT = 3.0
TOLL = 0.2
BATCH_BYTES = 1 << 20
EULER = 0.5772156649


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last + 1, score) of a text, in linear time.

    A segment joins the nearest earlier one that started from a lower running total, unless that one
    reached at least as high; runs without a gain are stepped over.
    """
    totals = np.cumsum(scores)
    found: list[tuple[float, float, int, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        high = float(totals[at])
        low, start = high - float(scores[at]), at
        behind = len(found) - 1
        while behind >= 0:
            if found[behind][0] >= low:
                behind -= 1
            elif found[behind][1] >= high:
                break
            else:
                low, start = found[behind][0], found[behind][2]
                del found[behind:]
                behind -= 1
        found.append((low, high, start, at + 1))
    return [(start, end, high - low) for low, high, start, end in found]


class ToxicityModel(NamedTuple):
    """Word scores by slot, the extreme-value law's scale and size, and the map to a probability."""

    scores: np.ndarray
    rate: float
    size: float
    slope: float
    level: float

    def surprise(self, score: np.ndarray, n_words: int) -> np.ndarray:
        """``-log`` of the number of segments as good that a clean text of this length has by chance."""
        return self.rate * score - np.log(self.size * max(n_words, 1))

    def passages(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """Each text's word count and segments with their surprise."""
        words = hashed_words(texts)
        scores = self.scores[words.hashes & np.uint64(SLOTS - 1)]
        gains = np.concatenate([[0], np.cumsum(scores > 0)])
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            found = segments(scores[a:b]) if gains[b] > gains[a] else []
            yield b - a, [(start, end, float(self.surprise(np.float64(s), b - a))) for start, end, s in found]

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.level, -30, 30)))


def evidence(passages: list[tuple[int, int, float]]) -> float:
    """The best segment's surprise plus that of all further significant ones."""
    best = sorted((s for _, _, s in passages), reverse=True)
    return best[0] + sum(s for s in best[1:] if s > 0) if best else -10.0


def word_scores(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Log-odds under a Dirichlet prior of the words' overall shares; those within chance count as 0."""
    both = toxic + clean
    prior = PRIOR_WORDS * (both + 0.01) / (both + 0.01).sum()
    odds = [np.log((n + prior) / (n.sum() + PRIOR_WORDS - n - prior)) for n in (toxic, clean)]
    sure = (odds[0] - odds[1]) / np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
    return np.where(np.abs(sure) > SIGNIFICANT, odds[0] - odds[1], 0.0) - TOLL


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and level of a weighted logistic curve, by Newton's method with a slight pull to 0."""
    design, beta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 1e-2 * beta
        bend = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        beta += np.clip(np.linalg.solve(bend, slope), -1, 1)
    return float(beta[0]), float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, texts_per_label: int = TRAINING_TEXTS) -> ToxicityModel | None:
    """Learn from about ``texts_per_label`` labelled texts of each kind; None unless both kinds occur."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, texts in arrow_texts(batches, "label", size=BATCH_BYTES):
            words = hashed_words(texts)
            # A word counts once in a text, so that a long text does not outweigh the rest.
            text = np.repeat(np.arange(len(texts)), np.diff(words.first))
            once = np.unique((text.astype(np.int64) << 20) | (words.hashes & np.uint64(SLOTS - 1)).astype(np.int64))
            kind = label.to_numpy()[once >> 20].astype(np.int64)
            keys, n = np.unique((kind << 20) | (once & (SLOTS - 1)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n, pa.int64())], names=["key", "n"])

    texts, totals = labelled_texts(docs, labels, "toxic", texts_per_label)
    if len(totals) < 2:
        return None
    texts = materialize(texts.select("label", "text"), "toxicity-training")
    # At most two counts for each of a fixed number of slots.
    counts = map_batches(texts, count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(2 * SLOTS)
    table[counts["key"]] = counts["n"]
    clean, toxic = table[:SLOTS], table[SLOTS:]
    scores = word_scores(toxic, clean)

    share = clean / max(clean.sum(), 1)
    low, high = 1e-3, 20.0
    for _ in range(60):  # the positive rate at which a clean word's expected exp(rate * score) is 1
        middle = (low + high) / 2
        low, high = (middle, high) if (share * np.exp(np.minimum(middle * scores, 50))).sum() < 1 else (low, middle)
    plain = ToxicityModel(scores.astype(np.float32), low, 1.0, 1.0, 0.0)

    def best_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, values in arrow_texts(batches, "label", size=BATCH_BYTES):
            found = [evidence(p) for _, p in plain.passages(values)]
            yield pa.RecordBatch.from_arrays([label, pa.array(found, pa.float64())], names=["label", "evidence"])

    # One number for each text of the bounded sample.
    fitted = map_batches(texts, best_segments, "label int, evidence double").toPandas()
    x, y = fitted["evidence"].to_numpy(), fitted["label"].to_numpy()
    chance = x[(y == 0) & (x > -10)]
    size = float(np.exp(np.clip(chance.mean() - EULER, -10, 10))) if len(chance) else 1.0
    weight = np.array([totals[k] / max((y == k).sum(), 1) for k in (0, 1)])[y]
    slope, level = fit_logistic(np.where(x > -10, x - np.log(size), x), y, weight)
    return plain._replace(size=size, slope=slope, level=level)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``passages`` (first and last word, surprise) for every row.

    Null and empty texts have no passage and the lowest score. Without a model all scores are 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("surprise", pa.float64())]))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in arrow_texts(batches, "doc_id", size=BATCH_BYTES):
            found = [p for _, p in shared.value.passages(texts)] if shared.value else [[] for _ in range(len(ids))]
            scores = shared.value.probability(np.array([evidence(p) for p in found])) if shared.value else np.zeros(len(ids))
            rows = [[{"first": a, "last": b - 1, "surprise": s} for a, b, s in p if s > 0] for p in found]
            yield pa.RecordBatch.from_arrays([ids, pa.array(scores), pa.array(rows, kind)], names=["doc_id", "score", "passages"])

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
        score,
        "doc_id long, score double, passages array<struct<first long, last long, surprise double>>",
    )


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score and toxic passages, learned from four fifths of the labels."""
    docs = read_table(spark, root, "documents")
    model = fit_toxicity(docs, read_table(spark, root, "labels").filter(~held_out(0, 5)))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(0, 5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages"
    )
