"""Language identification by prediction by partial matching over bytes.

Each language has context trees of up to three bytes, with counts frozen after training. A byte
costs ``-log2`` of its share in the longest context that it followed in training, plus the escape
costs of the longer contexts where it did not. The language that codes a text shortest is its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wolens.llm.labelled import held_out, sample_per_class
from wolens.llm.tables import arrow_texts, map_batches
from wolens.sources.tables import read_table

ORDER = 3
TRAINING_TEXTS = 1500
BATCH_BYTES = 1 << 19
UNDETERMINED = "und"


def byte_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the three before it as one number (three line breaks stand before a text), and the texts' ends."""
    encoded = [b"\n\n\n" + (t or "").encode() for t in texts.to_pylist()]
    data = np.frombuffer(b"".join(encoded), np.uint8).astype(np.uint32)
    grams = data[3:] | (data[2:-1] << 8) | (data[1:-2] << 16) | (data[:-3] << 24)
    ends = np.cumsum([len(e) for e in encoded])
    real = np.ones(len(grams), bool)
    for i in range(ORDER):
        real[ends[:-1] - ORDER + i] = False
    return grams[real], ends - ORDER * np.arange(1, len(ends) + 1)


class Level(NamedTuple):
    """All grams of one length with their cost per language, and their contexts with the escape costs."""

    grams: np.ndarray
    costs: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


def build_levels(grams: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Cost tables by context length from counts of four-byte grams, one row of ``counts`` per language."""
    levels: list[Level] = []
    for order in range(ORDER + 1):
        keys, where = np.unique(grams & np.uint32((1 << 8 * (order + 1)) - 1), return_inverse=True)
        n = np.stack([np.bincount(where, row, len(keys)) for row in counts])
        contexts, at = np.unique(keys >> 8, return_inverse=True)
        total = np.stack([np.bincount(at, row, len(contexts)) for row in n])
        kinds = np.stack([np.bincount(at, row > 0, len(contexts)) for row in n])
        with np.errstate(divide="ignore", invalid="ignore"):
            escapes = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
            seen = -np.log2(n / (total + kinds)[:, at])
        shorter = code_lengths(levels, keys & np.uint32((1 << 8 * order) - 1)) if order else np.full(n.shape, 8.0)
        levels.append(Level(keys, np.where(n > 0, seen, escapes[:, at] + shorter).astype(np.float32), contexts, escapes.astype(np.float32)))
    return levels


def find(keys: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return at, keys[at] == asked


def code_lengths(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    """Bits that each language needs for the last byte of each gram."""
    level = levels[-1]
    at, known = find(level.grams, grams)
    costs = level.costs[:, at]
    if not known.all():
        new = grams[~known]
        context, met = find(level.contexts, new >> 8)
        shorter = code_lengths(levels[:-1], new & np.uint32((1 << 8 * (len(levels) - 1)) - 1)) if len(levels) > 1 else 8.0
        costs[:, ~known] = np.where(met, level.escapes[:, context], 0) + shorter
    return costs


class LanguageModel(NamedTuple):
    languages: list[str]
    levels: list[Level]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and its probability among the learned ones."""
        bits = np.zeros((len(self.languages), len(texts)))
        grams, ends = byte_grams(texts)
        starts = np.concatenate([[0], ends[:-1]])
        full = np.flatnonzero(ends > starts)
        if len(full):
            # Equal grams cost the same: sorted ones are looked up in order, which caches well.
            bits[:, full] = np.add.reduceat(code_lengths(self.levels, grams), starts[full], axis=1, dtype=np.float64)
        best = bits.argmin(axis=0)
        score = 1 / np.exp2(np.maximum(bits.min(axis=0) - bits, -1000)).sum(axis=0)
        return [self.languages[i] for i in best], score


def fit_languages(docs: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> LanguageModel | None:
    """Learn from about ``texts_per_language`` whole texts of each non-null ``lang``; None if there are none."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist())
            for lang in np.unique(langs):
                grams, n = np.unique(byte_grams(batch["text"].filter(pa.array(langs == lang)))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.int64()), pa.array(n, pa.int64())], names=["lang", "gram", "n"])

    rows = docs.filter("lang is not null and text is not null").select("doc_id", F.col("lang").cast("string"), F.col("text").cast("string"))
    sample, _ = sample_per_class(rows, "lang", texts_per_language)
    counts = map_batches(sample.select("lang", "text"), count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        return None
    languages, lang = np.unique(counts["lang"].to_numpy(str), return_inverse=True)
    grams, gram = np.unique(counts["gram"].to_numpy(np.uint32), return_inverse=True)
    table = np.zeros((len(languages), len(grams)))
    table[lang, gram] = counts["n"]
    return LanguageModel(languages.tolist(), build_levels(grams, table))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row; ``und`` and 0 for null texts and those without a letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in arrow_texts(batches, "doc_id", size=BATCH_BYTES):
            langs, scores = shared.value.predict(texts) if shared.value else ([UNDETERMINED] * len(ids), np.zeros(len(ids)))
            lettered = np.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()])
            langs = [lang if ok else UNDETERMINED for lang, ok in zip(langs, lettered)]
            yield pa.RecordBatch.from_arrays([ids, pa.array(langs, pa.string()), pa.array(np.where(lettered, scores, 0.0))], names=["doc_id", "lang_pred", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, root, "documents")
    model = fit_languages(docs.filter(~held_out(1, 3)))
    return identify(docs, model).select("doc_id", held_out(1, 3).alias("held_out"), "lang_pred", "score")
