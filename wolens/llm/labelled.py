"""Bounded, reproducible samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(fold: int, folds: int) -> Column:
    """True for the documents whose crc32 of ``doc_id`` as text leaves ``fold`` when divided by ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def sample_per_class(rows: DataFrame, label: str, size: int) -> tuple[DataFrame, dict]:
    """About ``size`` rows of each label value, picked by a hash of ``doc_id``, and all values' full counts."""
    counts = dict(map(tuple, rows.groupBy(label).count().collect()))
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == value, min(1.0, size / n)).otherwise(share)
    return rows.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < share * (1 << 30)), counts


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, size: int) -> tuple[DataFrame, dict]:
    """Texts with their 0 or 1 ``label``, about ``size`` of each, and the full counts.

    Only the chosen labels, at most about 2 * ``size`` small rows, are sent to the tasks that read texts.
    """
    rows = labels.filter(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen, counts = sample_per_class(rows, "label", size)
    return docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id"), counts
