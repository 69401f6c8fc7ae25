"""Exact token counts for every context limit, from a histogram of documents by encoded length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wolens.llm.tables import arrow_texts, map_batches, materialize
from wolens.llm.tokens import TextEncoder, tokenizer_json
from wolens.sources.tables import read_table

BLOCK = 1024


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``n_docs`` per encoded length ``n_tokens``; null and empty texts have length 0."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.of(tokenizer)
        for _, texts in arrow_texts(batches, "text"):
            lengths, n = np.unique([len(ids) // 4 for ids in encoder.encode(texts)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64()), pa.array(n, pa.int64())], names=["n_tokens", "n_docs"])

    counts = map_batches(docs.select(F.col("text").cast("string")), count, "n_tokens long, n_docs long")
    return counts.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def limit_report(histogram: DataFrame) -> DataFrame:
    """What each occurring length would mean as a context limit.

    One row per length: ``context_limit``, ``n_docs`` of exactly that length, ``docs_longer``,
    ``tokens_longer`` (all tokens of those), ``tokens_kept`` if longer documents are cut at the limit,
    ``tokens_total`` and ``quantile``, the share of documents that fit. An empty table gives no rows.

    Suffix sums run within blocks of lengths and over the blocks' totals, so no task sorts all lengths.
    """
    tokens = F.col("n_tokens") * F.col("n_docs")
    blocks = histogram.groupBy(F.floor(F.col("n_tokens") / BLOCK).alias("block")).agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens"))
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = blocks.select(
        "block",
        *(F.coalesce(F.sum(c).over(after), F.lit(0)).alias(f"{c}_after") for c in ("docs", "tokens")),
        *(F.sum(c).over(everything).alias(f"{c}_total") for c in ("docs", "tokens")),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    rows = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)).join(blocks, "block")
    docs_longer = F.col("docs_after") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0))
    tokens_longer = F.col("tokens_after") + F.coalesce(F.sum(tokens).over(longer), F.lit(0))
    return rows.select(
        F.col("n_tokens").alias("context_limit"),
        "n_docs",
        docs_longer.alias("docs_longer"),
        tokens_longer.alias("tokens_longer"),
        (F.col("tokens_total") - tokens_longer + F.col("n_tokens") * docs_longer).alias("tokens_kept"),
        F.col("tokens_total"),
        (1 - docs_longer / F.col("docs_total")).alias("quantile"),
    )


def context_limits(spark: SparkSession, root: str) -> DataFrame:
    """Token totals of all documents under every context limit that some document just fits."""
    histogram = length_histogram(read_table(spark, root, "documents"), tokenizer_json("byte_bpe_50k.json"))
    return limit_report(materialize(histogram, "length-histogram"))  # read twice, so encode once
