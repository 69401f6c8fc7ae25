"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and returns the columns of ``documents``; the
last returns the packed pieces. Documents are rows with ``doc_id`` and ``text``; rows that repeat a
``doc_id`` count as one document where a stage keeps or drops documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wolens.llm.contamination import benchmark_overlap
from wolens.llm.line_dedup import drop_repeated_lines
from wolens.llm.packing import pack_documents
from wolens.llm.quality_rules import drop_poor
from wolens.llm.simhash import near_duplicates
from wolens.llm.tables import materialize
from wolens.llm.tokens import tokenizer_json
from wolens.sources.tables import read_table


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but those whose ``doc_id`` is in ``dropped``; a null ``doc_id`` equals a null one."""
    doc, gone = docs.alias("doc"), dropped.select("doc_id").alias("gone")
    return doc.join(gone, F.col("doc.doc_id").eqNullSafe(F.col("gone.doc_id")), "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule: too short, repetitive, or full of symbols."""
    return drop_poor(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of three lines or over 50 words that stand earlier in the corpus; every document stays."""
    cut = drop_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near duplicates."""
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    kept = near_duplicates(docs).groupBy("doc_id").agg(F.bool_or(first).alias("kept"))
    return without(docs, kept.filter("not kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    overlap = benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"))
    return without(docs, overlap.filter("n_hit > 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 4,096."""
    return pack_documents(docs, tokenizer_json("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
