"""Removal of repeated passages of three lines or more, or of over 50 words, wherever in the corpus they stand.

Every three consecutive lines of a document are hashed as one window, and so are one or two lines that
hold over 50 words. A window that occurs again, in another document or further down, is a repeat; the
lines that its later occurrences cover go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wolens.llm.tables import materialize
from wolens.sources.tables import read_table

WINDOW_LINES = 3
LONG_WORDS = 50


def _lines(text: Column) -> Column:
    """The lines with a word: their numbers in the text, and their hashes and word counts without outer white space."""
    numbered = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("no"), F.trim(F.regexp_replace(line, r"\s+", " ")).alias("line")))
    return F.transform(
        F.filter(numbered, lambda x: x["line"] != ""), lambda x: F.struct(x["no"].alias("no"), F.xxhash64(x["line"]).alias("hash"), F.size(F.split(x["line"], " ")).alias("words"))
    )


def line_windows(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """A row for each window: the document's key, the numbers of its lines and the window's hash.

    Windows are all runs of ``size`` lines, and the shorter runs that hold over ``LONG_WORDS`` words.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _lines(F.col("text")).alias("lines"))

    def windows(n: int) -> Column:
        """The windows of ``n`` lines; a text with fewer lines has none."""

        def each(field: str, i: Column) -> list[Column]:
            return [F.get("lines", i + k)[field] for k in range(n)]

        starts = F.filter(F.sequence(F.lit(0), F.size("lines")), lambda i: i + n <= F.size("lines"))
        if n < size:
            starts = F.filter(starts, lambda i: sum(each("words", i), F.lit(0)) > LONG_WORDS)
        return F.transform(starts, lambda i: F.struct(F.xxhash64(*each("hash", i)).alias("hash"), F.get("lines", i)["no"].alias("first"), F.get("lines", i + n - 1)["no"].alias("last")))

    found = F.concat(*(windows(n) for n in range(1, size + 1)))
    return keyed.select("doc_id", "text_hash", F.explode(found).alias("w")).select("doc_id", "text_hash", "w.*")


def repeated_windows(windows: DataFrame) -> DataFrame:
    """All occurrences but the first of each window that occurs twice or more.

    First means the smallest (``doc_id``, text hash, line). Only that and a count are gathered for a
    window, so a passage that a third of all documents share is no load on one task.
    """
    place = F.struct("doc_id", "text_hash", "first")
    first = windows.groupBy("hash").agg(F.min(place).alias("kept"), F.count("*").alias("n")).filter("n > 1").select("hash", "kept")
    return windows.join(first, "hash").filter(~place.eqNullSafe(F.col("kept"))).drop("hash", "kept")


def drop_repeated_lines(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """``docs`` without the lines covered by later occurrences of a repeated window.

    A window is ``size`` lines, or fewer that hold over ``LONG_WORDS`` words, so shorter repeats such as
    a single heading stay. Lines are compared without outer white space and with runs of it as one
    space; lines without a word are neither compared nor removed alone, but go when a removed window
    spans them. Null texts stay as they are. A text may end up empty; its row stays. Rows equal in ``doc_id`` and ``text`` are one document here and get the same text. All
    columns are kept, whatever their names.
    """
    windows = materialize(line_windows(docs, size), "line-windows")
    removed = repeated_windows(windows).groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    doc, gone = docs.alias("doc"), removed.alias("gone")
    same = F.col("doc.doc_id").eqNullSafe(F.col("gone.doc_id")) & (F.xxhash64("doc.text") == F.col("gone.text_hash"))

    def left(text: Column, spans: Column) -> Column:
        """The lines outside all spans."""
        lines = F.split(text, "\n")
        covered = F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["last"]))))
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
        return F.get(F.transform(F.array(lines), lambda lines: F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")), 0)

    text = F.when(F.col("gone.spans").isNull(), F.col("doc.text")).otherwise(left(F.col("doc.text"), F.col("gone.spans")))
    return doc.join(gone, same, "left").select(*(text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without passages of three lines or more, or of over 50 words, that stand earlier in the corpus."""
    return drop_repeated_lines(read_table(spark, root, "documents"))
