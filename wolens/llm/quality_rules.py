"""Quality rules for documents as a short-circuit cascade of column expressions.

A document is kept if it passes every rule, so their order changes the cost and never the result.
A sample tells each rule's running time and how many rows it rejects; rules that reject most for
their time come first, and a document that one of them rejects reaches none of the later ones.
Where only the verdict counts, the measures behind a rule are part of its cost and skipped with it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wolens.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 1000
SAMPLE_CHARS = 10_000
SAMPLE_COPIES = 10
MIN_WORDS = 50


def words(text: Column) -> Column:
    """Runs of characters that are not ASCII white space; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def chars_of(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    return F.length(text) - F.length(F.translate(text, chars, ""))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACE_CHARS, "")) > 0)
    return F.size(lines) - F.size(F.array_distinct(lines))


def words_in_repeats(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text, first occurrences included.

    Sorting the windows with their positions puts equal ones side by side; the positions of those
    are sorted again, and each covers three words or as many as there are up to the next.
    """
    n = F.size(words)
    at = F.sequence(F.lit(0), n - 3)
    windows = F.transform(at, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

        def positions(placed: Column) -> Column:
            same = F.filter(placed, lambda x, k: (x["w"] == F.get(placed, k - 1)["w"]) | (x["w"] == F.get(placed, k + 1)["w"]))
            return F.sort_array(F.transform(same, lambda x: x["i"]))

        gaps = with_value(with_value(placed, positions), lambda p: F.transform(p, lambda i, k: F.least(F.coalesce(F.get(p, k + 1) - i, F.lit(3)), F.lit(3))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    count = with_value(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(n > 3, count).otherwise(0)


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def measures_of(text: Column, found: Column) -> dict[str, Column]:
    """The five measures of a text whose words are ``found``."""
    counts = {
        "n_words": F.size(found),
        "word_chars": F.length(F.translate(text, SPACE_CHARS, "")),
        "n_symbols": chars_of(text, SYMBOLS),
        "n_dup_lines": repeated_lines(text),
        "n_repeat_words": words_in_repeats(found),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def base_rules(measures: Mapping[str, Column] | Column) -> dict[str, Column]:
    """Too short, or more than half of the words in repeated passages."""
    n = measures["n_words"]
    return {"short": n < MIN_WORDS, "repeated_words": 100 * measures["n_repeat_words"] > 50 * n}


def rules(text: Column, measures: Mapping[str, Column] | Column) -> dict[str, Column]:
    """True where a document fails. The rules hold for any language and leave ordinary prose alone.

    Marks count as letters: many scripts write vowels as marks on the letter before. Runs of one
    character, such as separators and dot leaders, count by their share of the text, a quarter at most.
    """
    n, chars = measures["n_words"], measures["word_chars"]
    in_runs = F.length(text) - F.length(F.regexp_replace(text, r"(\S)\1{9,}", ""))
    return {
        "symbols": 10 * measures["n_symbols"] > n,
        "word_length": (chars < 2 * n) | (chars > 15 * n),
        "repeated_lines": 2 * measures["n_dup_lines"] > F.size(F.split(text, "\n")),
        "few_letters": 10 * F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")) < 6 * chars,
        "long_runs": 4 * in_runs > chars,
    }


def order_rules(sample: DataFrame, failures: Mapping[str, Column]) -> list[str]:
    """The rules' names by rejected rows of ``sample`` per second, best first.

    Every row is judged ``SAMPLE_COPIES`` times. The second of two runs counts, less the time that the same
    job takes without a rule, so neither compiling nor starting a job counts as a rule's cost.
    """
    copies = sample.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(SAMPLE_COPIES)))).cache()

    def run(fails: Column) -> tuple[int, float]:
        for _ in range(2):
            began = time.perf_counter()
            rejected = copies.filter(fails).count()
            seconds = time.perf_counter() - began
        return rejected, seconds

    _, idle = run(F.col("copy") < 0)
    worth = {}
    for name, fails in failures.items():
        rejected, seconds = run(fails)
        cost = max(seconds - idle, 0.001)
        worth[name] = (rejected / cost, -cost)  # of rules that reject nothing, the cheapest comes first
    copies.unpersist()
    return sorted(failures, key=worth.get, reverse=True)


def sample_texts(docs: DataFrame, rows: int) -> DataFrame:
    """Some texts of up to ``SAMPLE_CHARS`` characters, so that they fit the driver. They decide the rules' order alone."""
    short = docs.select(F.col("text").cast("string").alias("text")).filter(F.length("text") <= SAMPLE_CHARS)
    # take() reads as few partitions as it needs.
    return docs.sparkSession.createDataFrame(short.take(rows), "text string")


def cascade(failures: Mapping[str, Column], order: list[str]) -> Column:
    """Whether a document passes all rules; those after the first that it fails are not computed."""
    first, *later = order
    kept = F.when(failures[first], False)
    for name in later:
        kept = kept.when(failures[name], False)
    return kept.otherwise(True)


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``verdict`` of the five measures of ``text``; null counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # The words are bound once: named as a column, the optimizer could split the text again for each of them.
    return docs.withColumn("verdict", with_value(words(text), lambda found: F.struct(*(m.alias(name) for name, m in measures_of(text, found).items()))))


def judge(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with a struct ``verdict``: five measures of ``text``, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails. All other columns stay; one named ``verdict`` is
    replaced. Rows are judged one by one, so repeated rows get equal verdicts.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    measures = F.col("verdict")
    failures = rules(text, measures)
    base = base_rules(measures)
    failed = base["short"] | base["repeated_words"]
    order = order_rules(measure(sample_texts(docs, sample_rows)).filter(~failed), failures)
    kept = cascade({"base": failed, **failures}, ["base", *order])
    return measure(docs).withColumn("verdict", F.struct("verdict.*", failed.alias("base_failed"), kept.alias("kept")))


def drop_poor(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with their columns as they are.

    Each measure is computed only for the texts that reach its rule. A null or empty text is dropped.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def failures(found: Column) -> dict[str, Column]:
        measures = measures_of(text, found)
        return base_rules(measures) | rules(text, measures)

    sample = sample_texts(docs, sample_rows).withColumn("found", words(text)).filter(F.size("found") >= MIN_WORDS)
    of_sample = failures(F.col("found"))
    of_sample.pop("short")  # the word count comes first: all other rules need it
    order = ["short", *order_rules(sample, of_sample)]
    return docs.filter(with_value(words(text), lambda found: cascade(failures(found), order)))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its measures and whether it passes the quality rules."""
    return judge(read_table(spark, root, "documents")).select("doc_id", "verdict.*")
