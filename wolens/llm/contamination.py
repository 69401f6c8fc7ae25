"""Benchmark decontamination by winnowing.

Of every ten consecutive words, the five-word gram with the smallest hash is kept as a fingerprint.
Ten words that a document shares with a benchmark item hold the same grams, so both keep the same
fingerprint for them: joining fingerprints misses no shared span of ten words or more. Each joined
fingerprint is then extended to the ten-word windows it stands for, which must match as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wolens.llm.tables import arrow_texts, map_batches, materialize
from wolens.llm.words import ROOT, Words, hashed_words, mix
from wolens.sources.tables import read_table

WINDOW_WORDS = 10
GRAM_WORDS = 5
FILTER_BITS = 23
BATCH_BYTES = 1 << 20

FINGERPRINTS = "text_no long, key long, n_words long, fingerprint long, span int, first long, windows array<long>"
FINGERPRINTS_ARROW = pa.schema(
    [
        ("text_no", pa.int64()),
        ("key", pa.int64()),
        ("n_words", pa.int64()),
        ("fingerprint", pa.int64()),
        ("span", pa.int32()),
        ("first", pa.int64()),
        ("windows", pa.list_(pa.int64())),
    ]
)


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words of the batch."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    factor = 1
    for i in range(size):
        out += hashes[i : i + n] * np.uint64(factor)
        factor = factor * ROOT % 2**64
    return mix(out + np.uint64(size))


def winnow(words: Words, span: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of all texts and the windows of ``span`` words that each is the smallest gram of.

    Returns the fingerprints, the windows' hashes, the word at which each window starts, and where
    each fingerprint's windows begin among them. A window belongs to one fingerprint alone.
    """
    windows = grams(words.hashes, span)
    last = np.repeat(words.first[1:], np.diff(words.first))[: len(windows)]
    starts = np.flatnonzero(np.arange(len(windows)) + span <= last)
    small = grams(words.hashes, gram)
    best, at = small[starts], starts.copy()
    for i in range(1, span - gram + 1):
        other = small[starts + i]
        better = other <= best
        best[better], at[better] = other[better], starts[better] + i
    runs = np.flatnonzero(np.diff(at, prepend=-1))
    return best[runs], windows[starts], starts, runs


def fingerprints(texts: DataFrame, key: str, spans: list[int], known: np.ndarray | None = None) -> DataFrame:
    """A row for each text (its word count, no fingerprint) and one for each of its fingerprints.

    ``spans`` are the window lengths to find. With ``known``, a bitmap over the low bits of
    fingerprints, only those that it has are returned. ``text_no`` numbers the texts; it holds only
    once the rows are written.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 40)
        for keys, values in arrow_texts(batches, "key", size=BATCH_BYTES):
            words = hashed_words(values)
            text_no = np.fromiter(numbers, np.int64, len(keys))
            none = pa.nulls(len(keys))
            rows = [pa.array(text_no), keys, pa.array(np.diff(words.first)), *(none.cast(f.type) for f in list(FINGERPRINTS_ARROW)[3:])]
            yield pa.RecordBatch.from_arrays(rows, schema=FINGERPRINTS_ARROW)
            for span in spans:
                found, windows, starts, runs = winnow(words, span, min(span, GRAM_WORDS))
                ends = np.append(runs[1:], len(starts))
                if known is not None:
                    keep = known[found & np.uint64(len(known) - 1)]
                    found, runs, ends = found[keep], runs[keep], ends[keep]
                if not len(found):
                    continue
                text = np.searchsorted(words.first, starts[runs], side="right") - 1
                lengths = ends - runs
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                chosen = np.arange(offsets[-1]) + np.repeat(runs - offsets[:-1], lengths)
                rows = [
                    pa.array(text_no[text]),
                    pa.nulls(len(found), pa.int64()),
                    pa.nulls(len(found), pa.int64()),
                    pa.array(found.view(np.int64)),
                    pa.array(np.full(len(found), span, np.int32)),
                    pa.array(starts[runs] - words.first[text]),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(windows[chosen].view(np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(rows, schema=FINGERPRINTS_ARROW)

    return map_batches(texts.select(F.col(key).cast("long").alias("key"), F.col("text").cast("string")), find, FINGERPRINTS)


def covered_words(spans: Column) -> Column:
    """How many words lie in any of an array of (start, end) structs."""

    def add(done: Column, span: Column) -> Column:
        start = F.greatest(span["start"], done["upto"])
        return F.struct((done["words"] + F.greatest(span["end"] - start, F.lit(0))).alias("words"), F.greatest(span["end"], done["upto"]).alias("upto"))

    none = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(F.array_sort(spans), none, add)["words"]


def benchmark_overlap(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document (``doc_id``, ``text``) stands in benchmark ``items`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item; an item of fewer words is one window.
    Returns one row per document row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence
    of a window) and ``item_ids`` (of the items with occurring windows). Null and empty texts have
    no words and hit nothing; a repeated or null ``doc_id`` keeps its rows apart; other columns are
    ignored.

    Documents are read once. A bitmap of fixed size, made from the items' fingerprints, drops nearly
    all document fingerprints before they leave their task; the rest are joined with the items'.
    """
    short = items.select(F.col("item_id").cast("long").alias("key"), F.col("text").cast("string"))
    counted = materialize(fingerprints(short, "key", list(range(1, window_words + 1))), "benchmark-fingerprints")
    lengths = counted.filter("fingerprint is null").select("text_no", F.col("key").alias("item_id"), F.least("n_words", F.lit(window_words)).alias("span"))
    item_windows = counted.filter("fingerprint is not null").drop("key", "n_words").join(lengths, ["text_no", "span"])

    slots = item_windows.select("span", F.col("fingerprint").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("slot")).distinct().toPandas()
    known = np.zeros(1 << FILTER_BITS, bool)
    known[slots["slot"].to_numpy(np.int64)] = True
    spans = sorted(set(slots["span"].tolist())) or [window_words]
    found = materialize(fingerprints(docs, "doc_id", spans, known), "document-fingerprints")

    owners = item_windows.select("fingerprint", "item_id", F.explode("windows").alias("window")).groupBy("fingerprint", "window").agg(F.collect_set("item_id").alias("item_ids"))
    owners = owners.groupBy("fingerprint").agg(F.map_from_entries(F.collect_list(F.struct("window", "item_ids"))).alias("owners"))
    joined = found.filter("fingerprint is not null").join(owners, "fingerprint")

    numbered = F.transform("windows", lambda w, i: F.struct((F.col("first") + i).alias("start"), (F.col("first") + i + F.col("span")).alias("end"), w.alias("window")))
    hits = joined.select("text_no", "owners", F.filter(numbered, lambda w: F.map_contains_key("owners", w["window"])).alias("hits")).filter(F.size("hits") > 0)
    hits = hits.select(
        "text_no",
        F.transform("hits", lambda w: F.struct(w["start"], w["end"])).alias("spans"),
        F.array_distinct(F.flatten(F.transform("hits", lambda w: F.element_at("owners", w["window"])))).alias("item_ids"),
    )
    # Grouped by one document's number, so a group is no larger than its document.
    hits = hits.groupBy("text_no").agg(
        covered_words(F.flatten(F.collect_list("spans"))).alias("n_hit"), F.array_distinct(F.flatten(F.collect_list("item_ids"))).alias("item_ids")
    )
    rows = found.filter("fingerprint is null").select("text_no", F.col("key").alias("doc_id"), "n_words").join(hits, "text_no", "left")
    return rows.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its word count, words found in benchmark items and a digest of those items."""
    overlap = benchmark_overlap(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
