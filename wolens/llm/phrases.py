"""Phrases whose words occur together far more often than apart, by dynamic itemset counting.

Documents are dealt into shards that are scanned in turn, over and over. Single words are counted from
the start. As soon as both shorter phrases inside a longer one have reached the threshold, the longer
one is counted too, from the next shard on, until it has seen each shard once. So lengths are counted
side by side, and every count is exact.

Phrases are 64-bit hashes until the end. Which ones have reached the threshold travels to the tasks as a
table of fixed size, with the scan at which each cell was first marked. Two phrases may share a cell;
one of them is then counted in vain, and no count changes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wolens.llm.tables import arrow_texts, map_batches, materialize, pack_table, ship_package, unpack_table
from wolens.llm.words import byte_class, hash_spans, mix, word_spans
from wolens.session import new_work_area
from wolens.sources.tables import read_table

MIN_COUNT = 100
MAX_WORDS = 5
TOP_PHRASES = 2000
SHARDS = 3
CELL_BITS = 24
BUCKET_BYTES = 12 << 20
SLICE_BYTES = 8 << 20
REMEMBERED = 1 << 20
NEXT = np.uint64(0xD1342543DE82EF95)
BREAK_BYTES = byte_class(*((ord(c), ord(c)) for c in ".,;:!?"), (0x0A, 0x0D))
WORD_BYTES = ~(BREAK_BYTES | byte_class((0x20, 0x20), (0x09, 0x09)))
ANY_PART = (1 << 16) - 1
COUNTS = "length int, since int, bucket int, phrases binary, counts binary, part int"
COUNTS_ARROW = pa.schema([("length", pa.int32()), ("since", pa.int32()), ("bucket", pa.int32()), ("phrases", pa.binary()), ("counts", pa.binary()), ("part", pa.int32())])
MERGED = "length int, since int, bucket int, phrases binary, counts binary, done boolean, marks binary, parts binary"
MERGED_ARROW = pa.schema([*list(COUNTS_ARROW)[:5], ("done", pa.bool_()), ("marks", pa.binary()), ("parts", pa.binary())])


def language_words(langs: pa.Array, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """The bytes, each word's first and last place in them, its hash, whether it opens a new piece, and its language.

    Equal words of different languages have different hashes. A language is given by the hash of its name.
    """
    data, starts, stops, first = word_spans(texts, WORD_BYTES)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    breaks = np.concatenate([[0], np.cumsum(BREAK_BYTES[data], dtype=np.int32)])
    opens = np.ones(len(starts), bool)
    opens[1:] = (breaks[starts[1:]] > breaks[stops[:-1]]) | (doc[1:] != doc[:-1])
    lang = langs.to_numpy()[doc]
    return data, starts, stops, mix(hash_spans(data, starts, stops) ^ lang.view(np.uint64)), opens, lang


def windows(words: np.ndarray, opens: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, the hash of the phrase that begins at each word, and whether it stays within a piece."""
    joined, inside = words, np.ones(len(words), bool)
    for length in range(1, min(longest, len(words)) + 1):
        if length > 1:
            joined = joined[:-1] * NEXT + words[length - 1 :]
            inside = inside[:-1] & ~opens[length - 1 :]
        yield length, mix(joined), inside


def cells(phrases: np.ndarray) -> np.ndarray:
    return (phrases >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def texts_by_part(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, pa.Array]]:
    """Slices of the stored texts with the part of the corpus that they belong to, and their languages."""
    for batch in batches:
        parts = batch["part"].to_numpy()
        for i, j in pairwise([0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]):
            for langs, texts in arrow_texts([batch.slice(i, j - i)], "lang_hash", size=SLICE_BYTES):
                yield int(parts[i]), langs, texts


def scan(shard: DataFrame, marked: np.ndarray, now: int, shards: int, longest: int, bucket_bits: int) -> DataFrame:
    """Counts of one shard's phrases that became active in the last ``shards`` scans.

    A row holds the phrases of one ``length`` in one hash range (``bucket``) that are active ``since`` the same scan.
    """

    packed = pack_table(marked)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = unpack_table(packed)
        edges = np.arange(1, 1 << bucket_bits, dtype=np.uint64) << np.uint64(64 - bucket_bits)
        for part, langs, texts in texts_by_part(batches):
            *_, words, opens, _ = language_words(langs, texts)
            before = None
            for length, phrases, inside in windows(words, opens, longest):
                if length == 1:
                    since = np.zeros(len(phrases), np.uint8)
                else:
                    # The two phrases inside that are one word shorter begin here and at the next word.
                    since = np.maximum(before[:-1], before[1:])
                    since[(before[:-1] == 0) | (before[1:] == 0) | ~inside] = 255
                before = marked[cells(phrases)]
                for start in range(max(0, now - shards), now):
                    found, n = np.unique(phrases[since == start], return_counts=True)
                    cuts = [0, *np.searchsorted(found, edges).tolist(), len(found)]
                    rows = [(length, start, b, found[i:j].tobytes(), n[i:j].tobytes(), part) for b, (i, j) in enumerate(pairwise(cuts)) if j > i]
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), COUNTS_ARROW.types)], schema=COUNTS_ARROW)

    return map_batches(shard, count, COUNTS)


def merge(counts: DataFrame, now: int, shards: int, min_count: int, bucket_bits: int) -> DataFrame:
    """Add up the counts of equal phrases: the running ones and those of this scan (``fresh``).

    Phrases that have seen every shard end: those below ``min_count`` are dropped, the others ``done``.
    ``marks`` has a bit for each cell of the bucket where a phrase reached ``min_count`` in this scan.
    ``parts`` names for each ``done`` phrase a part of the corpus that holds it, or ``ANY_PART`` if this scan didn't meet it.
    """

    def add_up(group: pa.Table) -> pa.Table:
        length, since, bucket = (group[c][0].as_py() for c in ("length", "since", "bucket"))
        parts = group.select(["phrases", "counts", "part", "fresh"]).to_pylist()
        phrases = np.concatenate([np.frombuffer(p["phrases"], np.uint64) for p in parts])
        n = np.concatenate([np.frombuffer(p["counts"], np.int64) for p in parts])
        fresh = np.repeat([p["fresh"] for p in parts], [len(p["phrases"]) // 8 for p in parts])
        order = np.argsort(phrases)
        phrases, n, fresh = phrases[order], n[order], fresh[order]
        at = np.flatnonzero(np.append(True, phrases[1:] != phrases[:-1]))
        phrases, total, new = phrases[at], np.add.reduceat(n, at), np.add.reduceat(n * fresh, at)
        reached = total >= min_count
        marks = np.zeros(1 << (CELL_BITS - bucket_bits), bool)
        marks[cells(phrases[reached & (total - new < min_count)]) - (bucket << (CELL_BITS - bucket_bits))] = True
        done = now >= since + shards
        kept, places = reached if done else slice(None), None
        if done:
            met = np.repeat(np.array([p["part"] for p in parts], np.uint16), [len(p["phrases"]) // 8 for p in parts])[order]
            met = np.maximum.reduceat(met, at)[kept]
            places = np.where(met == 0, ANY_PART, met).astype(np.uint16).tobytes()
        row = (length, since, bucket, phrases[kept].tobytes(), total[kept].tobytes(), done, np.packbits(marks).tobytes() if marks.any() else None, places)
        return pa.Table.from_arrays([pa.array([v], t) for v, t in zip(row, MERGED_ARROW.types)], schema=MERGED_ARROW)

    ship_package(counts.sparkSession)
    return counts.groupBy("length", "since", "bucket").applyInArrow(add_up, MERGED)


def places(done: DataFrame, bucket_bits: int) -> np.ndarray:
    """For each cell, the part of the corpus where its phrase is found, ``ANY_PART`` if there are several, or 0 without a phrase."""
    width = 1 << (CELL_BITS - bucket_bits)

    def mark(group: pa.Table) -> pa.Table:
        bucket = group["bucket"][0].as_py()
        at = cells(np.frombuffer(b"".join(group["phrases"].to_pylist()), np.uint64)) - bucket * width
        parts = np.frombuffer(b"".join(group["parts"].to_pylist()), np.uint16)
        least, most = np.full(width, ANY_PART, np.uint16), np.zeros(width, np.uint16)
        np.minimum.at(least, at, parts)
        np.maximum.at(most, at, parts)
        most[(most > 0) & (least != most)] = ANY_PART
        return pa.table({"bucket": pa.array([bucket], pa.int32()), "parts": pa.array([most.tobytes()], pa.binary())})

    table = np.zeros(1 << CELL_BITS, np.uint16)
    for row in done.groupBy("bucket").applyInArrow(mark, "bucket int, parts binary").toLocalIterator():  # two bytes for each cell in all
        table[row["bucket"] * width : (row["bucket"] + 1) * width] = np.frombuffer(row["parts"], np.uint16)
    return table


def store_shards(docs: DataFrame, shards: int) -> DataFrame:
    """The texts as written once, dealt into shards, each with its ``part`` of the corpus, which lies in one shard."""
    path = new_work_area(docs.sparkSession, "phrase-shards")
    dealt = docs.select("lang_hash", "text", (F.monotonically_increasing_id() % shards).cast("int").alias("shard"))
    part = (F.spark_partition_id() * shards + F.col("shard")) % (ANY_PART - 1) + 1
    dealt.withColumn("part", part).write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema("lang_hash long, text string, part int, shard int").parquet(path)


def frequent_phrases(stored: DataFrame, min_count: int = MIN_COUNT, longest: int = MAX_WORDS, shards: int = SHARDS) -> tuple[DataFrame, np.ndarray]:
    """``phrase`` hashes and ``n`` of all phrases that occur ``min_count`` times, and the places where their cells are found."""
    size = stored.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bits = min(max(6, (size // BUCKET_BYTES).bit_length()), CELL_BITS - 3)
    marked = np.zeros(1 << CELL_BITS, np.uint8)
    running, done, last_mark = None, [], 0
    now = 0
    while now < shards or now - last_mark < shards:
        now += 1
        shard = stored.filter(F.col("shard") == (now - 1) % shards).select("lang_hash", "text", "part")
        counts = scan(shard, marked, now, shards, longest, bucket_bits).withColumn("fresh", F.lit(True))
        if running is not None:
            counts = counts.union(running.withColumns({"part": F.lit(0), "fresh": F.lit(False)}))
        merged = materialize(merge(counts, now, shards, min_count, bucket_bits), "phrase-counts")
        running = merged.filter("not done").select("length", "since", "bucket", "phrases", "counts")
        done.append(merged.filter("done").select("bucket", "phrases", "counts", "parts"))
        # At most a bit for each cell comes back, however many phrases there are.
        width = 1 << (CELL_BITS - bucket_bits)
        for row in merged.filter((F.col("length") < longest) & F.col("marks").isNotNull()).select("bucket", "marks").toLocalIterator():
            found = row["bucket"] * width + np.flatnonzero(np.unpackbits(np.frombuffer(row["marks"], np.uint8), count=width))
            marked[found[marked[found] == 0]] = now
            last_mark = now

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [np.frombuffer(b"".join(batch[c].to_pylist()), np.int64) for c in ("phrases", "counts")]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["phrase", "n"])

    found = reduce(DataFrame.union, done)
    return map_batches(found.select("phrases", "counts"), unpack, "phrase long, n long"), places(found, bucket_bits)


def spell(stored: DataFrame, table: np.ndarray, longest: int) -> DataFrame:
    """The text of every phrase with a place in ``table``, and rows without a phrase that give each language's number of words.

    A phrase is written out where its place is, not wherever it occurs, so there are hardly more rows than phrases.
    """

    packed = pack_table(table)

    def write_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = unpack_table(packed).view(np.uint16)
        sent: set[int] = set()  # a task sends most phrases once; later steps drop the repeats
        for part, langs, texts in texts_by_part(batches):
            data, starts, stops, words, opens, lang = language_words(langs, texts)
            raw, rows = data.tobytes(), []
            for of_lang, n in zip(*np.unique(lang, return_counts=True)):
                rows.append((None, of_lang, None, 0, n))
            for length, phrases, inside in windows(words, opens, longest):
                place = table[cells(phrases)]
                at = np.flatnonzero(((place == part) | (place == ANY_PART)) & inside)
                found, first = np.unique(phrases[at], return_index=True)
                new = [(p, i) for p, i in zip(found.tolist(), at[first].tolist()) if p not in sent]
                sent.update(p for p, _ in new)
                for p, i in new:
                    text = b" ".join(raw[starts[i] : stops[i + length - 1]].lower().split())
                    rows.append((np.uint64(p).view(np.int64), lang[i], text, length, 0))
            if len(sent) > REMEMBERED:
                sent.clear()
            phrase, of_lang, text, length, n = zip(*rows) if rows else [()] * 5
            columns = [pa.array(phrase, pa.int64()), pa.array(of_lang, pa.int64()), pa.array(text, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(length, pa.int32()), pa.array(n, pa.int64())], names=["phrase", "lang_hash", "text", "length", "words"])

    return map_batches(stored.select("lang_hash", "text", "part"), write_out, "phrase long, lang_hash long, text string, length int, words long")


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, longest: int = MAX_WORDS, top: int = TOP_PHRASES, share: int = 100, shards: int = SHARDS
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Texts are cut at ``. , ; : ! ?`` and line breaks; phrases of 2 to ``longest`` words, A-Z lower-cased, lie within a
    piece and occur at least ``min_count`` times. Cut in two, a phrase that occurs ``a`` times has parts that
    occur ``l`` and ``r`` times, and its ``score`` is a thousand times a * n / (l * r), rounded down, at the cut where
    that is lowest (the first such cut); ``n`` is the language's number of words. A phrase is left out if a
    longer one around it occurs at least ``share`` percent as often.

    Null ``lang`` counts as ``und``, null ``text`` as empty; repeated rows count each time, and other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text).withColumn("lang_hash", F.xxhash64("lang"))
    stored = store_shards(docs, shards)
    counts, table = frequent_phrases(stored, min_count, longest, shards)
    spelled = materialize(spell(stored, table, longest), "spelled-phrases")
    langs = spelled.filter("phrase is null").groupBy("lang_hash").agg(F.sum("words").alias("n")).join(docs.select("lang", "lang_hash").distinct(), "lang_hash")
    texts = spelled.filter("phrase is not null").select("phrase", "lang_hash", "text", "length").distinct()
    found = materialize(counts.withColumnRenamed("n", "a").join(texts, "phrase").join(langs, "lang_hash").select("lang", "n", "text", "length", "a"), "frequent-phrases")

    # A phrase inside a longer one is inside one that has a single word more and occurs at least as often.
    words = F.split("text", " ")
    longer = found.filter("length > 2")
    inner = F.explode(F.array(*(F.array_join(F.slice(words, F.lit(at), F.col("length") - 1), " ") for at in (1, 2))))
    around = longer.select("lang", inner.alias("text"), F.col("a").alias("outer_a")).groupBy("lang", "text").agg(F.max("outer_a").alias("outer_a"))
    kept = found.filter("length > 1").join(around, ["lang", "text"], "left").filter(F.coalesce(100 * F.col("outer_a") < share * F.col("a"), F.lit(True)))

    cuts = kept.select("lang", "n", "text", "a", words.alias("words"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    left = F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left")
    right = F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right")
    cuts = cuts.select("lang", "n", "text", "a", "k", left, right)
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("text").alias(side), F.col("a").alias(count)), ["lang", side])
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r")}
    score = F.call_function("div", wide["a"] * wide["n"] * F.lit(1000).cast("decimal(4,0)"), wide["l"] * wide["r"])
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", F.col("text").alias("phrase"), "a", "n").agg(lowest.alias("cut"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", rank).filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of each language, over all documents."""
    return collocations(read_table(spark, root, "documents"))
