"""Groups of documents with similar sets of word shingles: an exact Jaccard join that uses relations between sets.

Two sets that are similar enough share a shingle among the first few of each, if all sets list theirs in
one order, common shingles last. An index list holds the sets with one such shingle, by size and position,
so blocks of sets that are too large, or whose shared shingle comes too late, are skipped whole.

Sets are first compared with a few others of the same lists, their hubs, so most groups are joined
by few comparisons. What two sets share with one hub bounds what they share with each other, so many answers
follow from the hub's. Only pairs that this leaves open, and that no links join yet, are compared as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wolens.llm.components import connected_components
from wolens.llm.tables import arrow_texts, join_spread, map_batches, materialize, pack_table, unpack_table
from wolens.llm.words import byte_class, hash_spans, mix, word_spans
from wolens.sources.tables import read_table

WORD_BYTES = ~byte_class((0x20, 0x20), (0x09, 0x0D))
SHINGLE_WORDS = 5
PERCENT = 80
CELL_BITS = 24
RANGE_BITS = 6
SLICE_BYTES = 8 << 20
REMEMBERED = 1 << 20
HUBS = 4
TURNS = 2  # more turns save comparisons at the end, and cost a few jobs each
BROADCAST_IDS = 1_000_000
NEXT = np.uint64(0xD1342543DE82EF95)


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all shingles in text order, repeats included, and where each text's begin.

    A text with fewer words than ``size``, but not none, has one shingle of all its words.
    """
    data, starts, stops, first = word_spans(texts, WORD_BYTES)
    words = hash_spans(data, starts, stops)
    n = np.diff(first)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    begins = np.concatenate([[0], np.cumsum(counts)])
    found = np.zeros(begins[-1], np.uint64)
    joined = words
    for length in range(1, size + 1):
        if length > 1:
            joined = joined[:-1] * NEXT + words[length - 1 :]
        if length < size:
            short = np.flatnonzero(n == length)
            found[begins[short]] = joined[first[short]]
        elif len(joined):
            long = np.flatnonzero(n >= size)
            # Word numbers of all shingles: each text's own, one after the other.
            at = np.arange(counts[long].sum()) - np.repeat(np.cumsum(counts[long]) - counts[long], counts[long])
            found[np.repeat(begins[long], counts[long]) + at] = joined[np.repeat(first[long], counts[long]) + at]
    return mix(found), begins


def common_shingles(docs: DataFrame, size: int) -> bytes:
    """For each cell of hashes, how often a shingle in it repeats at most within a slice of the corpus, as a power of two.

    The table decides only which shingles come last, so cells that several shingles share do no harm.
    """
    width = 1 << (CELL_BITS - RANGE_BITS)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, _ in arrow_texts(batches, "text", size=SLICE_BYTES):
            found, n = np.unique(shingle_hashes(texts, size)[0], return_counts=True)
            found, n = found[n > 1], n[n > 1]
            cells = (found >> np.uint64(64 - CELL_BITS)).astype("<u4")
            levels = np.minimum(np.log2(n), 63).astype(np.uint8)
            cuts = np.searchsorted(cells, np.arange(0, (1 << CELL_BITS) + 1, width)).tolist()
            rows = [(r, cells[a:b].tobytes(), levels[a:b].tobytes()) for r, (a, b) in enumerate(pairwise(cuts)) if b > a]
            columns = [pa.array([row[i] for row in rows], t) for i, t in enumerate((pa.int32(), pa.binary(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, names=["range", "cells", "levels"])

    def highest(groups: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[int, np.ndarray] = {}
        for batch in groups:
            for r, cells, levels in zip(*(batch[c].to_pylist() for c in ("range", "cells", "levels"))):
                table = tables.setdefault(r, np.zeros(width, np.uint8))
                cells = np.frombuffer(cells, "<u4") - r * width
                np.maximum.at(table, cells, np.frombuffer(levels, np.uint8))
        yield pa.RecordBatch.from_arrays([pa.array(list(tables), pa.int32()), pa.array([t.tobytes() for t in tables.values()], pa.binary())], names=["range", "levels"])

    ranges = map_batches(docs.select("text"), count, "range int, cells binary, levels binary").repartition("range")
    levels = np.zeros(1 << CELL_BITS, np.uint8)
    for row in map_batches(ranges, highest, "range int, levels binary").toLocalIterator():  # a byte for each cell in all
        levels[row["range"] * width : (row["range"] + 1) * width] = np.frombuffer(row["levels"], np.uint8)
    return pack_table(levels)


def in_order(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Numbers for shingles that sort the most common ones last."""
    return (levels[(hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(58)) | (hashes >> np.uint64(6))


def set_hash(shingles: np.ndarray) -> int:
    """Equal for equal sets."""
    return int(mix(np.array([np.sum(mix(shingles)) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def shingle_sets(batches: Iterable[pa.RecordBatch], size: int, packed: bytes) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Document ids and their sets, each in the common order."""
    levels = unpack_table(packed)
    for ids, texts in arrow_texts(batches, "doc_id", size=SLICE_BYTES):
        hashes, begins = shingle_hashes(texts, size)
        ordered = in_order(hashes, levels)
        yield ids, [np.unique(ordered[a:b]) for a, b in pairwise(begins.tolist())]


def prefixes(docs: DataFrame, size: int, percent: int, levels: bytes) -> DataFrame:
    """``doc_id``, ``n_shingles``, the set's hash ``set`` and its first shingles ``keys``.

    Equal sets count once, so a task gives the ``keys`` of most sets only the first time.
    """

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for ids, sets in shingle_sets(batches, size, levels):
            hashes, keys = [set_hash(s) for s in sets], []
            for doc_id, h, s in zip(ids.to_pylist(), hashes, sets):
                new = len(s) and doc_id is not None and h not in sent
                keys.append(s[: len(s) - -(-percent * len(s) // 100) + 1].view(np.int64) if new else None)
                if new:
                    sent.add(h)
            if len(sent) > REMEMBERED:
                sent.clear()
            columns = [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(hashes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set", "keys"])

    return map_batches(docs, compute, "doc_id long, n_shingles long, set long, keys array<long>")


def block_of(rest: Column | str, percent: int) -> Column:
    """The block of an index list for a set with ``rest`` shingles from the shared one on; each block spans ``percent``."""
    return F.floor(F.log(F.greatest(rest, F.lit(1.0))) / math.log(100 / min(percent, 99)) + 1e-9)


def index_lists(sets: DataFrame, percent: int) -> DataFrame:
    """The index lists of two sets or more: ``key``, ``block``, ``set``, ``size`` and ``rest``, the set's shingles from the key on."""
    entries = sets.filter("keys is not null").select("set", F.col("n_shingles").alias("size"), F.posexplode("keys").alias("at", "key"))
    names = ["key", "rest", "size", "set"]

    def drop_single(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known = np.zeros((len(names), 0), np.int64), False
        for batch in batches:
            # The last row of the batch before; known if it was sent then.
            rows = np.concatenate([held, [batch[c].to_numpy() for c in names]], axis=1)
            repeats = np.append(False, (np.diff(rows[0]) == 0) & (np.diff(rows[3]) == 0))
            rows = rows[:, ~repeats]
            same = np.diff(rows[0]) == 0
            sent = np.append(same, False) | np.append(False, same)
            last = bool(sent[-1]) or (known and len(sent) == 1)
            sent[0] &= not known
            yield pa.RecordBatch.from_arrays([pa.array(c[sent]) for c in rows], names=names)
            held, known = rows[:, -1:], last

    ordered = entries.select("key", (F.col("size") - F.col("at")).alias("rest"), "size", "set").repartition("key").sortWithinPartitions(*names)
    return map_batches(ordered, drop_single, "key long, rest long, size long, set long").withColumn("block", block_of("rest", percent))


def listed_sets(lists: DataFrame, rows: DataFrame, docs: DataFrame, size: int, levels: bytes) -> DataFrame:
    """``set`` and its sorted ``shingles`` for the sets in lists; only their texts are read again."""
    firsts = rows.filter("doc_id is not null").groupBy("set").agg(F.min("doc_id").alias("doc_id"))
    ids = materialize(firsts.join(lists.select("set").distinct(), "set").select("doc_id"), "jaccard-documents")
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in shingle_sets(batches, size, levels):
            yield pa.RecordBatch.from_arrays([pa.array(map(set_hash, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], names=["set", "shingles"])

    found = map_batches(docs.join(ids, "doc_id"), compute, "set long, shingles binary")
    # Each set comes from one document, so only ids with several rows can give it twice; moving all sets costs more than this look.
    repeated = rows.filter("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1")
    return found if repeated.isEmpty() else found.dropDuplicates(["set"])


def overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` of sets ``a`` and ``b`` with their sizes and the number of shingles ``common`` to both."""
    pairs = materialize(pairs.select("a", "b"), "jaccard-pairs")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = ([np.frombuffer(s, np.uint64) for s in batch[c].to_pylist()] for c in ("a_shingles", "b_shingles"))
            common = [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(first, second)]
            columns = [batch["a"], batch["b"], *(pa.array(list(map(len, side)), pa.int64()) for side in (first, second)), pa.array(common, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "a_size", "b_size", "common"])

    both, total = pairs, pairs.count()
    for side, other in (("a", "b"), ("b", "a")):
        named = sets.select(F.col("set").alias(side), F.col("shingles").alias(f"{side}_shingles"))
        both = join_spread(both, named, side, pairs.groupBy(side).agg(F.count("*").alias("n")), total, other)
    return materialize(map_batches(both, compare, "a long, b long, a_size long, b_size long, common long"), "jaccard-overlaps")


def similar(common: Column, a_size: Column, b_size: Column, percent: int) -> Column:
    """Whether two sets with so many common shingles reach ``percent`` of their union."""
    return (100 + percent) * common >= percent * (a_size + b_size)


def mixed_lists(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """The lists whose sets aren't all joined yet, with each set's ``root``, the list's largest group ``main`` and a ``hub`` from it.

    The hub has the fewest shingles before the shared one. These are its rarest, so it is the member most like all others.
    """
    placed = lists.join(roots, lists["set"] == roots["node"], "left").withColumn("root", F.coalesce("root", "set")).drop("node")
    one = F.max(F.struct((F.col("rest") / F.col("size")).alias("like"), F.col("set").alias("hub"), F.col("size").alias("hub_size"), F.col("rest").alias("hub_rest")))
    groups = placed.groupBy("key", "root").agg(F.count("*").alias("n"), one.alias("one"))
    largest = groups.groupBy("key").agg(F.max(F.struct("n", "root", "one")).alias("largest"), F.count("*").alias("roots")).filter("roots > 1")
    return placed.join(largest.select("key", F.col("largest.root").alias("main"), "largest.one.*"), "key").drop("like")


def hub_pairs(lists: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """``HUBS`` hubs outside its own group for each set, those that it meets in most lists."""
    met = mixed_lists(lists, roots).filter("root != main").filter(similar(F.least("rest", "hub_rest"), F.col("size"), F.col("hub_size"), percent))
    met = met.groupBy("set", "hub").agg(F.count("*").alias("keys"))
    best = F.row_number().over(Window.partitionBy("set").orderBy(F.desc("keys"), "hub"))
    return met.withColumn("rank", best).filter(F.col("rank") <= HUBS).select(F.col("set").alias("a"), F.col("hub").alias("b"))


def open_pairs(lists: DataFrame, answers: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """The pairs of sets ``a``, ``b`` that share a key, aren't joined by links yet, and may still be similar."""
    known = answers.groupBy(F.col("a").alias("set")).agg(F.max(F.struct("common", "b")).alias("best")).select("set", "best.common", F.col("best.b").alias("hub"))
    mixed = materialize(mixed_lists(lists, roots).drop("hub", "hub_size", "hub_rest").join(known, "set", "left"), "jaccard-open-lists")
    # One side are the sets outside the list's largest group; they look only into blocks that can hold similar sets.
    near = F.sequence(block_of(F.col("size") * percent / 100, percent), block_of(F.col("size") * 100 / percent, percent))
    x = mixed.filter("root != main").withColumn("block", F.explode(near)).alias("x")
    y = mixed.alias("y")
    c = {f"{s}_{name}": F.col(f"{s}.{name}") for s in "xy" for name in ("size", "rest", "common", "root", "main", "set", "hub")}
    once = (c["y_root"] == c["y_main"]) | (c["x_set"] < c["y_set"])
    by_place = similar(F.least(c["x_rest"], c["y_rest"]), c["x_size"], c["y_size"], percent)
    derived = F.least(c["x_common"], c["y_common"]) + F.least(c["x_size"] - c["x_common"], c["y_size"] - c["y_common"])
    by_hub = F.coalesce((c["x_hub"] != c["y_hub"]) | similar(derived, c["x_size"], c["y_size"], percent), F.lit(True))
    met = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.block") == F.col("y.block")) & (c["x_root"] != c["y_root"]) & once & by_place & by_hub)
    pairs = met.select(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b")).distinct()
    compared = answers.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return pairs.join(compared, ["a", "b"], "left_anti")


def similar_documents(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Every document row with ``n_shingles``, its number of distinct shingles, and ``component_id``.

    A shingle is ``size`` consecutive words, split at ASCII white space with A-Z lower-cased; a text with fewer
    words is one shingle. Documents are linked if the shingles that both have are ``percent`` of those that
    either has, or more. ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own included.

    Texts without words, null ones too, have no shingles and no links. A null ``doc_id`` stays null, has a null
    ``component_id`` and no links. Repeated rows are equal sets. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    levels = common_shingles(docs, size)
    rows = materialize(prefixes(docs, size, percent, levels), "jaccard-prefixes")
    lists = materialize(index_lists(rows, percent), "jaccard-lists")

    sets = materialize(listed_sets(lists, rows, docs, size, levels), "jaccard-sets")
    linked = similar(F.col("common"), F.col("a_size"), F.col("b_size"), percent)
    roots = docs.sparkSession.createDataFrame([], "node long, root long")
    answers = []
    for _ in range(TURNS):
        answers.append(overlaps(hub_pairs(lists, roots, percent), sets))
        found = reduce(DataFrame.union, answers)
        roots = connected_components(found.filter(linked).select("a", "b"))
    found = found.union(overlaps(open_pairs(lists, found, roots, percent), sets))
    roots = connected_components(found.filter(linked).select("a", "b"))

    sets = rows.filter("n_shingles > 0 and doc_id is not null").groupBy("set").agg(F.min("doc_id").alias("first_doc"))
    placed = sets.join(roots, sets["set"] == roots["node"], "left").select("set", "first_doc", F.coalesce("root", "set").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    found = rows.join(placed.join(smallest, "root").select("set", "component_id"), "set", "left")
    own = F.when(F.col("doc_id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return found.select("doc_id", "n_shingles", own.alias("component_id"))


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the smallest id among those with similar shingles."""
    return similar_documents(read_table(spark, root, "documents"))
