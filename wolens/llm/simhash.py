"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

The 64 bits are dealt into parts, correlated bits together. Part ``i`` gets its own threshold
``t_i``, and the thresholds add up to ``max_bits - parts + 1``: fingerprints that differ in
``max_bits`` or fewer are then within ``t_i`` in at least one part, so probing each part within its
threshold finds every pair. Dynamic programming gives the parts whose values repeat most the
smallest thresholds, down to -1, which leaves a part out.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wolens.llm.components import connected_components
from wolens.llm.tables import arrow_texts, map_batches, materialize
from wolens.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BLOCK = 10_000
ROW_COST = 200  # comparisons that take as long as one more probe row


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Bit ``b`` is set if over half of the shingles' XXH64 hashes have it set; no words give 0."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of every whole text."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in arrow_texts(batches, "doc_id"):
            found = np.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([ids, pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), compute, "doc_id long, fingerprint long")


def bits_set_together(prints: DataFrame) -> np.ndarray:
    """For each two bits, the number of fingerprints that have both."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            together += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(together.ravel().astype(np.int64))], names=["cell", "n"])

    cells = map_batches(prints.select("fingerprint"), count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    together = np.zeros(BITS * BITS)
    together[cells["cell"]] = cells["n"]
    return together.reshape(BITS, BITS)


def group_bits(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` groups of about equal size, each time adding the bit most correlated with the group."""
    share = together / max(n, 1)
    ones = np.diag(share)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    related = np.abs(share - np.outer(ones, ones)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    left, groups = set(range(BITS)), []
    for part in range(parts):
        size = len(left) // (parts - part)
        group = [max(left, key=lambda b: (related[b, list(left)].sum(), -b))]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (related[b, group].sum(), -b)))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def ball(width: int, radius: int) -> int:
    """The number of values within ``radius`` bits of a value of ``width`` bits."""
    return sum(math.comb(width, r) for r in range(radius + 1))


def choose_parts(n: int, max_bits: int) -> int:
    """The number of parts that costs least for ``n`` evenly spread fingerprints."""

    def cost(parts: int) -> float:
        width, spare = BITS // parts, max_bits - parts + 1
        probes = sum(ball(width, spare // parts + (i < spare % parts)) for i in range(parts))
        return probes * (ROW_COST + n / 2**width)

    return min(range(max(1, min(3, max_bits + 1)), max_bits + 2), key=cost)


def allot_thresholds(same: list[float], widths: list[int], n: int, max_bits: int) -> list[int]:
    """Thresholds with the right sum and the fewest estimated candidates.

    ``same[i]`` is the number of pairs with equal values in part ``i``. Times the number of values
    within ``t`` bits, it bounds the pairs within ``t`` bits there.
    """
    total = max_bits - len(same) + 1
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for pairs, width in zip(same, widths):
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, min(max_bits, width) + 1):
                more = cost + (ball(width, t) * (pairs + ROW_COST * n) if t >= 0 else 0)
                if used + t not in step or more < step[used + t][0]:
                    step[used + t] = (more, [*chosen, t])
        best = step
    return best[total][1]


def value_of(bits: list[int]) -> Column:
    """The given bits of the fingerprint as one number."""
    return sum((F.shiftright("fingerprint", b).bitwiseAND(F.lit(1)) * (1 << i) for i, b in enumerate(bits)), F.lit(0).cast("long"))


def link_group(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints which ``max_bits`` connects, one for each but the first of a cluster.

    A cluster is walked from its first member; whatever is near a member leaves the rest at once, so
    dense clusters cost little more than one pass. Fingerprints are unsigned here.
    """
    if len(prints) <= 256 and not np.triu(np.bitwise_count(prints[:, None] ^ prints) <= max_bits, 1).any():
        return prints[:0], prints[:0]
    members, heads, rest = [], [], prints
    while len(rest):
        head, rest = rest[0], rest[1:]
        walk = [head]
        while walk and len(rest):
            near = np.bitwise_count(rest ^ walk.pop()) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                walk.extend(found)
                members.append(found)
                heads.append(np.full(len(found), head))
    return (np.concatenate(members), np.concatenate(heads)) if members else (prints[:0], prints[:0])


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` between distinct ``fingerprint`` values that connect all those within ``max_bits``.

    A value shared by more than ``block`` fingerprints is split: its fingerprints are dealt into
    blocks, and each two blocks meet in a group of their own.
    """
    n = prints.count()
    groups = group_bits(bits_set_together(prints), n, choose_parts(n, max_bits))
    values = prints.select("fingerprint", F.posexplode(F.array(*map(value_of, groups))).alias("part", "value"))
    repeats = values.groupBy("part", "value").count().groupBy("part").agg(F.sum(F.col("count").cast("double") ** 2)).collect()
    same = dict(map(tuple, repeats))
    thresholds = allot_thresholds([same.get(i, 0.0) for i in range(len(groups))], [len(g) for g in groups], n, max_bits)

    flips = [
        [sum(1 << b for b in bits) for radius in range(1, t + 1) for bits in combinations(range(len(group)), radius)]
        for group, t in zip(groups, thresholds)
    ]
    probes = []
    for part, (group, t) in enumerate(zip(groups, thresholds)):
        if t >= 0:
            value = value_of(group)
            near = F.transform(F.array(*map(F.lit, [0, *flips[part]])).cast("array<long>"), lambda flip: value.bitwiseXOR(flip))
            # Of two unequal values, the larger one's fingerprint probes the smaller.
            probes.append(F.transform(F.filter(near, lambda v: v <= value), lambda v: F.xxhash64(F.lit(part), v)))
    keys = prints.select("fingerprint", F.explode(F.concat(*probes)).alias("key"))
    hot = keys.groupBy("key").count().filter(F.col("count") > block).select("key", F.ceil(F.col("count") / block).alias("blocks"))
    dealt = keys.join(hot, "key", "left").withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1))))
    met = F.transform(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1), lambda b: F.xxhash64("key", F.least("own", b), F.greatest("own", b)))
    met = dealt.select("fingerprint", F.explode(met).alias("key"))

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(cuts: np.ndarray) -> pa.RecordBatch:
            found = [link_group(prints[a:b], max_bits) for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1]
            a, b = (np.concatenate([np.zeros(0, np.uint64), *side]).view(np.int64) for side in (zip(*found) if found else ((), ())))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            key = np.concatenate([key, batch["key"].to_numpy()])
            prints = np.concatenate([prints, batch["fingerprint"].to_numpy().view(np.uint64)])
            cuts = np.flatnonzero(np.diff(key, prepend=key[:1] - 1))
            yield links(cuts)  # all groups but the last, which may go on in the next batch
            if len(cuts):
                key, prints = key[cuts[-1] :], prints[cuts[-1] :]
        yield links(np.array([0, len(key)]))

    return map_batches(met.repartition("key").sortWithinPartitions("key"), link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document row (``doc_id``, ``text``) with its ``fingerprint`` and ``component_id``.

    ``fingerprint`` is a signed long. Documents whose fingerprints differ in ``max_bits`` bits or fewer
    are linked; ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own
    included. Texts without words, null ones too, have fingerprint 0 and are linked like any other. A
    null ``doc_id`` never names a component; other columns are ignored.

    Exact copies count once: only distinct fingerprints are searched.
    """
    rows = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    roots = connected_components(linked_fingerprints(distinct, max_bits))
    placed = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select("fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return rows.join(placed.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint as hexadecimal digits and the smallest id among its near duplicates."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
