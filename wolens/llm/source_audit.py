"""How far the sources of a language differ in their words, by factoring texts into white-space chunks.

Texts are mostly made of few distinct chunks. Chunks are counted per document and source as hashes;
each distinct chunk is cut into its terms once, and the terms are joined back to the counts. Terms
never hold white space or ASCII punctuation, so a chunk's outer punctuation is left off first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wolens.llm.tables import arrow_texts, map_batches, materialize
from wolens.llm.words import byte_class, hash_spans, word_spans
from wolens.sources.tables import read_table

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
TERM_BYTES = byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
SPACE_BYTES = byte_class((0x20, 0x20), (0x09, 0x0D))
MIN_DOCS = 3
TOP_TERMS = 200
SLICE_BYTES = 8 << 20
REMEMBERED = 1 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def chunks_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All chunks with a term: the bytes, each chunk's first and last place in them, its text's number and its hash."""
    data, starts, stops, first = word_spans(texts, TERM_BYTES)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    spaces = np.concatenate([[0], np.cumsum(SPACE_BYTES[data], dtype=np.int32)])
    opens = np.ones(len(starts), bool)
    opens[1:] = (spaces[starts[1:]] > spaces[stops[:-1]]) | (doc[1:] != doc[:-1])
    at = np.flatnonzero(opens)
    starts, stops = starts[at], stops[np.append(at[1:], len(stops)) - 1] if len(at) else stops
    return data, starts, stops, doc[at], hash_spans(data, starts, stops)


def chunk_counts(docs: DataFrame) -> DataFrame:
    """Per ``grp`` and ``chunk`` hash: occurrences ``n``, documents ``docs``, and the smallest and largest of these, ``lo`` and ``hi``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_base = TaskContext.get().partitionId() << 36
        for groups, texts in arrow_texts(batches, "grp", size=SLICE_BYTES):
            *_, doc, chunk = chunks_of(texts)
            group = groups.to_numpy()[doc]
            # Equal chunks of a group side by side, their documents in ascending order.
            order = np.argsort(chunk ^ (group.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), kind="stable")
            doc, chunk, group = doc[order], chunk[order], group[order]
            new = np.ones(len(chunk) + 1, bool)
            new[1:-1] = (chunk[1:] != chunk[:-1]) | (group[1:] != group[:-1])
            cuts = np.flatnonzero(new)
            new_doc = new[:-1].copy()
            new_doc[1:] |= doc[1:] != doc[:-1]
            n_docs = np.diff(np.concatenate([[0], np.cumsum(new_doc)])[cuts])
            at = cuts[:-1]
            columns = [group[at], chunk[at].view(np.int64), np.diff(cuts), n_docs, doc_base + doc[at], doc[cuts[1:] - 1] - doc[at]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["grp", "chunk", "n", "docs", "lo", "reach"])
            doc_base += len(texts)

    # Each slice of text sends a chunk once per group. Dealt by chunk, the counts meet the chunk's terms without moving again.
    counts = map_batches(docs.select("grp", "text"), count, "grp long, chunk long, n long, docs long, lo long, reach long").repartition("chunk")
    total = [F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.min("lo").alias("lo"), F.max(F.col("lo") + F.col("reach")).alias("hi")]
    return counts.groupBy("grp", "chunk").agg(*total)


def chunk_terms(docs: DataFrame) -> DataFrame:
    """Each distinct ``chunk`` of the corpus cut into its ``terms`` once."""

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()  # a task sends most chunks once; later steps drop the repeats
        for _, texts in arrow_texts(batches, "text", size=SLICE_BYTES):
            data, starts, stops, _, chunk = chunks_of(texts)
            found, at = np.unique(chunk, return_index=True)
            new = [(h, i) for h, i in zip(found.tolist(), at.tolist()) if h not in sent]
            sent = sent if len(sent) < REMEMBERED else set()
            sent.update(h for h, _ in new)
            at = np.array([i for _, i in new], np.int64)
            raw = data.tobytes()
            spelled = [raw[a:b].lower() for a, b in zip(starts[at].tolist(), stops[at].tolist())]
            hashes = np.array([h for h, _ in new], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(spelled, pa.binary()).cast(pa.string())], names=["chunk", "spelled"])

    spelled = map_batches(docs.select("text"), spell, "chunk long, spelled string").repartition("chunk").dropDuplicates(["chunk"])
    return spelled.select("chunk", F.regexp_extract_all("spelled", F.lit(TERM), F.lit(0)).alias("terms"))


def term_counts(docs: DataFrame, sources: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang``, ``term``, its occurrences ``lang_n`` and those in each source, ``uses``, for the terms in ``min_docs`` documents of their language.

    A chunk in one or two documents names them all by ``lo`` and ``hi``, so ``min_docs`` can be three at most.
    The documents of one chunk are a term's least number of documents, those of all its chunks the
    most. Only where ``min_docs`` lies between the two are the documents themselves counted.
    """
    if min_docs > 3:
        raise ValueError("min_docs can be 3 at most")
    chunks = materialize(chunk_counts(docs).join(chunk_terms(docs), "chunk").drop("chunk"), "chunks")
    # A term that a chunk holds twice comes up twice here, so ``most`` may be too high, but never too low.
    by_source = chunks.select("grp", "n", "docs", F.explode("terms").alias("term")).groupBy("grp", "term")
    by_source = by_source.agg(F.sum("n").alias("n"), F.max("docs").alias("least"), F.sum("docs").alias("most")).join(sources, "grp")
    total = [F.sum(c).alias(name) for c, name in (("n", "lang_n"), ("least", "least"), ("most", "most"))]
    # A term has one row for each source by now, so there is nothing to add up before it moves.
    found = by_source.repartition("lang", "term").groupBy("lang", "term").agg(F.collect_list(F.struct("no", "n")).alias("uses"), *total)
    found = materialize(found.filter(F.col("most") >= min_docs), "terms")
    sure, unsure = found.filter(F.col("least") >= min_docs), found.filter(F.col("least") < min_docs)
    few = chunks.filter(F.col("docs") < min_docs).join(sources, "grp").select("lang", F.explode("terms").alias("term"), "lo", "hi")
    named = few.join(unsure.select("lang", "term"), ["lang", "term"]).select("lang", "term", F.explode(F.array("lo", "hi")).alias("doc")).distinct()
    confirmed = named.groupBy("lang", "term").agg(F.count("*").alias("docs")).filter(F.col("docs") >= min_docs)
    return sure.union(unsure.join(confirmed.select("lang", "term"), ["lang", "term"], "left_semi")).select("lang", "term", "lang_n", "uses")


def share(count: Column, total: Column) -> Column:
    """1 + floor(10**9 * (count + 1) / total), by long division so that no product leaves 64 bits."""
    digits, rest = F.lit(0).cast("long"), count + 1
    for _ in range(3):
        digits, rest = digits * 1000 + F.call_function("div", rest * 1000, total), rest * 1000 % total
    return digits + 1


def excess(p: Column, q: Column) -> Column:
    """floor((p - q)**2 / q)."""
    return F.call_function("div", (p - q) * (p - q), q)


def pair_sums(rows: DataFrame, absent: dict[str, list[int]]) -> DataFrame:
    """For each two sources of a language, the ``excess`` of the first over the second summed over all terms.

    ``rows`` has a row for each ``lang`` and term with ``shares``, the terms' shares by source number;
    ``absent`` gives the share of a term that the source lacks, for each source in turn.
    """

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(z), len(z)), np.int64) for lang, z in absent.items()}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            shares = batch["shares"]
            row = np.repeat(np.arange(len(langs)), np.diff(shares.offsets.to_numpy()))
            source, p = (shares.flatten().field(i).to_numpy() for i in (0, 1))
            for lang in set(langs.tolist()):
                z = np.array(absent[lang], np.int64)
                at = np.flatnonzero(langs == lang)
                for part in np.array_split(at, len(at) * len(z) // 1_000_000 + 1):
                    table = np.tile(z, (len(part), 1))
                    inside = np.isin(row, part)
                    table[np.searchsorted(part, row[inside]), source[inside]] = p[inside]
                    for own in range(len(z)):
                        sums[lang][own] += ((table[:, own, None] - table) ** 2 // table).sum(axis=0)
        for lang, found in sums.items():
            own, other = np.indices(found.shape)
            columns = [pa.array([lang] * found.size), pa.array(own.ravel()), pa.array(other.ravel()), pa.array(found.ravel())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "own", "other", "value"])

    return map_batches(rows, add_up, "lang string, own long, other long, value long").groupBy("lang", "own", "other").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source's use of words differs from its language's other sources, and the terms that it overuses.

    Terms are words of ASCII letters and characters beyond ASCII, with A-Z lower-cased. A language keeps
    the terms in at least ``min_docs`` of its documents. A term's share in a group of texts is in
    billionths, with one occurrence added for every kept term. Rows of part ``pair`` compare a source with
    each other one (``item``) over all kept terms; rows of part ``term`` are its ``top_terms`` terms with
    a larger share than in the whole language. ``value`` is the squared difference by the other share.

    Null ``lang``, ``source`` and ``text`` count as empty. Every row is a document, repeated rows too, and
    each combination of ``lang`` and ``source`` is a source, even without terms. Other columns are ignored.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    docs = docs.select(*text)
    spark = docs.sparkSession
    # The result has a row for each two sources of a language, so the sources are few enough to travel with the tasks.
    numbers: dict[str, int] = {}
    numbered = []
    for s in docs.select("lang", "source").distinct().orderBy("lang", "source").collect():
        numbered.append((*s, len(numbered), numbers.get(s["lang"], 0)))
        numbers[s["lang"]] = numbered[-1][-1] + 1
    sources = F.broadcast(spark.createDataFrame(numbered, "lang string, source string, grp long, no int"))
    counts = materialize(term_counts(docs.join(sources, ["lang", "source"]), sources, min_docs), "kept-terms")
    kept = {r["lang"]: r for r in counts.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("n")).collect()}
    uses = counts.select("lang", F.explode("uses").alias("use")).groupBy("lang", "use.no").agg(F.sum("use.n").alias("n")).collect()
    masses = {lang: [row["terms"]] * numbers[lang] for lang, row in kept.items()}
    for row in uses:
        masses[row["lang"]][row["no"]] += row["n"]
    langs = [(lang, of_lang, kept[lang]["n"] + kept[lang]["terms"]) for lang, of_lang in masses.items()]
    langs = spark.createDataFrame(langs, "lang string, masses array<long>, lang_mass long")
    absent = {r["lang"]: r["z"] for r in langs.select("lang", F.transform("masses", lambda m: share(F.lit(0).cast("long"), m)).alias("z")).collect()}
    of_source = F.transform("uses", lambda u: F.struct(u["no"].alias("no"), share(u["n"], F.get("masses", u["no"])).alias("p")))
    shares = counts.join(F.broadcast(langs), "lang").select("lang", "term", of_source.alias("shares"), share(F.col("lang_n"), F.col("lang_mass")).alias("q"))

    sums = pair_sums(shares.select("lang", "shares"), absent)
    own, other = (sources.select("lang", F.col("source").alias(name), F.col("no").alias(no)) for name, no in (("source", "own"), ("item", "other")))
    pairs = own.join(other, "lang").filter("own != other").join(sums, ["lang", "own", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    over = shares.select("lang", "term", "q", F.explode(F.filter("shares", lambda s: s["p"] > F.col("q"))).alias("s")).withColumn("no", F.col("s.no")).join(sources, ["lang", "no"])
    over = over.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess(F.col("s.p"), F.col("q")).alias("value"))
    best_first = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    top = over.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(best_first)).union(top)


def audited_sources(spark: SparkSession, root: str) -> DataFrame:
    """Divergence between the sources of each language, over all documents."""
    return source_divergence(read_table(spark, root, "documents"))
