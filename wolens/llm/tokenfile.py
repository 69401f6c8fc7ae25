"""Token files of directly addressable codes: any id is read without decoding those around it.

Ids are split into bytes. Level 0 holds every id's lowest byte, level 1 the next byte of the ids
that have one, and so on. Per level, a bitmap marks the entries that go on in the next level, and a
rank directory counts the marks before every 64th entry, so an entry's place in the next level is
one lookup and one bit count away.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wolens.llm.tables import arrow_texts, map_batches
from wolens.llm.tokens import TextEncoder, tokenizer_json
from wolens.session import new_work_area
from wolens.sources.tables import read_table

SEGMENT_IDS = 1 << 18
SEGMENT = (
    "part int, segment int, ids_before long, n_ids long, doc_ids array<long>, doc_ends array<long>, "
    "levels array<struct<chunks binary, more binary, ranks binary>>"
)
SEGMENT_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("segment", pa.int32()),
        ("ids_before", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_ends", pa.list_(pa.int64())),
        ("levels", pa.list_(pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())]))),
    ]
)


def encode_ids(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of an array of unsigned 32-bit ids."""
    levels = []
    rest = ids.astype("<u4")
    while len(rest) or not levels:
        more = rest > 255
        words = np.packbits(more, bitorder="little")
        words = np.concatenate([words, np.zeros(-len(words) % 8, np.uint8)]).view("<u8")
        ranks = np.cumsum(np.bitwise_count(words), dtype="<u4") - np.bitwise_count(words)
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": words.tobytes(), "ranks": ranks.astype("<u4").tobytes()})
        rest = rest[more] >> 8
    return levels


def read_ids(levels: list[dict[str, bytes]], positions: np.ndarray) -> np.ndarray:
    """The ids at any ``positions`` of an encoded array."""
    ids = np.zeros(len(positions), np.uint32)
    asked = np.arange(len(positions))
    at = np.asarray(positions, np.int64)
    for depth, level in enumerate(levels):
        if not len(at):
            break
        ids[asked] |= np.frombuffer(level["chunks"], np.uint8)[at].astype(np.uint32) << np.uint32(8 * depth)
        word = np.frombuffer(level["more"], "<u8")[at >> 6]
        bit = (at & 63).astype(np.uint64)
        rank = np.frombuffer(level["ranks"], "<u4")[at >> 6] + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        more = (word >> bit) & np.uint64(1) == 1
        asked, at = asked[more], rank[more].astype(np.int64)
    return ids


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0, segment_ids: int = SEGMENT_IDS) -> None:
    """Write every document's ids, each followed by ``end_id``, to a new folder in ascending ``doc_id`` order.

    The files are Parquet, written by Spark to any store it reaches. A row is a segment: whole
    documents of about ``segment_ids`` ids with their own levels. Null text is empty, null
    ``doc_id`` comes first, repeated rows are all written; other columns are ignored.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.of(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        part = TaskContext.get().partitionId()
        segment, before, doc_ids, texts, ends = 0, 0, [], [], [0]

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            row = [part, segment, before, len(ids), list(doc_ids), ends[1:], encode_ids(ids)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, SEGMENT_ARROW)], schema=SEGMENT_ARROW)

        for keys, values in arrow_texts(batches, "doc_id"):
            for doc_id, encoded in zip(keys.to_pylist(), encoder.encode(values)):
                doc_ids.append(doc_id)
                texts.append(encoded + end)
                ends.append(ends[-1] + len(texts[-1]) // 4)
                if ends[-1] >= segment_ids:
                    yield close()
                    segment, before, doc_ids, texts, ends = segment + 1, before + ends[-1], [], [], [0]
        if doc_ids:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_batches(ordered, encode, SEGMENT).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a folder, with ``start``: the ids of all documents before the segment."""
    segments = spark.read.schema(SEGMENT).parquet(path)
    in_order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each writing task: small, however large the corpus is.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("part_start"))
    return segments.join(F.broadcast(parts), "part").withColumn("start", F.col("part_start") + F.col("ids_before")).drop("part_start")


def documents_of(segments: DataFrame) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` in the corpus, ``n_tokens`` and ``ids_crc32``."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = read_ids(row["levels"], np.arange(row["n_ids"])).astype("<u4").tobytes()
                ends = np.array(row["doc_ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return map_batches(segments, decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as byte-level ids to token files, then read each one back from them."""
    path = new_work_area(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), tokenizer_json("byte_bpe_50k.json"), path)
    return documents_of(read_token_files(spark, path))
