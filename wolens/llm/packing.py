"""Best-fit packing of tokenised documents into fixed-length training sequences.

A packing task keeps a fixed number of sequences open. A bitset has bit ``f`` set while an open
sequence has ``f`` free places, so the tightest fit for ``n`` ids is the lowest set bit from ``n``
up. When a new sequence is needed and all are in use, the fullest open one closes.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wolens.llm.tables import arrow_texts, map_batches, materialize
from wolens.llm.tokens import TextEncoder, tokenizer_json
from wolens.sources.tables import read_table

SEQUENCE_LENGTH = 4096
OPEN_SEQUENCES = 32_768
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class BestFit:
    """Online packer of pieces into sequences of ``capacity`` ids with at most ``open_limit`` open."""

    def __init__(self, capacity: int, open_limit: int):
        self.capacity, self.open_limit = capacity, open_limit
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces = 0
        self.n_open = 0
        self.n_sequences = 0

    def _take(self, space: int) -> int:
        sequences = self.by_space[space]
        sequence = sequences.pop()
        if not sequences:
            self.spaces ^= 1 << space
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of 1 to ``capacity`` ids and its offset there."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.n_sequences
            self.n_sequences += 1
        if left := space - length:
            if self.n_open == self.open_limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.n_open += 1
        return sequence, self.capacity - space


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_LENGTH, end_id: int = 1) -> DataFrame:
    """One row per piece: documents' ids with ``end_id`` after each, cut where longer than ``capacity``."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.of(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for ids, texts in arrow_texts(batches, "doc_id"):
            rows = []
            for doc_id, encoded in zip(ids.to_pylist(), encoder.encode(texts)):
                encoded += end
                for piece, at in enumerate(range(0, len(encoded), 4 * capacity)):
                    part = encoded[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[c.split()[0] for c in PIECES.split(", ")])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), cut, PIECES)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 1,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """Pack every document (``doc_id``, ``text``) into sequences of at most ``capacity`` ids.

    ``tokenizer`` is the JSON text of a tokenizer file. Only documents longer than ``capacity`` are
    cut. Null text counts as empty: the document is its end id alone. Repeated rows are packed each
    on their own; a null ``doc_id`` is kept. Other columns are ignored; an empty table gives no rows.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence.

    The pieces are written once without their ids. Each packing task takes a random share that fills
    about nine tenths of its open sequences, longest pieces first, so short pieces fill what long
    ones leave and hardly a sequence closes early. The order is fixed by the rows themselves: a task
    that runs again after a lost executor gives the same places.
    """
    pieces = materialize(cut_documents(docs, tokenizer, capacity, end_id), "packing-pieces")
    total = pieces.agg(F.sum("length")).first()[0] or 0
    tasks = max(1, math.ceil(total / (0.9 * capacity * open_sequences)))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers: dict[int, BestFit] = {}
        for batch in batches:
            sequence_ids, offsets = [], []
            for task, length in zip(batch["task"].to_pylist(), batch["length"].to_pylist()):
                packer = packers.get(task)
                if packer is None:
                    packers.clear()
                    packer = packers[task] = BestFit(capacity, open_sequences)
                sequence, offset = packer.place(length)
                sequence_ids.append((task << 40) + sequence)
                offsets.append(offset)
            kept = batch.select([c.split()[0] for c in PIECES.split(", ")])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence_ids, pa.int64()), pa.array(offsets, pa.int64())], names=[*kept.schema.names, "sequence_id", "offset"])

    dealt = pieces.withColumn("task", F.pmod(F.xxhash64(F.lit("task"), "doc_id", "piece"), F.lit(tasks))).repartition(tasks, "task")
    ordered = dealt.sortWithinPartitions("task", F.desc("length"), "doc_id", "piece", "ids_crc32")
    return map_batches(ordered, pack, f"{PIECES}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of 4,096 word-piece ids."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_json("word_bpe_49k.json"))
