"""Shared steps of the corpus operators: written intermediate tables and bounded Arrow batches."""

from __future__ import annotations

import functools
import os
import shutil
import tempfile
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import wolens
from wolens.session import new_work_area

BATCH_BYTES = 4 << 20
SPREAD_ROWS = 10_000


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors' Python workers, once for each application."""
    app = spark.sparkContext.applicationId
    if app not in _shipped:
        source = os.path.dirname(os.path.abspath(wolens.__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="wolens-package-"), "wolens")
        spark.sparkContext.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(source), os.path.basename(source)))
        _shipped.add(app)


def map_batches(df: DataFrame, function: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package at hand on every executor."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps start from the written rows, so a lost executor costs no earlier step, and values
    that a rerun could change (row numbers by partition) stay as written.
    """
    path = new_work_area(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pack_table(table: np.ndarray) -> bytes:
    """A table of small numbers, compressed to travel with tasks."""
    return zlib.compress(table.tobytes(), 1)


@functools.lru_cache(maxsize=2)
def unpack_table(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8)


def join_spread(rows: DataFrame, other: DataFrame, key: str, counts: DataFrame, total: int, by: str) -> DataFrame:
    """``rows`` joined with ``other``, which has one row for each ``key``, where some keys may hold most of ``rows``.

    ``counts`` has the number of rows ``n`` of each key, ``total`` is their sum. Keys with over a thousandth
    of the rows, so a thousand at most, are dealt over many tasks by the column ``by``, each with its own copy of the other row.
    """
    limit = max(SPREAD_ROWS, total // 1000)
    if total <= limit:
        return rows.join(other, key)
    hot = F.broadcast(counts.filter(F.col("n") > limit).select(key, F.ceil(F.col("n") / limit).alias("parts")))
    parts = F.coalesce("parts", F.lit(1).cast("long"))
    dealt = rows.join(hot, key, "left").withColumn("part", F.pmod(F.xxhash64(by), parts)).drop("parts")
    copies = other.join(hot, key, "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("parts")
    return dealt.join(copies, [key, "part"]).drop("part")


def arrow_texts(
    batches: Iterable[pa.RecordBatch], key: str, text: str = "text", size: int = BATCH_BYTES
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Keys and texts of the batches in slices of about ``size`` bytes of text (one text at least)."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch[key].slice(at, upto - at), batch[text].slice(at, upto - at)
            at = upto
