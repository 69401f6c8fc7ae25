"""Gap-free global numbering without a single-partition window.

Rows are range-sorted, numbered within their partition, and offset by the running total of
the partitions before them (a table with one row per partition). The numbered projection is
checkpointed to the shared checkpoint folder so both passes see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wolens.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def sequential_rank(df: DataFrame, order_by: Sequence[str], out: str = "rank") -> DataFrame:
    """Add ``out``: 1 to N in ascending (binary string) order of ``order_by``; ties broken by that order only.

    Keys must be unique for the ranks to be reproducible.
    """
    ensure_checkpoint_dir(df.sparkSession)
    numbered = df.orderBy(*order_by).withColumn("__mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("__mid", 33)
    sizes = numbered.groupBy(part.alias("__part")).agg(F.count("*").alias("__n"))
    offsets = sizes.withColumn(
        "__offset", F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("__part", "__offset")
    ranked = numbered.join(F.broadcast(offsets), part == F.col("__part"))
    return ranked.withColumn(out, F.col("__offset") + F.col("__mid").bitwiseAND(F.lit(_LOW_BITS)) + 1).drop("__mid", "__part", "__offset")


def number_by_uniform(df: DataFrame, u: str, tiebreak: str, out: str = "position", buckets: int = 1 << 16) -> DataFrame:
    """Add ``out``: 1 to N in ascending (u, tiebreak) order, for a column ``u`` uniform on [0, 1).

    Rows fall into equal-width buckets of ``u``; each bucket is numbered by a window over its
    own rows only, and offset by the counts of the buckets below it (one row per bucket).
    """
    b = F.floor(F.col(u) * F.lit(float(buckets))).cast("long")
    keyed = df.withColumn("__bucket", b)
    counts = keyed.groupBy("__bucket").agg(F.count("*").alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("__bucket", "__offset")
    within = F.row_number().over(Window.partitionBy("__bucket").orderBy(u, tiebreak))
    return (
        keyed.join(F.broadcast(offsets), "__bucket")
        .withColumn(out, (F.col("__offset") + within).cast("bigint"))
        .drop("__bucket", "__offset")
    )
