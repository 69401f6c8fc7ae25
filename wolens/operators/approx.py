"""Bounded-memory approximations for very large tables.

Quantile sketches (Greenwald-Khanna, as in ``percentile_approx``) and HyperLogLog++ sketches
(``approx_count_distinct``) are merged partially per task, so memory per group stays fixed
however skewed the groups are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch accuracy: the rank error of a quantile is at most 1 / accuracy of the values.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate whole-column quantiles (each an actual input value); nulls and NaN skipped."""
    x = F.col(column)
    vals = df.where(x.isNotNull() & ~F.isnan(x)).agg(F.percentile_approx(x, [float(p) for p in probs], accuracy).alias("v"))
    return vals.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("prob"), F.col("v").alias("value")))
    )


def approx_distinct_per_group(df: DataFrame, group: str, column: str, out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct non-null values of ``column`` per group."""
    return df.groupBy(group).agg(F.approx_count_distinct(column, rsd).alias(out))


def approx_median_per_group(df: DataFrame, group: str, column: str, out: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median per non-null group (an actual value of the group)."""
    return df.where(F.col(group).isNotNull()).groupBy(group).agg(F.percentile_approx(column, 0.5, accuracy).alias(out))


def top_counts(df: DataFrame, column: str, k: int, out: str) -> DataFrame:
    """The ``k`` most frequent values with their row counts.

    Counts are exact (a map-side combined count per value, which stays cheap for a hot value)
    and the top ``k`` is a bounded per-task heap, so no sketch error is added.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias(out))
    return counts.orderBy(F.desc(out), column).limit(k)
