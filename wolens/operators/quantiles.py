"""Exact quantiles from value histograms.

Rows are first counted per (group, column, value), which spreads a busy group over all tasks by its
values; only the distinct values, with their counts, are then ranked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_histogram(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Row counts per (group, column, value), nulls included, pre-aggregated per task."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("__column"), F.col(c).cast("double").alias("__value")) for c in columns])
    )
    stacked = df.select(*by, cells.alias("__cell")).select(*by, "__cell.__column", "__cell.__value")
    return stacked.groupBy(*by, "__column", "__value").agg(F.count("*").alias("__n"))


def percentile_of(column: str, probs: float | Sequence[float] = 0.5) -> Column:
    """Aggregate over a value histogram: the column's interpolated quantiles, nulls skipped."""
    return F.percentile(F.when(F.col("__column") == F.lit(column), F.col("__value")), F.lit(probs), F.col("__n"))


def group_percentiles(df: DataFrame, by: str, columns: Mapping[str, str], probs: float | Sequence[float] = 0.5) -> DataFrame:
    """Per group: the quantiles of each column, under the output names that ``columns`` maps to it."""
    hist = value_histogram(df, list(columns.values()), [by])
    return hist.groupBy(by).agg(*[percentile_of(c, probs).alias(name) for name, c in columns.items()])


def column_percentiles(df: DataFrame, columns: Sequence[str], probs: float | Sequence[float] = 0.5) -> Column:
    """Whole-column quantiles as one scalar subquery, a struct with a field per column."""
    found = value_histogram(df, columns, []).agg(F.struct(*[percentile_of(c, probs).alias(c) for c in columns]).alias("q"))
    return found.scalar()
