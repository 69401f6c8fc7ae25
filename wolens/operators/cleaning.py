"""Cleaning: canonical labels, first-row deduplication, range checks and median imputation.

The clean table is one lazy plan: the only full shuffle is the deduplication by
``work_order_id`` (trimmed per map task before the exchange); medians are small
aggregates joined back behind a size check, and the fallback median is a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wolens import presets
from wolens.functions import canonical_label, nan_to_null
from wolens.operators.quantiles import column_percentiles, percentile_of, value_histogram
from wolens.schema import DOUBLE_COLUMNS, IMPUTED_COLUMNS
from wolens.sources.stored import write_once

# A group-median table up to this many rows is broadcast to every task; a larger one is joined by shuffle.
BROADCAST_ROW_LIMIT = 200_000

GROUP_KEYS = ("asset_type", "maintenance_type")


def _order_cols(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]


def standardize_categories(df: DataFrame, labels: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Map each label column to its canonical spelling, ignoring case and surrounding white space.

    Unknown labels are kept stripped in their original case; null stays null.
    """
    labels = presets.CANONICAL_LABELS if labels is None else labels
    return df.withColumns({c: canonical_label(c, vals) for c, vals in labels.items() if c in df.columns})


def nan_to_null_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn NaN into null in the given double columns (all of them by default)."""
    columns = [c for c in (DOUBLE_COLUMNS if columns is None else columns) if c in df.columns]
    return df.withColumns({c: nan_to_null(c) for c in columns})


def first_row_rank(key: str, order_by: Sequence[str | Column]) -> Column:
    """Position of a row among the rows sharing its key, in load order (null keys share one group)."""
    return F.row_number().over(Window.partitionBy(key).orderBy(*_order_cols(order_by)))


def dedup_keep_first(df: DataFrame, key: str = "work_order_id", order_by: Sequence[str | Column] = ("row_id",)) -> DataFrame:
    """Keep the first loaded row of every key, whatever the other rows hold.

    Spark trims each map task to one row per key before the shuffle, so a key that fills a
    third of the table still moves at most one row per task.
    """
    rank = "__first_rank"
    return df.withColumn(rank, first_row_rank(key, order_by)).where(F.col(rank) == 1).drop(rank)


def mark_duplicates(df: DataFrame, key: str = "work_order_id", order_by: Sequence[str] = ("row_id",)) -> DataFrame:
    """Add ``is_duplicate``: false on the first loaded row of each key, true on every later one.

    Rows without a key share one group, however many they are. They are ranked in many small
    buckets of equal load positions, and only the bucket holding the first position of all has the
    group's first row.
    """
    position = F.struct(*[part for c in order_by for part in (F.col(c).isNull(), F.col(c))])
    first = df.where(F.col(key).isNull()).agg(F.min(position)).scalar()
    bucket = F.when(F.col(key).isNull(), F.xxhash64(*order_by))
    rank = F.row_number().over(Window.partitionBy(key, bucket).orderBy(*_order_cols(order_by)))
    return df.withColumn("is_duplicate", (rank > 1) | (F.col(key).isNull() & (position > first)))


def in_range(c: str, bounds: tuple[float, bool, float, bool]) -> Column:
    lo, lo_incl, hi, hi_incl = bounds
    x = F.col(c)
    low_ok = x >= F.lit(lo) if lo_incl else x > F.lit(lo)
    high_ok = x <= F.lit(hi) if hi_incl else x < F.lit(hi)
    return low_ok & high_ok


def null_out_of_range(df: DataFrame, ranges: Mapping[str, tuple[float, bool, float, bool]] | None = None) -> DataFrame:
    """Null NaN and out-of-range cells; keeps every row and adds no flag column."""
    ranges = presets.VALID_RANGES if ranges is None else ranges
    return df.withColumns({c: F.when(~F.isnan(c) & in_range(c, b), F.col(c)) for c, b in ranges.items()})


def fill_constant(df: DataFrame, values: Mapping[str, object] | None = None) -> DataFrame:
    """Replace nulls with constants (a null asset condition becomes 'Unknown' by default)."""
    values = {"asset_condition": presets.UNKNOWN_CONDITION} if values is None else values
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def medians_from_histogram(hist: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Per group: the exact interpolated median of each column and its count of nulls."""
    aggs = []
    for c in columns:
        this = F.col("__column") == F.lit(c)
        aggs += [
            percentile_of(c).alias(f"__median_{c}"),
            F.sum(F.when(this & F.col("__value").isNull(), F.col("__n")).otherwise(0)).alias(f"__nulls_{c}"),
        ]
    return hist.groupBy(*by).agg(*aggs)


def group_medians(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Exact interpolated median of each column per group (null keys form a group)."""
    return medians_from_histogram(value_histogram(df, columns, by), columns, by).drop(*[f"__nulls_{c}" for c in columns])


def attach_group_medians(df: DataFrame, medians: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join per-group medians onto every row by null-safe key equality.

    The median table has one row per group; it is broadcast when a count shows it is small,
    otherwise joined by shuffle (adaptive execution then splits a skewed group).
    """
    keep = [c for c in medians.columns if c.startswith("__median_")]
    renamed = medians.select(*[F.col(b).alias(f"__key_{b}") for b in by], *keep)
    renamed = write_once(renamed, "group-medians")
    if renamed.count() <= BROADCAST_ROW_LIMIT:
        renamed = F.broadcast(renamed)
    cond = reduce(lambda a, b: a & b, [F.col(b).eqNullSafe(F.col(f"__key_{b}")) for b in by])
    return df.join(renamed, cond, "left").drop(*[f"__key_{b}" for b in by])


def impute_group_median(df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Fill nulls with the median of the column in the row's group; labels compared exactly."""
    columns = list(IMPUTED_COLUMNS if columns is None else columns)
    joined = attach_group_medians(df, group_medians(df, columns, by), by)
    return joined.withColumns({c: F.coalesce(F.col(c), F.col(f"__median_{c}")) for c in columns}).drop(
        *[f"__median_{c}" for c in columns]
    )


def impute_global_median(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill nulls with the median of the whole column; an all-null column stays null."""
    columns = list(IMPUTED_COLUMNS if columns is None else columns)
    medians = column_percentiles(df, columns)
    return df.withColumns({c: F.coalesce(F.col(c), medians.getField(c)) for c in columns})


def two_step_medians(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> tuple[DataFrame, dict[str, float | None]]:
    """Group medians, and the whole-column medians the table would have after the group fill.

    Both come from one value histogram: after the fill, a group's nulls all hold its median,
    so the column's distribution is the histogram's non-null values plus, per group, the
    group median counted once per null. The whole-column medians are exact percentiles with
    those frequencies; the few resulting numbers are returned as constants.
    """
    hist = write_once(value_histogram(df, columns, by), "value-histogram")
    medians = medians_from_histogram(hist, columns, by)
    filled = medians.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("__column"), F.col(f"__median_{c}").alias("__value"), F.col(f"__nulls_{c}").alias("__n")) for c in columns])
        ).alias("__f")
    ).select("__f.*")
    after_fill = hist.where(F.col("__value").isNotNull()).select("__column", "__value", "__n").unionByName(
        filled.where(F.col("__value").isNotNull() & (F.col("__n") > 0))
    )
    overall = after_fill.groupBy("__column").agg(F.percentile("__value", F.lit(0.5), F.col("__n")).alias("m")).collect()
    found = {r["__column"]: r["m"] for r in overall}
    return medians.drop(*[f"__nulls_{c}" for c in columns]), {c: found.get(c) for c in columns}


def impute_two_step(df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Group-median fill, then whole-column-median fill of what is left (medians taken after the group fill)."""
    columns = list(IMPUTED_COLUMNS if columns is None else columns)
    medians, overall = two_step_medians(df, columns, by)
    joined = attach_group_medians(df, medians, by)
    return joined.withColumns(
        {c: F.coalesce(F.col(c), F.col(f"__median_{c}"), F.lit(overall[c]).cast("double")) for c in columns}
    ).drop(*[f"__median_{c}" for c in columns])


def prepare_work_orders(raw: DataFrame, key: str = "work_order_id", order_by: Sequence[str | Column] = ("row_id",)) -> DataFrame:
    """Everything in cleaning before imputation: dedup, canonical labels, NaN and range nulls, 'Unknown' condition."""
    out = dedup_keep_first(raw, key, order_by)
    out = standardize_categories(out)
    out = nan_to_null_columns(out)
    out = null_out_of_range(out)
    return fill_constant(out)


def clean_work_orders(raw: DataFrame, key: str = "work_order_id", order_by: Sequence[str | Column] = ("row_id",)) -> DataFrame:
    """Raw work orders to the clean table: one row per work order, canonical labels,
    impossible values nulled, gaps filled by group medians, then by whole-column medians.

    The steps run in this order because the medians must see canonical groups, no
    duplicates and no impossible values, and the fallback median must see the group fill.
    The deduplicated rows are read twice (value histogram, then the filled output), so they are
    written once to the shared work area and the dedup shuffle runs once.
    """
    return impute_two_step(write_once(prepare_work_orders(raw, key, order_by), "deduplicated"))


CHANGE_COLUMNS = [
    "asset_type",
    "priority",
    "asset_condition",
    "asset_age_years",
    "days_since_last_service",
    "estimated_repair_cost",
    "resolution_hours",
]


def cleaning_change_counts(raw: DataFrame, order_by: Sequence[str | Column] = ("row_id",)) -> DataFrame:
    """How many cells each cleaning step changed, per affected column (seven rows).

    Compares each deduplicated row with its cleaned form in one pass: the per-step outcome of
    every cell is a flag, and one aggregate sums the flags.
    """
    deduped = dedup_keep_first(raw, "work_order_id", order_by)
    labels = presets.CANONICAL_LABELS
    ranged = dict(presets.VALID_RANGES)
    staged = deduped.select(
        *[F.col(c).alias(f"__raw_{c}") for c in CHANGE_COLUMNS],
        *[canonical_label(c, labels[c]).alias(c) if c in labels else F.col(c) for c in CHANGE_COLUMNS],
        F.col("maintenance_type"),
    )
    nulled_flags = {}
    for c in IMPUTED_COLUMNS:
        x = F.col(c)
        bad = F.isnan(x) | (~in_range(c, ranged[c]) if c in ranged else F.lit(False))
        nulled_flags[c] = x.isNotNull() & bad
    staged = staged.withColumns({f"__nulled_{c}": f for c, f in nulled_flags.items()})
    staged = staged.withColumns({c: F.when(~F.col(f"__nulled_{c}"), F.col(c)) for c in IMPUTED_COLUMNS})
    staged = staged.withColumn("__cond_filled", F.col("asset_condition").isNull())
    staged = staged.withColumn("asset_condition", F.coalesce("asset_condition", F.lit(presets.UNKNOWN_CONDITION)))
    staged = write_once(staged, "staged-changes")
    medians, overall = two_step_medians(staged, IMPUTED_COLUMNS, GROUP_KEYS)
    grouped = attach_group_medians(staged, medians, GROUP_KEYS)
    grouped = grouped.withColumns(
        {f"__group_{c}": F.col(c).isNull() & F.col(f"__median_{c}").isNotNull() for c in IMPUTED_COLUMNS}
    ).withColumns({c: F.coalesce(F.col(c), F.col(f"__median_{c}")) for c in IMPUTED_COLUMNS})
    final = grouped.withColumns(
        {f"__global_{c}": F.col(c).isNull() & F.lit(overall[c] is not None) for c in IMPUTED_COLUMNS}
    ).withColumns({c: F.coalesce(F.col(c), F.lit(overall[c]).cast("double")) for c in IMPUTED_COLUMNS})

    def count(flag: Column) -> Column:
        return F.count_if(flag)

    aggs = []
    for c in CHANGE_COLUMNS:
        std = (
            F.col(f"__raw_{c}").isNotNull() & (F.col(f"__raw_{c}") != F.col(c))
            if c in labels
            else F.lit(False)
        )
        nul = F.col(f"__nulled_{c}") if c in IMPUTED_COLUMNS else F.lit(False)
        const = F.col("__cond_filled") if c == "asset_condition" else F.lit(False)
        grp = F.col(f"__group_{c}") if c in IMPUTED_COLUMNS else F.lit(False)
        glob = F.col(f"__global_{c}") if c in IMPUTED_COLUMNS else F.lit(False)
        aggs += [
            count(std).alias(f"{c}|standardised"),
            count(nul).alias(f"{c}|nulled"),
            count(const).alias(f"{c}|filled_constant"),
            count(grp).alias(f"{c}|filled_group"),
            count(glob).alias(f"{c}|filled_global"),
            count(F.col(c).isNull()).alias(f"{c}|left_null"),
        ]
    totals = final.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("pos"),
                F.lit(c).alias("column"),
                *[F.col(f"`{c}|{m}`").alias(m) for m in ("standardised", "nulled", "filled_constant", "filled_group", "filled_global", "left_null")],
            )
            for i, c in enumerate(CHANGE_COLUMNS)
        ]
    )
    return totals.select(F.inline(rows)).orderBy("pos").drop("pos")
