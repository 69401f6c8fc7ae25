"""Data-quality profiling: shape, missing cells, duplicate keys, label spellings and audit counts.

Each profile is a single aggregate over the table (one scan), reshaped into rows with
``inline`` over a literal array; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wolens import presets
from wolens.functions import round_half_even, strip_whitespace, title_case
from wolens.schema import WORK_ORDER_COLUMNS


def _is_missing(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def _not_nan(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c)


def _rows(values: Sequence[tuple[str, Column]], name_col: str, value_col: str) -> Column:
    return F.array(
        *[F.struct(F.lit(i).alias("__pos"), F.lit(n).alias(name_col), v.alias(value_col)) for i, (n, v) in enumerate(values)]
    )


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, SQL type name, row count and column count, in column order."""
    fields = df.schema.fields
    meta = F.array(
        *[
            F.struct(F.lit(i).alias("__pos"), F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"))
            for i, f in enumerate(fields)
        ]
    )
    return (
        df.agg(F.count("*").alias("n_rows"))
        .select(F.inline(meta), "n_rows", F.lit(len(fields)).cast("bigint").alias("n_columns"))
        .orderBy("__pos")
        .drop("__pos")
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Null (or NaN) cells per column, only columns that have any, most first."""
    totals = df.agg(*[F.count_if(_is_missing(df, c)).alias(c) for c in df.columns])
    rows = _rows([(c, F.col(f"`{c}`")) for c in df.columns], "column", "missing_count")
    return (
        totals.select(F.inline(rows))
        .where(F.col("missing_count") > 0)
        .orderBy(F.desc("missing_count"), "__pos")
        .drop("__pos")
    )


def distinct_with_null(c: str) -> Column:
    """Exact number of distinct values, a null counted as one value."""
    return F.count_distinct(F.struct(F.col(c)))


def duplicate_key_count(df: DataFrame, key: str = "work_order_id") -> DataFrame:
    """Surplus rows carrying an already-seen key: rows minus distinct keys (null one key)."""
    return df.agg((F.count("*") - distinct_with_null(key)).alias("duplicate_work_order_ids"))


def distinct_label_counts(df: DataFrame, columns: Sequence[str] = ("asset_type", "priority")) -> DataFrame:
    """Exact distinct non-null spellings per column (case, padding and every code point matter)."""
    totals = df.agg(*[F.count_distinct(c).alias(c) for c in columns])
    return totals.select(F.inline(_rows([(c, F.col(c)) for c in columns], "column", "n_distinct"))).orderBy("__pos").drop("__pos")


def audit_predicates() -> dict[str, Column]:
    """The audit conditions; null and NaN never satisfy one."""
    return {
        "occupancy_none": F.col("occupancy_impact") == F.lit("None"),
        "negative_asset_ages": _not_nan("asset_age_years") & (F.col("asset_age_years") < 0),
        "resolution_hours_over_240": _not_nan("resolution_hours") & (F.col("resolution_hours") > 240),
        "repair_cost_over_25000": _not_nan("estimated_repair_cost") & (F.col("estimated_repair_cost") > 25000),
        "high_risk": (F.col("previous_failures_12m") >= presets.MIN_FAILURES)
        & _not_nan("pm_overdue_days")
        & (F.col("pm_overdue_days") >= presets.MIN_OVERDUE_DAYS),
    }


def predicate_counts(df: DataFrame, predicates: Mapping[str, Column] | None = None) -> DataFrame:
    """Rows meeting each named condition."""
    predicates = audit_predicates() if predicates is None else predicates
    totals = df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in predicates.items()])
    return totals.select(F.inline(_rows([(n, F.col(n)) for n in predicates], "name", "count"))).orderBy("__pos").drop("__pos")


QUALITY_METRICS = [
    "rows",
    "duplicate_work_order_ids",
    "missing_values",
    "unique_asset_type_labels",
    "unique_priority_labels",
    "negative_asset_ages",
    "resolution_hours_over_240",
    "repair_cost_over_25000",
]


def quality_metric_columns(df: DataFrame, columns: Sequence[str] = WORK_ORDER_COLUMNS) -> list[Column]:
    """The eight quality metrics as aggregate expressions (for one ``agg`` call)."""
    preds = audit_predicates()
    missing = sum((F.count_if(_is_missing(df, c)) for c in columns if c in df.columns), F.lit(0).cast("bigint"))
    return [
        F.count("*").alias("rows"),
        (F.count("*") - distinct_with_null("work_order_id")).alias("duplicate_work_order_ids"),
        missing.alias("missing_values"),
        F.count_distinct("asset_type").alias("unique_asset_type_labels"),
        F.count_distinct("priority").alias("unique_priority_labels"),
        F.count_if(preds["negative_asset_ages"]).alias("negative_asset_ages"),
        F.count_if(preds["resolution_hours_over_240"]).alias("resolution_hours_over_240"),
        F.count_if(preds["repair_cost_over_25000"]).alias("repair_cost_over_25000"),
    ]


def quality_snapshot(df: DataFrame) -> DataFrame:
    """The eight quality metrics of a work-order table as (metric, value) rows."""
    totals = df.agg(*quality_metric_columns(df))
    rows = _rows([(m, F.col(m).cast("bigint")) for m in QUALITY_METRICS], "metric", "value")
    return totals.select(F.inline(rows)).orderBy("__pos").drop("__pos")


def quality_comparison(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """The eight quality metrics of two tables side by side, aligned by metric."""
    a = quality_snapshot(raw).withColumnRenamed("value", "raw")
    b = quality_snapshot(clean).withColumnRenamed("value", "clean")
    order = F.array_position(F.array(*[F.lit(m) for m in QUALITY_METRICS]), F.col("metric"))
    return a.join(b, "metric", "full").orderBy(order).select("metric", "raw", "clean")


def normalized_label_shares(df: DataFrame, column: str = "priority") -> DataFrame:
    """Share of each stripped, title-cased label among non-null rows, as text like '45.8%'; most frequent first."""
    labels = df.where(F.col(column).isNotNull()).select(title_case(strip_whitespace(column)).alias("label"))
    counts = labels.groupBy("label").agg(F.count("*").alias("n"))
    total = df.agg(F.count(column)).scalar()
    share = round_half_even(F.col("n") * F.lit(100.0) / total, 1)
    return counts.select("label", "n", F.format_string("%.1f%%", share).alias("share")).orderBy(F.desc("n"), "label").drop("n")


def missingness_by_group(df: DataFrame, groups: Sequence[str] = ("asset_type", "priority")) -> DataFrame:
    """Rows and missing condition, service days and cost per value of each grouping column.

    Each row is expanded once per grouping column, so one grouped pass (one shuffle) serves all.
    """
    expanded = df.select(
        F.explode(F.array(*[F.struct(F.lit(g).alias("group_column"), F.col(g).cast("string").alias("group_value")) for g in groups])).alias("g"),
        _is_missing(df, "asset_condition").alias("m_cond"),
        _is_missing(df, "days_since_last_service").alias("m_days"),
        _is_missing(df, "estimated_repair_cost").alias("m_cost"),
    )
    return expanded.groupBy("g.group_column", "g.group_value").agg(
        F.count("*").alias("rows"),
        F.count_if("m_cond").alias("missing_condition"),
        F.count_if("m_days").alias("missing_service_days"),
        F.count_if("m_cost").alias("missing_cost"),
    )


def duplicate_conflicts(df: DataFrame, key: str = "work_order_id", columns: Sequence[str] = WORK_ORDER_COLUMNS) -> DataFrame:
    """Per repeated non-null key: rows, distinct versions of the work-order columns, first and last
    row_id and first arrival. Null equals null and NaN equals NaN when versions are compared."""
    version = F.struct(*[F.col(c) for c in columns])
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct(version).alias("versions"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.min("received_at").alias("first_received_at"),
        )
        .where(F.col("rows") > 1)
    )


REGISTER_METRICS = [
    "rows",
    "duplicate_asset_ids",
    "missing_values",
    "non_canonical_asset_types",
    "unknown_conditions",
    "unknown_criticalities",
]


def register_quality_snapshot(assets: DataFrame) -> DataFrame:
    """Quality metrics of an asset register as (metric, value) rows.

    rows; duplicate_asset_ids (rows minus distinct ids, null one id); missing_values (null or
    NaN cells); non_canonical_asset_types (non-null types that are not exactly a canonical
    label); unknown_conditions and unknown_criticalities (non-null labels outside their domain).
    """
    missing = sum((F.count_if(_is_missing(assets, c)) for c in assets.columns), F.lit(0).cast("bigint"))
    values = {
        "rows": F.count("*"),
        "duplicate_asset_ids": F.count("*") - distinct_with_null("asset_id"),
        "missing_values": missing,
        "non_canonical_asset_types": F.count_if(F.col("asset_type").isNotNull() & ~F.col("asset_type").isin(presets.ASSET_TYPES)),
        "unknown_conditions": F.count_if(F.col("asset_condition").isNotNull() & ~F.col("asset_condition").isin(presets.CONDITIONS)),
        "unknown_criticalities": F.count_if(
            F.col("asset_criticality").isNotNull() & ~F.col("asset_criticality").isin(presets.CRITICALITIES)
        ),
    }
    totals = assets.agg(*[v.alias(k) for k, v in values.items()])
    rows = _rows([(m, F.col(m).cast("bigint")) for m in REGISTER_METRICS], "metric", "value")
    return totals.select(F.inline(rows)).orderBy("__pos").drop("__pos")
