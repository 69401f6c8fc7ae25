"""Cleaning jobs over ``work_order_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wolens.operators import cleaning as ops
from wolens.plans.sqlparts import (
    ASSET_TYPE_STD,
    CLEAN_CTE,
    PRIORITY_STD,
    ROW_COLS,
    isnan_sql,
    nan_null_sql,
)
from wolens.sources.tables import work_order_rows


def clean_work_orders(spark: SparkSession, root: str) -> DataFrame:
    """The clean work-order table: one row per work order, canonical labels, impossible values
    removed and gaps filled by group, then whole-column medians."""
    return ops.clean_work_orders(work_order_rows(spark, root))


CLEAN_WORK_ORDERS_SQL = f"WITH {CLEAN_CTE} SELECT {ROW_COLS} FROM clean"


def standardize_categories(spark: SparkSession, root: str) -> DataFrame:
    """Canonical asset-type and priority labels for every loaded row."""
    return ops.standardize_categories(work_order_rows(spark, root)).select("row_id", "asset_type", "priority")


STANDARDIZE_CATEGORIES_SQL = f"SELECT row_id, {ASSET_TYPE_STD} AS asset_type, {PRIORITY_STD} AS priority FROM work_order_rows"


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """The first loaded row of every work_order_id, unchanged."""
    return ops.dedup_keep_first(work_order_rows(spark, root))


DEDUP_KEEP_FIRST_SQL = (
    f"SELECT {ROW_COLS} FROM work_order_rows QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY row_id) = 1"
)


def mark_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every loaded row with a flag telling whether an earlier row carries its work_order_id."""
    return ops.mark_duplicates(work_order_rows(spark, root)).select("row_id", "work_order_id", "is_duplicate")


MARK_DUPLICATES_SQL = (
    "SELECT row_id, work_order_id, "
    "row_number() OVER (PARTITION BY work_order_id ORDER BY row_id) > 1 AS is_duplicate FROM work_order_rows"
)


def null_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    """Ages, resolution hours and costs with NaN and impossible values nulled."""
    return ops.null_out_of_range(work_order_rows(spark, root)).select(
        "row_id", "asset_age_years", "resolution_hours", "estimated_repair_cost"
    )


NULL_OUT_OF_RANGE_SQL = f"""
SELECT row_id,
  CASE WHEN {isnan_sql("asset_age_years")} OR asset_age_years < 0 OR asset_age_years > 50 THEN NULL ELSE asset_age_years END AS asset_age_years,
  CASE WHEN {isnan_sql("resolution_hours")} OR resolution_hours <= 0 OR resolution_hours > 240 THEN NULL ELSE resolution_hours END AS resolution_hours,
  CASE WHEN {isnan_sql("estimated_repair_cost")} OR estimated_repair_cost < 0 OR estimated_repair_cost > 25000 THEN NULL ELSE estimated_repair_cost END AS estimated_repair_cost
FROM work_order_rows
"""


def fill_constant(spark: SparkSession, root: str) -> DataFrame:
    """Asset condition with missing values labelled 'Unknown'."""
    return ops.fill_constant(work_order_rows(spark, root)).select("row_id", "asset_condition")


FILL_CONSTANT_SQL = "SELECT row_id, coalesce(asset_condition, 'Unknown') AS asset_condition FROM work_order_rows"

_IMPUTED = ["asset_age_years", "days_since_last_service", "estimated_repair_cost", "resolution_hours"]


def impute_group_median(spark: SparkSession, root: str) -> DataFrame:
    """Numeric gaps of the raw rows filled by the median of their (asset_type, maintenance_type) group."""
    df = ops.nan_to_null_columns(work_order_rows(spark, root), _IMPUTED)
    return ops.impute_group_median(df.select("row_id", "asset_type", "maintenance_type", *_IMPUTED)).select("row_id", *_IMPUTED)


IMPUTE_GROUP_MEDIAN_SQL = (
    "WITH base AS (SELECT row_id, asset_type, maintenance_type, "
    + ", ".join(f"{nan_null_sql(c)} AS {c}" for c in _IMPUTED)
    + " FROM work_order_rows) SELECT row_id, "
    + ", ".join(f"coalesce({c}, median({c}) OVER (PARTITION BY asset_type, maintenance_type)) AS {c}" for c in _IMPUTED)
    + " FROM base"
)


def impute_global_median(spark: SparkSession, root: str) -> DataFrame:
    """Numeric gaps of the raw rows filled by the whole column's median."""
    df = ops.nan_to_null_columns(work_order_rows(spark, root), _IMPUTED).select("row_id", *_IMPUTED)
    return ops.impute_global_median(df)


IMPUTE_GLOBAL_MEDIAN_SQL = (
    "WITH base AS (SELECT row_id, "
    + ", ".join(f"{nan_null_sql(c)} AS {c}" for c in _IMPUTED)
    + " FROM work_order_rows) SELECT row_id, "
    + ", ".join(f"coalesce({c}, (SELECT median({c}) FROM base)) AS {c}" for c in _IMPUTED)
    + " FROM base"
)


def cleaning_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many cells each cleaning step changed in each affected column."""
    return ops.cleaning_change_counts(work_order_rows(spark, root))


def _change_sql() -> str:
    cols = ["asset_type", "priority", "asset_condition", *_IMPUTED]
    ranges = {
        "asset_age_years": "asset_age_years < 0 OR asset_age_years > 50",
        "resolution_hours": "resolution_hours <= 0 OR resolution_hours > 240",
        "estimated_repair_cost": "estimated_repair_cost < 0 OR estimated_repair_cost > 25000",
        "days_since_last_service": "false",
    }
    parts = []
    for c in cols:
        if c in ("asset_type", "priority"):
            std = f"count_if(d.{c} IS NOT NULL AND d.{c} <> p.{c})"
        else:
            std = "0"
        nulled = f"count_if(d.{c} IS NOT NULL AND ({isnan_sql('d.' + c)} OR {ranges[c].replace(c, 'd.' + c)}))" if c in _IMPUTED else "0"
        const = "count_if(d.asset_condition IS NULL)" if c == "asset_condition" else "0"
        grp = f"count_if(p.{c} IS NULL AND g.{c} IS NOT NULL)" if c in _IMPUTED else "0"
        glob = f"count_if(g.{c} IS NULL AND c.{c} IS NOT NULL)" if c in _IMPUTED else "0"
        left = f"count_if(c.{c} IS NULL)"
        parts.append(
            f"SELECT {len(parts)} AS pos, '{c}' AS \"column\", CAST({std} AS BIGINT) AS standardised, CAST({nulled} AS BIGINT) AS nulled, "
            f"CAST({const} AS BIGINT) AS filled_constant, CAST({grp} AS BIGINT) AS filled_group, "
            f"CAST({glob} AS BIGINT) AS filled_global, CAST({left} AS BIGINT) AS left_null "
            "FROM dedup d JOIN prepared p ON p.row_id = d.row_id JOIN grouped g ON g.row_id = d.row_id "
            "JOIN clean c ON c.row_id = d.row_id"
        )
    return (
        f"WITH {CLEAN_CTE} "
        f"SELECT \"column\", standardised, nulled, filled_constant, filled_group, filled_global, left_null FROM ("
        + " UNION ALL ".join(parts)
        + ") ORDER BY pos"
    )


CLEANING_CHANGE_COUNTS_SQL = _change_sql()

