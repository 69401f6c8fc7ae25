"""Approximate summaries for very large work-order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wolens.operators import approx, cleaning
from wolens.plans.summaries import QUANTILE_PROBS
from wolens.sources.tables import work_order_rows


def approx_cost_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of raw repair cost in one bounded-memory pass."""
    return approx.approx_quantiles(work_order_rows(spark, root), "estimated_repair_cost", QUANTILE_PROBS)


def approx_distinct_assets_per_property(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct assets raising work orders at each property."""
    return approx.approx_distinct_per_group(work_order_rows(spark, root), "property_id", "asset_id", "distinct_assets")


def approx_median_cost_by_asset_type(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median clean repair cost per asset type."""
    clean = cleaning.clean_work_orders(work_order_rows(spark, root))
    return approx.approx_median_per_group(clean, "asset_type", "estimated_repair_cost", "median_repair_cost")


def approx_top_assets(spark: SparkSession, root: str) -> DataFrame:
    """The twenty assets with the most raw work-order rows."""
    return approx.top_counts(work_order_rows(spark, root), "asset_id", 20, "est_work_orders")


APPROX_TOP_ASSETS_SQL = """
SELECT asset_id, count(*) AS est_work_orders FROM work_order_rows WHERE asset_id IS NOT NULL
GROUP BY asset_id ORDER BY est_work_orders DESC, asset_id LIMIT 20
"""
