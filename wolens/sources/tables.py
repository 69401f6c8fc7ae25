"""Loading the work-order tables from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WORK_ORDER_ROWS = "work_order_rows"
ASSET_REGISTER = "asset_register"
WORK_ORDER_FEED = "work_order_feed"
WORK_ORDER_REPAIRS = "work_order_repairs"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def work_order_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WORK_ORDER_ROWS)


def asset_register(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ASSET_REGISTER)


def work_order_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WORK_ORDER_FEED)


def work_order_repairs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WORK_ORDER_REPAIRS)
