"""Every version of a work order that was sent in more than once, with the time in which it was current."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wolens.operators.assets import hot_keys
from wolens.schema import ROW_COLUMNS, WORK_ORDER_COLUMNS

KEY = "work_order_id"
CONTENT = [c for c in WORK_ORDER_COLUMNS if c != KEY]
VERSION_COLUMNS = [KEY, "version", "valid_from", "valid_to", "row_id", *CONTENT]


def _changes(rows: DataFrame, *groups: str | Column) -> DataFrame:
    """Rows that differ from the one received before them in the same group; null equals null and NaN equals NaN."""
    content = F.struct(*CONTENT)
    before = F.lag(content).over(Window.partitionBy(*groups).orderBy("received_at", "row_id"))
    return rows.withColumn("changed", ~content.eqNullSafe(before)).where("changed").drop("changed")


def work_order_versions(rows: DataFrame) -> DataFrame:
    """One row per version of each work order, numbered from 1 in order of arrival.

    A version is current from ``valid_from`` until ``valid_to``, when the next one arrived (null for the last).
    Exact copies of the row before start no version; a return to earlier content does. Rows without a
    ``work_order_id`` are left out. Copies of a work order that holds a large share of all rows are first
    removed within each hour, so they don't all meet in one task.
    """
    rows = rows.where(F.col(KEY).isNotNull()).select(*ROW_COLUMNS)
    hot = hot_keys(rows, KEY)
    if hot:
        is_hot = F.col(KEY).isin(hot)
        rows = rows.where(~is_hot).unionByName(_changes(rows.where(is_hot), KEY, F.date_trunc("hour", "received_at")))
    in_order = Window.partitionBy(KEY).orderBy("received_at", "row_id")
    return (
        _changes(rows, KEY)
        .withColumn("version", F.row_number().over(in_order).cast("bigint"))
        .withColumn("valid_to", F.lead("received_at").over(in_order))
        .withColumnRenamed("received_at", "valid_from")
        .select(*VERSION_COLUMNS)
    )
