"""Jobs that look behind single work orders: their versions, fair triage, and failures to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wolens import presets
from wolens.operators import cleaning, fairness, forecast, versions
from wolens.plans.sqlparts import CLEAN_CTE
from wolens.schema import ROW_COLUMNS
from wolens.session import new_work_area
from wolens.sources import versioned
from wolens.sources.tables import asset_register, work_order_rows

FORECAST_DAY = dt.date(2025, 10, 1)


def merge_versions(rows: DataFrame, target: str) -> DataFrame:
    """Bring rows into the table of work-order versions stored under ``target``, and return it.

    Rows that are already in it change nothing, so a batch may be loaded again. Batches come in the order in which
    they were received; a row that belongs between older ones needs the table built anew from all rows.
    """
    spark = rows.sparkSession
    stored = versioned.read_current(spark, target)
    if stored is not None:
        rows = rows.select(*ROW_COLUMNS).unionByName(stored.withColumnRenamed("valid_from", "received_at").select(*ROW_COLUMNS))
    versioned.write_new_version(versions.work_order_versions(rows), target)
    return versioned.read_current(spark, target)


def work_order_versions(spark: SparkSession, root: str) -> DataFrame:
    """The stored table of all versions of each work order, with the time in which each was current."""
    return merge_versions(work_order_rows(spark, root), new_work_area(spark, "work_order_versions"))


WORK_ORDER_VERSIONS_SQL = f"""
WITH packed AS (SELECT *, row({", ".join(versions.CONTENT)}) AS content FROM work_order_rows WHERE work_order_id IS NOT NULL),
compared AS (SELECT *, lag(content) OVER w AS before, row_number() OVER w AS place
  FROM packed WINDOW w AS (PARTITION BY work_order_id ORDER BY received_at, row_id))
SELECT work_order_id, row_number() OVER w AS version, received_at AS valid_from, lead(received_at) OVER w AS valid_to, row_id, {", ".join(versions.CONTENT)}
FROM compared WHERE place = 1 OR content IS DISTINCT FROM before
WINDOW w AS (PARTITION BY work_order_id ORDER BY received_at, row_id)
"""


def triage_fairness_by_property(spark: SparkSession, root: str) -> DataFrame:
    """Each property's work orders per priority, next to the number that its kind of requests explains."""
    return fairness.expected_priorities(cleaning.clean_work_orders(work_order_rows(spark, root)))


TRIAGE_FAIRNESS_BY_PROPERTY_SQL = f"""
WITH {CLEAN_CTE},
levels AS (SELECT unnest({presets.PRIORITY_LEVELS}) AS level),
judged AS (SELECT property_id, priority, concat_ws('|', {", ".join(f"coalesce('=' || {c}, '')" for c in fairness.ALIKE)}) AS kind
  FROM clean WHERE priority IN (SELECT level FROM levels)),
shares AS (SELECT kind, level, count(*) FILTER (priority = level) / count(*) AS share FROM judged CROSS JOIN levels GROUP BY ALL)
SELECT property_id, level AS priority, count(*) FILTER (priority = level) AS work_orders, sum(share) AS expected_work_orders
FROM judged JOIN shares USING (kind) GROUP BY ALL
"""


def asset_failure_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each registered asset's chance of corrective work in the last quarter of 2025, as known when it began."""
    rows = work_order_rows(spark, root).where(F.col("asset_id").isNotNull())
    return forecast.failure_forecast(asset_register(spark, root), rows, FORECAST_DAY)
