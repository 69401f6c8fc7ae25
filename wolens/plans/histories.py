"""Jobs on asset and property histories over ``work_order_rows`` and ``asset_register``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wolens.operators import cleaning, histories
from wolens.plans.sqlparts import ASSET_TYPE_STD, CLEAN_CTE
from wolens.sources.tables import asset_register, work_order_rows

_KEPT_CTE = "kept AS (SELECT * FROM work_order_rows QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY row_id) = 1)"


def _kept(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.dedup_keep_first(work_order_rows(spark, root))


def asset_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Failures and preventive visits before each work order's day, next to the recorded failure count."""
    columns = ("row_id", "work_order_id", "asset_id", "created_date", "maintenance_type", "previous_failures_12m")
    found = histories.history_features(_kept(spark, root).select(*columns))
    return found.withColumnRenamed("previous_failures_12m", "recorded_failures_12m").select(
        "row_id", "work_order_id", "failures_12m", "days_since_preventive", "recorded_failures_12m"
    )


ASSET_HISTORY_FEATURES_SQL = f"""
WITH {_KEPT_CTE}
SELECT row_id, work_order_id,
  (SELECT count(*) FROM kept h WHERE h.asset_id = k.asset_id AND h.maintenance_type = 'Corrective'
    AND h.created_date < k.created_date AND h.created_date >= k.created_date - 365) AS failures_12m,
  CAST(k.created_date - (SELECT max(h.created_date) FROM kept h WHERE h.asset_id = k.asset_id
    AND h.maintenance_type = 'Preventive' AND h.created_date < k.created_date) AS BIGINT) AS days_since_preventive,
  previous_failures_12m AS recorded_failures_12m
FROM kept k
"""


def failure_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which an asset kept failing within 30 days of the last time."""
    return histories.failure_bursts(_kept(spark, root))


FAILURE_BURSTS_SQL = f"""
WITH {_KEPT_CTE},
gaps AS (SELECT asset_id, created_date, row_id,
    created_date - lag(created_date) OVER (PARTITION BY asset_id ORDER BY created_date, row_id) AS gap
  FROM kept WHERE maintenance_type = 'Corrective'),
numbered AS (SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY asset_id ORDER BY created_date, row_id) AS burst FROM gaps)
SELECT asset_id, min(created_date) AS first_created, max(created_date) AS last_created, count(*) AS work_orders
FROM numbered GROUP BY asset_id, burst HAVING count(*) >= 3
"""


def time_to_next_failure(spark: SparkSession, root: str) -> DataFrame:
    """Per asset type, the share of assets that run longer than so many days after a failure."""
    return histories.failure_survival(_kept(spark, root), asset_register(spark, root))


TIME_TO_NEXT_FAILURE_SQL = f"""
WITH {_KEPT_CTE},
fails AS (SELECT DISTINCT asset_id, created_date FROM kept WHERE maintenance_type = 'Corrective'),
spells AS (SELECT asset_id, created_date, lead(created_date) OVER (PARTITION BY asset_id ORDER BY created_date) AS next FROM fails),
typed AS (SELECT {ASSET_TYPE_STD} AS asset_type, next IS NOT NULL AS failed,
    coalesce(next, (SELECT max(created_date) FROM kept)) - created_date AS days
  FROM spells JOIN asset_register USING (asset_id)),
ended AS (SELECT asset_type, days, count(*) AS failures FROM typed WHERE failed GROUP BY ALL),
risk AS (SELECT e.*, (SELECT count(*) FROM typed t WHERE t.asset_type IS NOT DISTINCT FROM e.asset_type AND t.days >= e.days) AS at_risk FROM ended e)
SELECT asset_type, days, at_risk, failures,
  product(1 - failures / at_risk) OVER (PARTITION BY asset_type ORDER BY days) AS survival
FROM risk
"""


def open_work_order_load(spark: SparkSession, root: str) -> DataFrame:
    """Each property's largest number of work orders open at once, and when it was first reached."""
    return histories.peak_backlog(cleaning.clean_work_orders(work_order_rows(spark, root)))


OPEN_WORK_ORDER_LOAD_SQL = f"""
WITH {CLEAN_CTE},
spans AS (SELECT property_id, CAST(created_date AS TIMESTAMP) AS opened,
    CAST(created_date AS TIMESTAMP) + to_microseconds(CAST(round(resolution_hours * 3600000000) AS BIGINT)) AS closed
  FROM clean WHERE resolution_hours IS NOT NULL),
moves AS (SELECT property_id, opened AS moment, 1 AS change FROM spans UNION ALL SELECT property_id, closed, -1 FROM spans),
load AS (SELECT property_id, moment, sum(change) OVER (PARTITION BY property_id ORDER BY moment) AS n_open FROM moves)
SELECT property_id, CAST(max(n_open) AS BIGINT) AS peak_open, CAST(arg_max(moment, (n_open, -epoch_us(moment))) AS DATE) AS peak_date
FROM load GROUP BY property_id
"""


def unusual_intake_days(spark: SparkSession, root: str) -> DataFrame:
    """Days with far more or fewer work orders than the property usually has on that weekday."""
    return histories.unusual_days(_kept(spark, root))


UNUSUAL_INTAKE_DAYS_SQL = f"""
WITH {_KEPT_CTE},
days AS (SELECT CAST(unnest(generate_series((SELECT min(created_date) FROM kept), (SELECT max(created_date) FROM kept), INTERVAL 1 DAY)) AS DATE) AS created_date),
counts AS (SELECT property_id, created_date, count(*) AS n FROM kept GROUP BY ALL),
intake AS (SELECT p.property_id, d.created_date, coalesce(c.n, 0) AS n, dayofweek(d.created_date) AS weekday
  FROM (SELECT DISTINCT property_id FROM kept) p CROSS JOIN days d LEFT JOIN counts c USING (property_id, created_date)),
usual AS (SELECT *, median(n) OVER (PARTITION BY property_id, weekday) AS usual FROM intake),
spread AS (SELECT *, median(abs(n - usual)) OVER (PARTITION BY property_id, weekday) AS spread FROM usual)
SELECT property_id, created_date, n AS work_orders, usual, spread FROM spread WHERE abs(n - usual) > 4 * greatest(spread, 1)
"""
