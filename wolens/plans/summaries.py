"""Summary jobs over the clean work-order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wolens import presets
from wolens.operators import cleaning, summaries
from wolens.plans.sqlparts import CLEAN_CTE, isnan_sql, round2, snap_round2
from wolens.sources.tables import work_order_rows


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_work_orders(work_order_rows(spark, root))


_LEVELS_SQL = "(VALUES " + ", ".join(f"({i}, '{p}')" for i, p in enumerate(presets.PRIORITY_LEVELS)) + ") AS lv(pos, priority)"


def priority_operational_report(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw rows, then compare failures, lateness, cost, resolution time and safety
    across the four priority levels (one row per level, Low to Emergency)."""
    return summaries.priority_operational_summary(_clean(spark, root))


PRIORITY_OPERATIONAL_REPORT_SQL = f"""
WITH {CLEAN_CTE},
agg AS (
  SELECT priority, count(work_order_id) AS work_orders,
    avg(previous_failures_12m) AS f, avg(pm_overdue_days) AS o,
    median(estimated_repair_cost) AS c, median(resolution_hours) AS r,
    avg(CASE WHEN coalesce(safety_related, true) THEN 1 ELSE 0 END) AS s
  FROM clean GROUP BY priority
)
SELECT lv.priority, agg.work_orders,
  {snap_round2("agg.f")} AS avg_previous_failures,
  {snap_round2("agg.o")} AS avg_pm_overdue_days,
  {round2("agg.c")} AS median_repair_cost,
  {round2("agg.r")} AS median_resolution_hours,
  {snap_round2("agg.s * 100")} AS safety_related_pct
FROM {_LEVELS_SQL} LEFT JOIN agg USING (priority) ORDER BY lv.pos
"""


def priority_summary(spark: SparkSession, root: str) -> DataFrame:
    """Clean work orders per priority level with their percentage of all labelled rows."""
    return summaries.priority_summary(_clean(spark, root))


PRIORITY_SUMMARY_SQL = f"""
WITH {CLEAN_CTE},
agg AS (SELECT priority, count(*) AS n FROM clean WHERE priority IS NOT NULL GROUP BY priority),
tot AS (SELECT count(priority) AS t FROM clean)
SELECT lv.priority, CAST(coalesce(agg.n, 0) AS BIGINT) AS count,
  CASE WHEN tot.t > 0 THEN {round2("coalesce(agg.n, 0) * 100.0 / tot.t")} END AS percentage
FROM {_LEVELS_SQL} LEFT JOIN agg USING (priority) CROSS JOIN tot ORDER BY lv.pos
"""


def asset_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Volume, age, failures, cost and resolution time per asset type, busiest first."""
    return summaries.asset_type_summary(_clean(spark, root))


ASSET_TYPE_SUMMARY_SQL = f"""
WITH {CLEAN_CTE}
SELECT asset_type, count(work_order_id) AS work_orders,
  {snap_round2("avg(asset_age_years)")} AS avg_asset_age_years,
  {snap_round2("avg(previous_failures_12m)")} AS avg_previous_failures,
  {round2("median(estimated_repair_cost)")} AS median_repair_cost,
  {round2("median(resolution_hours)")} AS median_resolution_hours
FROM clean WHERE asset_type IS NOT NULL GROUP BY asset_type ORDER BY work_orders DESC, asset_type
"""


def mean_failures_by_priority(spark: SparkSession, root: str) -> DataFrame:
    """Chart data: mean previous failures per priority level."""
    return summaries.mean_failures_by_priority(_clean(spark, root))


MEAN_FAILURES_BY_PRIORITY_SQL = f"""
WITH {CLEAN_CTE},
agg AS (SELECT priority, avg(previous_failures_12m) AS m FROM clean GROUP BY priority)
SELECT lv.priority, agg.m AS mean_previous_failures FROM {_LEVELS_SQL} LEFT JOIN agg USING (priority) ORDER BY lv.pos
"""


def median_cost_by_asset_type(spark: SparkSession, root: str) -> DataFrame:
    """Chart data: median repair cost per asset type, highest first."""
    return summaries.median_cost_by_asset_type(_clean(spark, root))


MEDIAN_COST_BY_ASSET_TYPE_SQL = f"""
WITH {CLEAN_CTE}
SELECT asset_type, median(estimated_repair_cost) AS median_repair_cost
FROM clean WHERE asset_type IS NOT NULL GROUP BY asset_type ORDER BY median_repair_cost DESC NULLS LAST, asset_type
"""


def resolution_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Chart data: quartiles and whiskers of resolution hours per priority level."""
    return summaries.resolution_box_stats(_clean(spark, root))


RESOLUTION_BOX_STATS_SQL = f"""
WITH {CLEAN_CTE},
v AS (SELECT priority, resolution_hours AS x FROM clean
      WHERE priority IN ('Low', 'Medium', 'High', 'Emergency') AND resolution_hours IS NOT NULL),
q AS (SELECT priority, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY priority),
w AS (SELECT q.priority, q.q1, q.med, q.q3,
        least(min(CASE WHEN v.x >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.x END), q.q1) AS lo,
        greatest(max(CASE WHEN v.x <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.x END), q.q3) AS hi
      FROM v JOIN q USING (priority) GROUP BY q.priority, q.q1, q.med, q.q3)
SELECT lv.priority, w.lo AS lower_whisker, w.q1, w.med AS median, w.q3, w.hi AS upper_whisker
FROM {_LEVELS_SQL} LEFT JOIN w USING (priority) ORDER BY lv.pos
"""


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of the six numeric columns of the clean table."""
    return summaries.describe_numeric(_clean(spark, root))


def _describe_sql() -> str:
    from wolens.schema import NUMERIC_COLUMNS

    stats = {
        "count": lambda c: f"CAST(count({c}) AS DOUBLE)",
        "mean": lambda c: snap_round2(f"avg({c})"),
        "std": lambda c: snap_round2(f"stddev_samp({c})"),
        "min": lambda c: round2(f"min({c})"),
        "25%": lambda c: snap_round2(f"quantile_cont({c}, 0.25)"),
        "50%": lambda c: snap_round2(f"quantile_cont({c}, 0.5)"),
        "75%": lambda c: snap_round2(f"quantile_cont({c}, 0.75)"),
        "max": lambda c: round2(f"max({c})"),
    }
    parts = []
    for i, (name, fn) in enumerate(stats.items()):
        cols = ", ".join(f"{fn(f'CAST({c} AS DOUBLE)')} AS {c}" for c in NUMERIC_COLUMNS)
        parts.append(f"SELECT {i} AS pos, '{name}' AS statistic, {cols} FROM clean")
    names = ", ".join(NUMERIC_COLUMNS)
    return f"WITH {CLEAN_CTE} SELECT statistic, {names} FROM (" + " UNION ALL ".join(parts) + ") ORDER BY pos"


DESCRIBE_NUMERIC_SQL = _describe_sql()


def occupancy_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clean work orders per occupancy-impact level, all four levels in order."""
    return summaries.occupancy_level_counts(_clean(spark, root))


OCCUPANCY_LEVEL_COUNTS_SQL = f"""
WITH {CLEAN_CTE},
agg AS (SELECT occupancy_impact, count(*) AS n FROM clean GROUP BY occupancy_impact)
SELECT lv.occupancy_impact, CAST(coalesce(agg.n, 0) AS BIGINT) AS work_orders
FROM (VALUES (0, 'None'), (1, 'Low'), (2, 'Medium'), (3, 'High')) AS lv(pos, occupancy_impact)
LEFT JOIN agg USING (occupancy_impact) ORDER BY lv.pos
"""


def property_priority_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each property's count and share of every priority level."""
    return summaries.property_priority_mix(_clean(spark, root))


PROPERTY_PRIORITY_MIX_SQL = f"""
WITH {CLEAN_CTE},
per AS (SELECT property_id, priority, count(*) AS n FROM clean GROUP BY property_id, priority),
props AS (SELECT property_id, sum(CASE WHEN priority IS NOT NULL THEN n ELSE 0 END) AS d FROM per GROUP BY property_id)
SELECT props.property_id, lv.priority, CAST(coalesce(per.n, 0) AS BIGINT) AS work_orders,
  CASE WHEN props.d > 0 THEN {round2("coalesce(per.n, 0) * 100.0 / props.d")} END AS percentage
FROM props CROSS JOIN {_LEVELS_SQL}
LEFT JOIN per ON per.property_id = props.property_id AND per.priority = lv.priority
ORDER BY props.property_id, lv.pos
"""


def monthly_priority_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each creation month's count and share of every priority level among clean work orders."""
    return summaries.monthly_priority_mix(_clean(spark, root))


MONTHLY_PRIORITY_MIX_SQL = f"""
WITH {CLEAN_CTE},
per AS (SELECT date_trunc('month', created_date) AS created_month, priority, count(*) AS n FROM clean GROUP BY 1, 2),
months AS (SELECT created_month, sum(CASE WHEN priority IS NOT NULL THEN n ELSE 0 END) AS d FROM per GROUP BY 1)
SELECT months.created_month, lv.priority, CAST(coalesce(per.n, 0) AS BIGINT) AS work_orders,
  CASE WHEN months.d > 0 THEN {round2("coalesce(per.n, 0) * 100.0 / months.d")} END AS percentage
FROM months CROSS JOIN {_LEVELS_SQL}
LEFT JOIN per ON per.created_month IS NOT DISTINCT FROM months.created_month AND per.priority = lv.priority
ORDER BY months.created_month NULLS FIRST, lv.pos
"""


def asset_reliability_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per asset: volume, corrective and safety-related counts, median and total cost, first and last day."""
    return summaries.asset_reliability_profile(_clean(spark, root))


ASSET_RELIABILITY_PROFILE_SQL = f"""
WITH {CLEAN_CTE}
SELECT asset_id, count(*) AS work_orders,
  CAST(count_if(maintenance_type = 'Corrective') AS BIGINT) AS corrective_orders,
  CAST(count_if(safety_related) AS BIGINT) AS safety_related_orders,
  median(estimated_repair_cost) AS median_repair_cost,
  {snap_round2("sum(estimated_repair_cost)")} AS total_repair_cost,
  min(created_date) AS first_created, max(created_date) AS last_created
FROM clean GROUP BY asset_id
"""

_RISK_COLS = (
    "work_order_id, asset_type, asset_age_years, asset_condition, previous_failures_12m, pm_overdue_days, "
    "safety_related, priority"
)


def high_risk_work_orders(spark: SparkSession, root: str) -> DataFrame:
    """Clean work orders with 3 or more failures and 30 or more overdue days, riskiest first."""
    return summaries.high_risk_work_orders(_clean(spark, root))


HIGH_RISK_WORK_ORDERS_SQL = f"""
WITH {CLEAN_CTE}
SELECT {_RISK_COLS} FROM clean WHERE previous_failures_12m >= 3 AND pm_overdue_days >= 30
ORDER BY previous_failures_12m DESC, pm_overdue_days DESC, row_id
"""


def top_risk_work_orders(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-risk clean work orders."""
    return summaries.top_risk_work_orders(_clean(spark, root))


TOP_RISK_WORK_ORDERS_SQL = HIGH_RISK_WORK_ORDERS_SQL + " LIMIT 10"


def head_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five loaded raw rows."""
    return summaries.head_preview(work_order_rows(spark, root)).select("row_id", "work_order_id", "priority")


HEAD_PREVIEW_SQL = "SELECT row_id, work_order_id, priority FROM work_order_rows ORDER BY row_id LIMIT 5"

QUANTILE_PROBS = [0.01, 0.25, 0.5, 0.75, 0.99]


def exact_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact quantiles of raw repair cost, duplicates and outliers kept."""
    return summaries.exact_quantiles(work_order_rows(spark, root), "estimated_repair_cost", QUANTILE_PROBS)


_PROBS_SQL = "[" + ", ".join(str(p) for p in QUANTILE_PROBS) + "]::DOUBLE[]"
EXACT_QUANTILES_SQL = (
    f"SELECT unnest({_PROBS_SQL}) AS prob, unnest(quantile_cont(estimated_repair_cost, {_PROBS_SQL})) AS value "
    f"FROM work_order_rows WHERE estimated_repair_cost IS NOT NULL AND NOT {isnan_sql('estimated_repair_cost')}"
)
