"""Rule-based scoring jobs over the clean work-order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from wolens import presets
from wolens.operators import cleaning, scoring
from wolens.plans.sqlparts import CLEAN_CTE
from wolens.sources.tables import work_order_rows


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_work_orders(work_order_rows(spark, root))


def _case(col: str, mapping: dict, default=None) -> str:
    whens = " ".join(f"WHEN '{k}' THEN CAST({float(v)!r} AS DOUBLE)" for k, v in mapping.items())
    tail = f" ELSE CAST({float(default)!r} AS DOUBLE)" if default is not None else ""
    return f"(CASE {col} {whens}{tail} END)"


def pm_overdue_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Days past the preventive-maintenance interval for each clean work order."""
    return _clean(spark, root).select("work_order_id", scoring.pm_overdue_estimate().alias("pm_overdue_estimate"))


PM_OVERDUE_ESTIMATE_SQL = f"""
WITH {CLEAN_CTE}
SELECT work_order_id, CASE WHEN days_since_last_service IS NOT NULL THEN greatest(0.0, days_since_last_service -
  coalesce({_case("asset_criticality", presets.PM_INTERVAL_DAYS)}, {presets.PM_INTERVAL_DEFAULT})) END AS pm_overdue_estimate
FROM clean
"""


def expected_failures(spark: SparkSession, root: str) -> DataFrame:
    """Expected failures in the prior year for each clean work order."""
    return _clean(spark, root).select("work_order_id", scoring.expected_failures().alias("expected_failures"))


EXPECTED_FAILURES_SQL = f"""
WITH {CLEAN_CTE}
SELECT work_order_id, CASE WHEN asset_age_years IS NOT NULL AND {_case("asset_condition", presets.FAILURE_RATE_CONDITION)} IS NOT NULL
  THEN least(5.0, greatest(0.05, {_case("asset_condition", presets.FAILURE_RATE_CONDITION)}
  + least(1.8, greatest(0.0, asset_age_years / 20.0)))) END AS expected_failures
FROM clean
"""


def occupancy_impact_score(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based occupancy impact score and band of each clean work order."""
    score = scoring.occupancy_impact_score()
    return _clean(spark, root).select(
        "work_order_id", score.alias("occupancy_score"), scoring.occupancy_band(score).alias("occupancy_band")
    )


_OCC = f"""(0.7 * CAST(maintenance_type = 'Corrective' AS DOUBLE) + {_case("asset_criticality", presets.OCCUPANCY_CRITICALITY)}
  + 0.1 * previous_failures_12m)"""

OCCUPANCY_IMPACT_SCORE_SQL = f"""
WITH {CLEAN_CTE}, s AS (SELECT work_order_id, {_OCC} AS occupancy_score FROM clean)
SELECT work_order_id, occupancy_score, CASE WHEN occupancy_score IS NULL THEN NULL
  WHEN occupancy_score < -0.1 THEN 'None' WHEN occupancy_score < 0.65 THEN 'Low'
  WHEN occupancy_score < 1.35 THEN 'Medium' ELSE 'High' END AS occupancy_band
FROM s
"""


def safety_probability(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based probability that each clean work order is safety related."""
    return _clean(spark, root).select("work_order_id", scoring.safety_probability().alias("safety_probability"))


SAFETY_PROBABILITY_SQL = f"""
WITH {CLEAN_CTE}
SELECT work_order_id, CASE WHEN raw IS NOT NULL THEN least(0.55, greatest(0.01, raw)) END AS safety_probability
FROM (SELECT work_order_id, {_case("asset_type", presets.SAFETY_ASSET_TYPE)}
  + {_case("asset_criticality", presets.SAFETY_CRITICALITY)} + 0.02 * CAST(maintenance_type = 'Corrective' AS DOUBLE) AS raw
  FROM clean)
"""


def repair_cost_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based repair cost estimate of each clean work order."""
    return _clean(spark, root).select("work_order_id", scoring.repair_cost_estimate().alias("cost_estimate"))


REPAIR_COST_ESTIMATE_SQL = f"""
WITH {CLEAN_CTE}, r AS (
  SELECT work_order_id, {_case("asset_type", presets.COST_ASSET_TYPE)} * {_case("asset_condition", presets.COST_CONDITION)}
    * {_case("maintenance_type", presets.COST_MAINTENANCE, presets.COST_MAINTENANCE_DEFAULT)}
    * (1.0 + 0.08 * previous_failures_12m) AS raw FROM clean
)
SELECT work_order_id, CASE WHEN raw IS NOT NULL THEN
  round_even(round_even(least(25000.0, greatest(40.0, raw)) * 1000000, 0) / 10000, 0) / 100 END AS cost_estimate FROM r
"""


def resolution_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based expected resolution hours of each clean work order."""
    return _clean(spark, root).select("work_order_id", scoring.resolution_estimate().alias("resolution_estimate"))


RESOLUTION_ESTIMATE_SQL = f"""
WITH {CLEAN_CTE}, r AS (
  SELECT work_order_id, 11.0 * (1.0 + {_case("asset_condition", presets.RESOLUTION_COMPLEXITY)} + 0.12 * previous_failures_12m
    + ln(1 + estimated_repair_cost) / 9.0) * {_case("priority", presets.RESOLUTION_RESPONSE)} AS raw FROM clean
)
SELECT work_order_id, CASE WHEN raw IS NOT NULL THEN round_even(least(240.0, greatest(0.5, raw)) * 10, 0) / 10 END
  AS resolution_estimate FROM r
"""


def score_and_label(spark: SparkSession, root: str) -> DataFrame:
    """Urgency score of each clean work order and its priority from the score's own quantiles."""
    return scoring.score_and_label(_clean(spark, root)).select("work_order_id", "urgency_score", "rule_priority")


_URGENCY = f"""(2.3 * CAST(safety_related AS DOUBLE) + {_case("occupancy_impact", presets.URGENCY_OCCUPANCY)}
  + {_case("asset_criticality", presets.URGENCY_CRITICALITY)} + {_case("asset_condition", presets.URGENCY_CONDITION)}
  + 0.16 * CAST(least(previous_failures_12m, 5) AS DOUBLE) + 0.55 * least(pm_overdue_days, 240.0) / 240.0
  + {_case("maintenance_type", presets.URGENCY_MAINTENANCE, presets.URGENCY_MAINTENANCE_DEFAULT)})"""

_SCORED_CTE = f"""{CLEAN_CTE},
scored AS (SELECT *, {_URGENCY} AS urgency_score FROM clean),
cuts AS (SELECT quantile_cont(urgency_score, 0.22) AS q1, quantile_cont(urgency_score, 0.69) AS q2,
  quantile_cont(urgency_score, 0.94) AS q3 FROM scored WHERE urgency_score IS NOT NULL),
labelled AS (
  SELECT scored.*, CASE WHEN urgency_score IS NULL THEN NULL WHEN urgency_score <= q1 THEN 'Low'
    WHEN urgency_score <= q2 THEN 'Medium' WHEN urgency_score <= q3 THEN 'High' ELSE 'Emergency' END AS rule_priority
  FROM scored, cuts
)"""

SCORE_AND_LABEL_SQL = f"WITH {_SCORED_CTE} SELECT work_order_id, urgency_score, rule_priority FROM labelled"


def rule_vs_recorded_priority(spark: SparkSession, root: str) -> DataFrame:
    """Confusion matrix of recorded priority against the rule-based priority."""
    labelled = scoring.score_and_label(_clean(spark, root))
    return scoring.confusion_matrix(labelled, "priority", "rule_priority")


_LV = ", ".join(f"({i}, '{p}')" for i, p in enumerate(presets.PRIORITY_LEVELS))

RULE_VS_RECORDED_PRIORITY_SQL = f"""
WITH {_SCORED_CTE},
c AS (SELECT priority AS recorded_priority, rule_priority, count(*) AS n FROM labelled GROUP BY ALL)
SELECT a.p AS recorded_priority, b.p AS rule_priority, CAST(coalesce(c.n, 0) AS BIGINT) AS work_orders
FROM (VALUES {_LV}) AS a(i, p) CROSS JOIN (VALUES {_LV}) AS b(i, p)
LEFT JOIN c ON c.recorded_priority = a.p AND c.rule_priority = b.p ORDER BY a.i, b.i
"""


def quantile_labels(spark: SparkSession, root: str) -> DataFrame:
    """Clean repair costs cut at their own 0.22, 0.69 and 0.94 quantiles into four bands."""
    return scoring.quantile_labels(_clean(spark, root), "estimated_repair_cost", out="cost_band").select(
        "work_order_id", "cost_band"
    )


QUANTILE_LABELS_SQL = f"""
WITH {CLEAN_CTE},
cuts AS (SELECT quantile_cont(estimated_repair_cost, 0.22) AS q1, quantile_cont(estimated_repair_cost, 0.69) AS q2,
  quantile_cont(estimated_repair_cost, 0.94) AS q3 FROM clean WHERE estimated_repair_cost IS NOT NULL)
SELECT work_order_id, CASE WHEN estimated_repair_cost IS NULL THEN NULL WHEN estimated_repair_cost <= q1 THEN 'Low'
  WHEN estimated_repair_cost <= q2 THEN 'Medium' WHEN estimated_repair_cost <= q3 THEN 'High' ELSE 'Emergency' END AS cost_band
FROM clean, cuts
"""

