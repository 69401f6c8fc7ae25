"""Shared fragments of the DuckDB reference SQL."""

from __future__ import annotations

from wolens import presets
from wolens.functions.text import WHITESPACE

_WS = WHITESPACE.replace("'", "''")


def strip_sql(col: str) -> str:
    return f"trim({col}, '{_WS}')"


def canonical_sql(col: str, labels: list[str]) -> str:
    cases = " ".join(f"WHEN '{lbl.lower()}' THEN '{lbl}'" for lbl in labels)
    return f"CASE lower({strip_sql(col)}) {cases} ELSE {strip_sql(col)} END"


def isnan_sql(col: str) -> str:
    """NaN test that also holds for NaN values read from parquet files."""
    return f"(CAST({col} AS VARCHAR) IN ('nan', '-nan'))"


def nan_null_sql(col: str) -> str:
    return f"CASE WHEN {isnan_sql(col)} THEN NULL ELSE {col} END"


ROW_COLS = (
    "row_id, work_order_id, property_id, asset_id, created_date, asset_type, asset_age_years, asset_condition, "
    "asset_criticality, maintenance_type, issue_type, previous_failures_12m, days_since_last_service, "
    "pm_overdue_days, occupancy_impact, safety_related, estimated_repair_cost, resolution_hours, priority, received_at"
)

ASSET_TYPE_STD = canonical_sql("asset_type", presets.ASSET_TYPES)
PRIORITY_STD = canonical_sql("priority", presets.PRIORITY_LEVELS)

def prepared_cte(source: str = "work_order_rows", order: str = "row_id", passthrough: str = "row_id") -> str:
    """CTEs ``dedup`` and ``prepared``: first row per work order, canonical labels, NaN and
    impossible values nulled, 'Unknown' conditions (no imputation)."""
    return f"""
dedup AS (
  SELECT * FROM {source}
  QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY {order}) = 1
),
prepared AS (
  SELECT {passthrough}, work_order_id, property_id, asset_id, created_date,
    {ASSET_TYPE_STD} AS asset_type,
    CASE WHEN {isnan_sql('asset_age_years')} OR asset_age_years < 0 OR asset_age_years > 50 THEN NULL ELSE asset_age_years END AS asset_age_years,
    coalesce(asset_condition, 'Unknown') AS asset_condition,
    asset_criticality, maintenance_type, issue_type, previous_failures_12m,
    {nan_null_sql("days_since_last_service")} AS days_since_last_service,
    {nan_null_sql("pm_overdue_days")} AS pm_overdue_days,
    occupancy_impact, safety_related,
    CASE WHEN {isnan_sql('estimated_repair_cost')} OR estimated_repair_cost < 0 OR estimated_repair_cost > 25000 THEN NULL ELSE estimated_repair_cost END AS estimated_repair_cost,
    CASE WHEN {isnan_sql('resolution_hours')} OR resolution_hours <= 0 OR resolution_hours > 240 THEN NULL ELSE resolution_hours END AS resolution_hours,
    {PRIORITY_STD} AS priority
  FROM dedup
)"""


PREPARED_CTE = prepared_cte(passthrough="row_id, received_at")

_IMPUTED = ["asset_age_years", "days_since_last_service", "estimated_repair_cost", "resolution_hours"]


def clean_cte(source: str = "work_order_rows", order: str = "row_id", passthrough: str = "row_id, received_at") -> str:
    """CTEs ending in ``clean``: the prepared rows with group-median, then column-median fills."""
    grouped = ", ".join(
        f"coalesce({c}, median({c}) OVER (PARTITION BY asset_type, maintenance_type)) AS {c}" for c in _IMPUTED
    )
    filled = ", ".join(f"coalesce({c}, (SELECT median({c}) FROM grouped)) AS {c}" for c in _IMPUTED)
    return (
        prepared_cte(source, order, passthrough)
        + f""",
grouped AS (SELECT * REPLACE ({grouped}) FROM prepared),
clean AS (SELECT * REPLACE ({filled}) FROM grouped)"""
    )


# The clean table of ``work_order_rows`` as a chain of CTEs ending in ``clean``.
CLEAN_CTE = clean_cte()


def round2(expr: str) -> str:
    return f"round_even(({expr}) * 100, 0) / 100"


def snap_round2(expr: str) -> str:
    return f"round_even(round_even(({expr}) * 1000000, 0) / 10000, 0) / 100"
