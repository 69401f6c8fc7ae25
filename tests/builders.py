"""Small work-order tables built by the tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from wolens.schema import WORK_ORDER_ROW_SCHEMA

DEFAULTS = {
    "property_id": "PROP-0000001",
    "asset_id": "AST-000000001",
    "created_date": dt.date(2024, 5, 1),
    "asset_type": "HVAC",
    "asset_age_years": 10.0,
    "asset_condition": "Fair",
    "asset_criticality": "Standard",
    "maintenance_type": "Corrective",
    "issue_type": "No Cooling",
    "previous_failures_12m": 1,
    "days_since_last_service": 100.0,
    "pm_overdue_days": 0.0,
    "occupancy_impact": "Low",
    "safety_related": False,
    "estimated_repair_cost": 500.0,
    "resolution_hours": 10.0,
    "priority": "Medium",
    "received_at": dt.datetime(2024, 5, 1, 12, 0, 0),
}


def work_orders(spark, rows: list[dict]):
    """A table with the loaded work-order schema; unspecified cells take DEFAULTS."""
    names = WORK_ORDER_ROW_SCHEMA.fieldNames()
    data = []
    for i, r in enumerate(rows):
        full = {"row_id": i + 1, "work_order_id": f"WO-{i + 1}", **DEFAULTS, **r}
        data.append(tuple(full[n] for n in names))
    return spark.createDataFrame(data, WORK_ORDER_ROW_SCHEMA)
