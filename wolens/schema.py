"""Declared schemas and column groups of the work-order tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 work-order columns of an export file, in export order.
WORK_ORDER_FIELDS: list[tuple[str, T.DataType]] = [
    ("work_order_id", T.StringType()),
    ("property_id", T.StringType()),
    ("asset_id", T.StringType()),
    ("created_date", T.DateType()),
    ("asset_type", T.StringType()),
    ("asset_age_years", T.DoubleType()),
    ("asset_condition", T.StringType()),
    ("asset_criticality", T.StringType()),
    ("maintenance_type", T.StringType()),
    ("issue_type", T.StringType()),
    ("previous_failures_12m", T.LongType()),
    ("days_since_last_service", T.DoubleType()),
    ("pm_overdue_days", T.DoubleType()),
    ("occupancy_impact", T.StringType()),
    ("safety_related", T.BooleanType()),
    ("estimated_repair_cost", T.DoubleType()),
    ("resolution_hours", T.DoubleType()),
    ("priority", T.StringType()),
]

WORK_ORDER_COLUMNS: list[str] = [name for name, _ in WORK_ORDER_FIELDS]

EXPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in WORK_ORDER_FIELDS])

# The loaded table adds the load position in front and the arrival time at the end.
ROW_COLUMNS: list[str] = ["row_id", *WORK_ORDER_COLUMNS, "received_at"]

WORK_ORDER_ROW_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType(), True)]
    + list(EXPORT_SCHEMA.fields)
    + [T.StructField("received_at", T.TimestampType(), True)]
)

ASSET_REGISTER_SCHEMA = T.StructType(
    [
        T.StructField("asset_id", T.StringType(), True),
        T.StructField("property_id", T.StringType(), True),
        T.StructField("asset_type", T.StringType(), True),
        T.StructField("base_asset_age_years", T.DoubleType(), True),
        T.StructField("asset_condition", T.StringType(), True),
        T.StructField("asset_criticality", T.StringType(), True),
    ]
)

# Numeric columns that cleaning imputes with medians.
IMPUTED_COLUMNS: list[str] = [
    "asset_age_years",
    "days_since_last_service",
    "estimated_repair_cost",
    "resolution_hours",
]

# Numeric columns described by summary statistics.
NUMERIC_COLUMNS: list[str] = [
    "asset_age_years",
    "previous_failures_12m",
    "days_since_last_service",
    "pm_overdue_days",
    "estimated_repair_cost",
    "resolution_hours",
]

DOUBLE_COLUMNS: list[str] = [n for n, t in WORK_ORDER_FIELDS if isinstance(t, T.DoubleType)]

# Fields that only become known after a work order is completed; never use them for intake models.
POST_COMPLETION_COLUMNS: list[str] = ["resolution_hours"]
