"""Profiling jobs over the raw ``work_order_rows`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wolens.operators import cleaning, drift, profiling
from wolens.plans.sqlparts import ASSET_TYPE_STD, CLEAN_CTE, PRIORITY_STD, isnan_sql, strip_sql
from wolens.schema import NUMERIC_COLUMNS, WORK_ORDER_COLUMNS
from wolens.sources.tables import work_order_rows


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Shape and declared column types of the raw table."""
    return profiling.table_profile(work_order_rows(spark, root))


_TYPES = {
    "row_id": "bigint",
    "work_order_id": "string",
    "property_id": "string",
    "asset_id": "string",
    "created_date": "date",
    "asset_type": "string",
    "asset_age_years": "double",
    "asset_condition": "string",
    "asset_criticality": "string",
    "maintenance_type": "string",
    "issue_type": "string",
    "previous_failures_12m": "bigint",
    "days_since_last_service": "double",
    "pm_overdue_days": "double",
    "occupancy_impact": "string",
    "safety_related": "boolean",
    "estimated_repair_cost": "double",
    "resolution_hours": "double",
    "priority": "string",
    "received_at": "timestamp",
}

TABLE_PROFILE_SQL = (
    'SELECT c AS "column", t AS data_type, (SELECT count(*) FROM work_order_rows) AS n_rows, CAST(20 AS BIGINT) AS n_columns '
    "FROM (VALUES " + ", ".join(f"({i}, '{c}', '{t}')" for i, (c, t) in enumerate(_TYPES.items())) + ") AS v(pos, c, t) ORDER BY pos"
)


def _missing(c: str) -> str:
    if _TYPES[c] == "double":
        return f"count_if({c} IS NULL OR {isnan_sql(c)})"
    return f"count_if({c} IS NULL)"


def missing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing (null or NaN) cells per column of the raw table, columns with any, most first."""
    return profiling.missing_counts(work_order_rows(spark, root))


MISSING_COUNTS_SQL = (
    'SELECT "column", missing_count FROM ('
    + " UNION ALL ".join(
        f"SELECT {i} AS pos, '{c}' AS \"column\", CAST({_missing(c)} AS BIGINT) AS missing_count FROM work_order_rows"
        for i, c in enumerate(_TYPES)
    )
    + ") WHERE missing_count > 0 ORDER BY missing_count DESC, pos"
)


def duplicate_key_count(spark: SparkSession, root: str) -> DataFrame:
    """Surplus rows carrying an already-seen work_order_id."""
    return profiling.duplicate_key_count(work_order_rows(spark, root))


DUPLICATE_KEY_COUNT_SQL = (
    "SELECT CAST(count(*) - count(DISTINCT coalesce(work_order_id, chr(0) || 'null')) AS BIGINT) AS duplicate_work_order_ids "
    "FROM work_order_rows"
)


def distinct_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw spellings of asset_type and priority."""
    return profiling.distinct_label_counts(work_order_rows(spark, root))


DISTINCT_LABEL_COUNTS_SQL = (
    "SELECT 'asset_type' AS \"column\", CAST(count(DISTINCT asset_type) AS BIGINT) AS n_distinct FROM work_order_rows "
    "UNION ALL SELECT 'priority', CAST(count(DISTINCT priority) AS BIGINT) FROM work_order_rows"
)


def predicate_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows meeting each audit condition."""
    return profiling.predicate_counts(work_order_rows(spark, root))


def _nn(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT {isnan_sql(c)})"


_PREDICATES_SQL = {
    "occupancy_none": "occupancy_impact = 'None'",
    "negative_asset_ages": f"{_nn('asset_age_years')} AND asset_age_years < 0",
    "resolution_hours_over_240": f"{_nn('resolution_hours')} AND resolution_hours > 240",
    "repair_cost_over_25000": f"{_nn('estimated_repair_cost')} AND estimated_repair_cost > 25000",
    "high_risk": f"previous_failures_12m >= 3 AND {_nn('pm_overdue_days')} AND pm_overdue_days >= 30",
}

PREDICATE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS name, CAST(count_if({p}) AS BIGINT) AS count FROM work_order_rows" for n, p in _PREDICATES_SQL.items()
)


def _snapshot_sql(table: str) -> str:
    missing = " + ".join(_missing(c) for c in WORK_ORDER_COLUMNS)
    metrics = {
        "rows": "count(*)",
        "duplicate_work_order_ids": "count(*) - count(DISTINCT coalesce(work_order_id, chr(0) || 'null'))",
        "missing_values": missing,
        "unique_asset_type_labels": "count(DISTINCT asset_type)",
        "unique_priority_labels": "count(DISTINCT priority)",
        "negative_asset_ages": f"count_if({_PREDICATES_SQL['negative_asset_ages']})",
        "resolution_hours_over_240": f"count_if({_PREDICATES_SQL['resolution_hours_over_240']})",
        "repair_cost_over_25000": f"count_if({_PREDICATES_SQL['repair_cost_over_25000']})",
    }
    return " UNION ALL ".join(
        f"SELECT {i} AS pos, '{m}' AS metric, CAST({e} AS BIGINT) AS value FROM {table}" for i, (m, e) in enumerate(metrics.items())
    )


def quality_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The eight quality metrics of the raw table."""
    return profiling.quality_snapshot(work_order_rows(spark, root))


QUALITY_SNAPSHOT_SQL = f"SELECT metric, value FROM ({_snapshot_sql('work_order_rows')}) ORDER BY pos"


def quality_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The eight quality metrics before and after cleaning."""
    raw = work_order_rows(spark, root)
    return profiling.quality_comparison(raw, cleaning.clean_work_orders(raw))


QUALITY_COMPARISON_SQL = (
    f"WITH {CLEAN_CTE}, r AS ({_snapshot_sql('work_order_rows')}), c AS ({_snapshot_sql('clean')}) "
    "SELECT r.metric, r.value AS raw, c.value AS clean FROM r JOIN c USING (metric) ORDER BY r.pos"
)


def normalized_label_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of each trimmed, title-cased recorded priority among non-null raw rows."""
    return profiling.normalized_label_shares(work_order_rows(spark, root))


_TITLE_SQL = (
    "array_to_string(list_transform(regexp_extract_all(" + strip_sql("priority") + ", '(\\p{L}+|\\P{L}+)'), "
    "lambda r: CASE WHEN regexp_matches(r, '^\\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')"
)

NORMALIZED_LABEL_SHARES_SQL = f"""
WITH l AS (SELECT {_TITLE_SQL} AS label FROM work_order_rows WHERE priority IS NOT NULL),
c AS (SELECT label, count(*) AS n FROM l GROUP BY label),
t AS (SELECT sum(n) AS total FROM c)
SELECT label, printf('%.1f%%', round_even(n * 100.0 / total * 10, 0) / 10) AS share
FROM c, t ORDER BY n DESC, label
"""


def missingness_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Missing condition, service days and cost per asset type and per priority, before imputation."""
    deduped = cleaning.dedup_keep_first(work_order_rows(spark, root))
    return profiling.missingness_by_group(cleaning.standardize_categories(deduped))


MISSINGNESS_BY_GROUP_SQL = f"""
WITH dedup AS (
  SELECT * FROM work_order_rows QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY row_id) = 1
),
s AS (SELECT asset_condition, days_since_last_service, estimated_repair_cost,
        {ASSET_TYPE_STD} AS asset_type, {PRIORITY_STD} AS priority FROM dedup),
g AS (
  SELECT 'asset_type' AS group_column, asset_type AS group_value, * EXCLUDE (asset_type, priority) FROM s
  UNION ALL SELECT 'priority', priority, * EXCLUDE (asset_type, priority) FROM s
)
SELECT group_column, group_value, count(*) AS rows,
  CAST(count_if(asset_condition IS NULL) AS BIGINT) AS missing_condition,
  CAST(count_if(days_since_last_service IS NULL OR {isnan_sql("days_since_last_service")}) AS BIGINT) AS missing_service_days,
  CAST(count_if(estimated_repair_cost IS NULL OR {isnan_sql("estimated_repair_cost")}) AS BIGINT) AS missing_cost
FROM g GROUP BY group_column, group_value
"""


def duplicate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Per repeated work_order_id: rows, distinct versions, first and last row_id, first arrival."""
    return profiling.duplicate_conflicts(work_order_rows(spark, root))


DUPLICATE_CONFLICTS_SQL = f"""
SELECT work_order_id, count(*) AS rows,
  count(DISTINCT row({", ".join(WORK_ORDER_COLUMNS)})) AS versions,
  min(row_id) AS first_row_id, max(row_id) AS last_row_id, min(received_at) AS first_received_at
FROM work_order_rows WHERE work_order_id IS NOT NULL GROUP BY work_order_id HAVING count(*) > 1
"""


def asset_register_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality metrics of the asset register: duplicates, gaps and labels outside their domains."""
    from wolens.sources.tables import asset_register

    return profiling.register_quality_snapshot(asset_register(spark, root))


def _register_quality_sql() -> str:
    from wolens import presets

    def within(vals):
        return "(" + ", ".join(f"'{v}'" for v in vals) + ")"

    cols = {
        "asset_id": "string",
        "property_id": "string",
        "asset_type": "string",
        "base_asset_age_years": "double",
        "asset_condition": "string",
        "asset_criticality": "string",
    }
    missing = " + ".join(
        f"count_if({c} IS NULL OR {isnan_sql(c)})" if t == "double" else f"count_if({c} IS NULL)" for c, t in cols.items()
    )
    metrics = {
        "rows": "count(*)",
        "duplicate_asset_ids": "count(*) - count(DISTINCT coalesce(asset_id, chr(0) || 'null'))",
        "missing_values": missing,
        "non_canonical_asset_types": f"count_if(asset_type IS NOT NULL AND asset_type NOT IN {within(presets.ASSET_TYPES)})",
        "unknown_conditions": f"count_if(asset_condition IS NOT NULL AND asset_condition NOT IN {within(presets.CONDITIONS)})",
        "unknown_criticalities": f"count_if(asset_criticality IS NOT NULL AND asset_criticality NOT IN {within(presets.CRITICALITIES)})",
    }
    return "SELECT metric, value FROM (" + " UNION ALL ".join(
        f"SELECT {i} AS pos, '{m}' AS metric, CAST({e} AS BIGINT) AS value FROM asset_register" for i, (m, e) in enumerate(metrics.items())
    ) + ") ORDER BY pos"


ASSET_REGISTER_QUALITY_SQL = _register_quality_sql()


DRIFT_SPLIT = "2025-01-01 00:00:00+00:00"


def distribution_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far work orders received since 2025 differ from earlier ones, column by column."""
    rows = cleaning.standardize_categories(cleaning.dedup_keep_first(work_order_rows(spark, root)))
    earlier = F.col("received_at") < F.lit(DRIFT_SPLIT).cast("timestamp")
    return drift.distribution_drift(rows, ~F.coalesce(earlier, F.lit(False)))


def _label_shift_sql(column: str) -> str:
    return f"""(SELECT sum(abs(a - b)) / 2 FROM (
  SELECT count(*) FILTER (NOT is_new) / nullif((SELECT count({column}) FROM r WHERE NOT is_new), 0) AS a,
    count(*) FILTER (is_new) / nullif((SELECT count({column}) FROM r WHERE is_new), 0) AS b
  FROM r WHERE {column} IS NOT NULL GROUP BY {column}))"""


def _number_shift_sql(column: str) -> str:
    return f"""(SELECT max(abs(a - b)) FROM (
  SELECT count(*) FILTER (NOT is_new) OVER upto / nullif(count(*) FILTER (NOT is_new) OVER (), 0) AS a,
    count(*) FILTER (is_new) OVER upto / nullif(count(*) FILTER (is_new) OVER (), 0) AS b
  FROM r WHERE {column} IS NOT NULL WINDOW upto AS (ORDER BY {column})))"""


def _drift_row_sql(column: str, shift: str) -> str:
    return f"""SELECT '{column}' AS column_name,
  100.0 * count(*) FILTER (NOT is_new AND {column} IS NULL) / nullif(count(*) FILTER (NOT is_new), 0) AS earlier_missing_pct,
  100.0 * count(*) FILTER (is_new AND {column} IS NULL) / nullif(count(*) FILTER (is_new), 0) AS new_missing_pct,
  {shift} AS shift FROM r"""


DISTRIBUTION_DRIFT_SQL = f"""
WITH d AS (SELECT * FROM work_order_rows QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY row_id) = 1),
r AS (SELECT NOT coalesce(received_at < TIMESTAMPTZ '{DRIFT_SPLIT}', false) AS is_new,
  {ASSET_TYPE_STD} AS asset_type, {PRIORITY_STD} AS priority,
  {", ".join(c for c in drift.LABEL_COLUMNS if c not in ("asset_type", "priority"))},
  {", ".join(f"CASE WHEN NOT {isnan_sql(c)} THEN {c} END AS {c}" for c in NUMERIC_COLUMNS)} FROM d)
""" + "\nUNION ALL\n".join(
    [_drift_row_sql(c, _label_shift_sql(c)) for c in drift.LABEL_COLUMNS] + [_drift_row_sql(c, _number_shift_sql(c)) for c in NUMERIC_COLUMNS]
)
