"""Jobs joining work orders with the asset register, and jobs over the register alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wolens import presets
from wolens.operators import assets, cleaning
from wolens.operators.sequence import sequential_rank
from wolens.plans.sqlparts import canonical_sql, isnan_sql, nan_null_sql
from wolens.sources.tables import asset_register, work_order_rows


def enrich_with_assets(spark: SparkSession, root: str) -> DataFrame:
    """Register attributes copied onto every raw work order by asset_id."""
    facts = work_order_rows(spark, root).select("row_id", "asset_id")
    return assets.enrich_with_assets(facts, asset_register(spark, root)).select(
        "row_id", "asset_id", "in_register", "reg_property_id", "reg_asset_type", "base_asset_age_years",
        "reg_asset_condition", "reg_asset_criticality",
    )


ENRICH_WITH_ASSETS_SQL = """
SELECT w.row_id, w.asset_id, a.asset_id IS NOT NULL AS in_register, a.property_id AS reg_property_id,
  a.asset_type AS reg_asset_type, a.base_asset_age_years, a.asset_condition AS reg_asset_condition,
  a.asset_criticality AS reg_asset_criticality
FROM work_order_rows w LEFT JOIN asset_register a ON w.asset_id = a.asset_id
"""


def orphan_asset_references(spark: SparkSession, root: str) -> DataFrame:
    """Asset ids named by raw work orders but missing from the register."""
    return assets.orphan_asset_references(work_order_rows(spark, root), asset_register(spark, root))


ORPHAN_ASSET_REFERENCES_SQL = """
SELECT asset_id, count(*) AS work_orders, min(row_id) AS first_row_id
FROM work_order_rows w WHERE asset_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM asset_register a WHERE a.asset_id = w.asset_id)
GROUP BY asset_id
"""


def asset_attribute_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Where attributes copied onto deduplicated work orders disagree with the register."""
    facts = cleaning.dedup_keep_first(work_order_rows(spark, root))
    return assets.asset_attribute_mismatch(facts, asset_register(spark, root))


def _mismatch_sql() -> str:
    pairs = {
        "asset_type": (canonical_sql("w.asset_type", presets.ASSET_TYPES), canonical_sql("a.asset_type", presets.ASSET_TYPES)),
        "asset_condition": ("w.asset_condition", "a.asset_condition"),
        "asset_criticality": ("w.asset_criticality", "a.asset_criticality"),
    }
    cols = ", ".join(f"{x} AS w_{n}, {y} AS a_{n}" for n, (x, y) in pairs.items())
    parts = [
        f"SELECT {i} AS pos, '{n}' AS attribute, CAST(count_if(w_{n} IS NOT NULL AND a_{n} IS NOT NULL) AS BIGINT) AS compared, "
        f"CAST(count_if(w_{n} IS NOT NULL AND a_{n} IS NOT NULL AND w_{n} <> a_{n}) AS BIGINT) AS mismatched FROM j"
        for i, n in enumerate(pairs)
    ]
    return (
        "WITH w AS (SELECT * FROM work_order_rows QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY row_id) = 1), "
        f"j AS (SELECT {cols} FROM w JOIN asset_register a ON w.asset_id = a.asset_id) "
        "SELECT attribute, compared, mismatched FROM (" + " UNION ALL ".join(parts) + ") ORDER BY pos"
    )


ASSET_ATTRIBUTE_MISMATCH_SQL = _mismatch_sql()


def age_at_event(spark: SparkSession, root: str) -> DataFrame:
    """Each raw work order's asset age on its created date, from the register's base age."""
    facts = work_order_rows(spark, root).select("row_id", "asset_id", "created_date")
    enriched = assets.enrich_with_assets(facts, asset_register(spark, root))
    return assets.age_at_event(enriched).select("row_id", "event_age_years")


AGE_AT_EVENT_SQL = f"""
SELECT w.row_id, CASE WHEN {nan_null_sql("a.base_asset_age_years")} IS NOT NULL AND w.created_date IS NOT NULL THEN
  round_even(greatest(0.1, a.base_asset_age_years - (DATE '{presets.REGISTER_AS_OF}' - w.created_date) / 365.25) * 10, 0) / 10
  END AS event_age_years
FROM work_order_rows w LEFT JOIN asset_register a ON w.asset_id = a.asset_id
"""


def threshold_bands(spark: SparkSession, root: str) -> DataFrame:
    """Registered assets banded by base age at 5, 12 and 20 years."""
    return assets.threshold_bands(asset_register(spark, root)).select("asset_id", "age_band")


THRESHOLD_BANDS_SQL = f"""
SELECT asset_id, CASE WHEN base_asset_age_years IS NULL OR {isnan_sql("base_asset_age_years")} THEN NULL
  WHEN base_asset_age_years < 5 THEN 'under_5' WHEN base_asset_age_years < 12 THEN '5_to_12'
  WHEN base_asset_age_years < 20 THEN '12_to_20' ELSE '20_plus' END AS age_band
FROM asset_register
"""


def asset_failure_weight(spark: SparkSession, root: str) -> DataFrame:
    """Failure weight of every registered asset and its share of the total."""
    return assets.asset_failure_weight(asset_register(spark, root)).select("asset_id", "failure_weight", "weight_share")


ASSET_FAILURE_WEIGHT_SQL = f"""
WITH w AS (
  SELECT asset_id, CASE WHEN {nan_null_sql("base_asset_age_years")} IS NULL
      OR asset_condition IS NULL OR asset_condition NOT IN ('Good', 'Fair', 'Poor') THEN NULL
    ELSE greatest(0.2, (0.6 + base_asset_age_years / 20) *
      CASE asset_condition WHEN 'Good' THEN 0.7 WHEN 'Fair' THEN 1.0 WHEN 'Poor' THEN 1.6 END) END AS failure_weight
  FROM asset_register
)
SELECT asset_id, failure_weight, failure_weight / (SELECT sum(failure_weight) FROM w) AS weight_share FROM w
"""


def assign_sequential_ids(spark: SparkSession, root: str, prefix: str = "A-", width: int = 7) -> DataFrame:
    """A new gap-free zero-padded key for every registered asset, in asset_id order."""
    ranked = sequential_rank(asset_register(spark, root).select("asset_id"), ["asset_id"])
    return ranked.select("asset_id", F.format_string(f"{prefix}%0{width}d", "rank").alias("new_id"))


ASSIGN_SEQUENTIAL_IDS_SQL = """
SELECT asset_id, 'A-' || lpad(r, CAST(greatest(7, length(r)) AS INTEGER), '0') AS new_id
FROM (SELECT asset_id, CAST(row_number() OVER (ORDER BY asset_id) AS VARCHAR) AS r FROM asset_register)
"""
