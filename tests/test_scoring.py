"""Hand-worked rule scores and quantile bands."""

from pyspark.sql import functions as F

from tests.builders import work_orders
from wolens.operators import scoring


def test_urgency_score_terms(spark):
    df = work_orders(
        spark,
        [
            {"safety_related": True, "occupancy_impact": "High", "asset_criticality": "Critical", "asset_condition": "Poor",
             "previous_failures_12m": 7, "pm_overdue_days": 480.0, "maintenance_type": "Corrective"},
            {"safety_related": False, "occupancy_impact": "None", "asset_criticality": "Standard", "asset_condition": "Good",
             "previous_failures_12m": 0, "pm_overdue_days": 120.0, "maintenance_type": "Preventive"},
            {"asset_condition": "Unknown"},
            {"safety_related": None},
        ],
    )
    got = [r.s for r in df.orderBy("row_id").select(scoring.urgency_score().alias("s")).collect()]
    assert abs(got[0] - (2.3 + 1.25 + 0.85 + 0.75 + 0.16 * 5 + 0.55 + 0.35)) < 1e-12
    assert abs(got[1] - (-0.3 + 0.55 * 0.5 - 0.3)) < 1e-12
    assert got[2] is None and got[3] is None


def test_rule_estimates(spark):
    df = work_orders(
        spark,
        [{"asset_type": "HVAC", "asset_condition": "Good", "maintenance_type": "Corrective", "previous_failures_12m": 3,
          "asset_criticality": "Critical", "days_since_last_service": 100.0, "asset_age_years": 50.0,
          "estimated_repair_cost": 0.0, "priority": "Emergency"}],
    )
    r = df.select(
        scoring.repair_cost_estimate().alias("cost"),
        scoring.pm_overdue_estimate().alias("overdue"),
        scoring.expected_failures().alias("failures"),
        scoring.safety_probability().alias("safety"),
        scoring.occupancy_impact_score().alias("occ"),
        scoring.resolution_estimate().alias("hours"),
    ).first()
    assert r.cost == 1090.89
    assert r.overdue == 10.0
    assert abs(r.failures - (0.4 + 1.8)) < 1e-12
    assert abs(r.safety - (0.04 + 0.07 + 0.02)) < 1e-12
    assert abs(r.occ - (0.7 + 0.9 + 0.3)) < 1e-12
    assert r.hours == round(11 * (1 + 0 + 0.36 + 0) * 0.7, 1)


def test_quantile_bands_put_cut_values_in_the_lower_band(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5]] + [(None,)], "x double")
    out = scoring.quantile_labels(df, "x", probs=[0.25, 0.5, 0.75]).orderBy(F.col("x").asc_nulls_last()).collect()
    assert [r.label for r in out] == ["Low", "Low", "Medium", "High", "Emergency", None]
