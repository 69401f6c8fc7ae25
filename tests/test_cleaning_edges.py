"""Hand-worked cleaning and summary cases."""

import math



from tests.builders import work_orders
from wolens.functions import round_half_even
from wolens.operators import cleaning, profiling, summaries

# (row_id, work_order_id, asset_type, maintenance_type, cost, priority)
EDGE = [
    (1, "WO-1", " hvac ", "Corrective", 100.0, "HIGH"),
    (2, "WO-2", "HVAC", "Corrective", 300.0, " low"),
    (3, "WO-3", "hvac", "Corrective", None, "Low"),
    (4, "WO-4", "HVAC", "Corrective", 25000.01, "High"),
    (5, "WO-1", "HVAC", "Corrective", 900.0, "Low"),
    (6, "WO-5", "PUMP", "Preventive", 25000.0, "medium"),
    (7, "WO-6", " Boiler ", "Inspection", -1.0, " Urgent "),
    (8, "WO-7", None, "Corrective", 1000.0, None),
    (9, "WO-8", None, "Corrective", None, "Low"),
]


def edge_table(spark):
    return work_orders(
        spark,
        [
            {"row_id": r, "work_order_id": w, "asset_type": t, "maintenance_type": m, "estimated_repair_cost": c, "priority": p}
            for r, w, t, m, c, p in EDGE
        ],
    )


def test_clean_edge_table(spark):
    clean = cleaning.clean_work_orders(edge_table(spark))
    got = {r.row_id: (r.asset_type, r.estimated_repair_cost, r.priority) for r in clean.collect()}
    assert got == {
        1: ("HVAC", 100.0, "High"),
        2: ("HVAC", 300.0, "Low"),
        3: ("HVAC", 200.0, "Low"),
        4: ("HVAC", 200.0, "High"),
        6: ("Pump", 25000.0, "Medium"),
        7: ("Boiler", 300.0, "Urgent"),
        8: (None, 1000.0, None),
        9: (None, 1000.0, "Low"),
    }


def test_priority_summary_counts_unknown_labels_in_denominator(spark):
    out = summaries.priority_summary(cleaning.clean_work_orders(edge_table(spark))).collect()
    assert [(r.priority, r["count"], r.percentage) for r in out] == [
        ("Low", 3, 42.86),
        ("Medium", 1, 14.29),
        ("High", 2, 28.57),
        ("Emergency", 0, 0.0),
    ]


def test_asset_type_summary_skips_null_group(spark):
    out = summaries.asset_type_summary(cleaning.clean_work_orders(edge_table(spark))).collect()
    assert {(r.asset_type, r.work_orders, r.median_repair_cost) for r in out} == {
        ("HVAC", 4, 200.0),
        ("Boiler", 1, 300.0),
        ("Pump", 1, 25000.0),
    }
    assert out[0].asset_type == "HVAC"


def test_operational_summary_absent_level_is_all_null(spark):
    out = summaries.priority_operational_summary(cleaning.clean_work_orders(edge_table(spark))).collect()
    assert [r.priority for r in out] == ["Low", "Medium", "High", "Emergency"]
    assert all(v is None for k, v in out[3].asDict().items() if k != "priority")


def test_range_bounds(spark):
    ages = [-0.1, 0.0, 50.0, 50.1]
    hours = [0.0, 0.1, 240.0, 240.1]
    costs = [-0.01, 0.0, 25000.0, 25000.01]
    df = work_orders(
        spark, [{"asset_age_years": a, "resolution_hours": h, "estimated_repair_cost": c} for a, h, c in zip(ages, hours, costs)]
    )
    out = cleaning.null_out_of_range(df).orderBy("row_id").collect()
    assert [r.asset_age_years for r in out] == [None, 0.0, 50.0, None]
    assert [r.resolution_hours for r in out] == [None, 0.1, 240.0, None]
    assert [r.estimated_repair_cost for r in out] == [None, 0.0, 25000.0, None]


def test_nan_is_nulled(spark):
    df = work_orders(spark, [{"asset_age_years": math.nan, "estimated_repair_cost": math.nan}])
    r = cleaning.null_out_of_range(df).first()
    assert r.asset_age_years is None and r.estimated_repair_cost is None


def test_high_risk_thresholds(spark):
    df = work_orders(
        spark,
        [
            {"previous_failures_12m": 3, "pm_overdue_days": 30.0},
            {"previous_failures_12m": 2, "pm_overdue_days": 30.0},
            {"previous_failures_12m": 3, "pm_overdue_days": 29.0},
            {"previous_failures_12m": 3, "pm_overdue_days": math.nan},
        ],
    )
    assert [r.work_order_id for r in summaries.high_risk_work_orders(df).collect()] == ["WO-1"]


def test_whitespace_labels(spark):
    df = work_orders(spark, [{"asset_type": "\thvac"}, {"asset_type": "hvac "}, {"asset_type": "　HVAC\n"}, {"asset_type": "​hvac"}])
    out = [r.asset_type for r in cleaning.standardize_categories(df).orderBy("row_id").collect()]
    assert out == ["HVAC", "HVAC", "HVAC", "​hvac"]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (1.015,), (8.345,)], "x double")
    assert [r.y for r in df.select(round_half_even("x", 2).alias("y")).collect()] == [0.12, 1.0, 1.01, 8.35]


def test_describe_numeric_small(spark):
    df = work_orders(spark, [{"asset_age_years": v} for v in [1.0, 2.0, 3.0, 10.0]])
    out = {r.statistic: r.asset_age_years for r in summaries.describe_numeric(df).collect()}
    assert out["mean"] == 4.0 and out["std"] == 4.08
    assert (out["25%"], out["50%"], out["75%"]) == (1.75, 2.5, 4.75)


def test_box_whiskers(spark):
    df = work_orders(spark, [{"resolution_hours": v, "priority": "Low"} for v in [1.0, 2.0, 3.0, 4.0, 100.0]])
    low = summaries.resolution_box_stats(df).collect()[0]
    assert (low.lower_whisker, low.q1, low.median, low.q3, low.upper_whisker) == (1.0, 2.0, 3.0, 4.0, 4.0)
    df = work_orders(spark, [{"resolution_hours": v, "priority": "Low"} for v in [1.0, 2.0, 3.0, 100.0]])
    low = summaries.resolution_box_stats(df).collect()[0]
    assert (low.lower_whisker, low.q1, low.median, low.q3, low.upper_whisker) == (1.0, 1.75, 2.5, 27.25, 27.25)


def test_duplicate_key_count_treats_null_as_one_key(spark):
    df = work_orders(spark, [{"work_order_id": k} for k in ["a", None, None, "a"]])
    assert profiling.duplicate_key_count(df).first()[0] == 2


def test_cleaning_is_idempotent(spark):
    once = cleaning.clean_work_orders(edge_table(spark))
    twice = cleaning.clean_work_orders(once)
    cols = once.columns
    assert sorted(map(tuple, once.select(cols).collect()), key=repr) == sorted(map(tuple, twice.select(cols).collect()), key=repr)


def test_clean_result_survives_repartition(spark):
    df = edge_table(spark)
    a = cleaning.clean_work_orders(df).collect()
    b = cleaning.clean_work_orders(df.repartition(5)).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_title_case_matches_rule(spark):
    samples = ["mEDIUM", "p1", "hello world", "o'neil-smith", "ÉCOLE", "x2y", ""]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    from wolens.functions import title_case

    got = [r.t for r in df.select(title_case("s").alias("t")).collect()]

    def rule(s):
        out, prev_letter = [], False
        for ch in s:
            out.append(ch.lower() if prev_letter else ch.upper())
            prev_letter = ch.isalpha()
        return "".join(out)

    assert got == [rule(s) for s in samples]


def test_missing_counts_only_columns_with_gaps(spark):
    df = work_orders(spark, [{"asset_condition": None}, {"asset_age_years": math.nan}, {"occupancy_impact": "None"}])
    out = {r.column: r.missing_count for r in profiling.missing_counts(df).collect()}
    assert out == {"asset_condition": 1, "asset_age_years": 1}


def test_quality_snapshot_counts(spark):
    df = work_orders(
        spark,
        [
            {"work_order_id": "A", "asset_age_years": -1.0},
            {"work_order_id": "A", "resolution_hours": 300.0, "priority": "low"},
            {"work_order_id": None, "estimated_repair_cost": 30000.0, "asset_type": ""},
            {"work_order_id": None, "estimated_repair_cost": math.nan},
        ],
    )
    out = {r.metric: r.value for r in profiling.quality_snapshot(df).collect()}
    assert out == {
        "rows": 4,
        "duplicate_work_order_ids": 2,
        "missing_values": 3,
        "unique_asset_type_labels": 2,
        "unique_priority_labels": 2,
        "negative_asset_ages": 1,
        "resolution_hours_over_240": 1,
        "repair_cost_over_25000": 1,
    }


def test_duplicate_conflicts_versions(spark):
    import datetime as dt

    t = dt.datetime(2024, 5, 1, 12, 0)
    df = work_orders(
        spark,
        [
            {"work_order_id": "A", "asset_age_years": math.nan, "asset_condition": None, "received_at": t},
            {"work_order_id": "A", "asset_age_years": math.nan, "asset_condition": None, "received_at": t - dt.timedelta(hours=1)},
            {"work_order_id": "B", "priority": "Low"},
            {"work_order_id": "B", "priority": "High"},
            {"work_order_id": "B", "priority": "Low"},
            {"work_order_id": "C"},
            {"work_order_id": None},
            {"work_order_id": None},
        ],
    )
    got = {r.work_order_id: (r.rows, r.versions, r.first_row_id, r.last_row_id) for r in profiling.duplicate_conflicts(df).collect()}
    assert got == {"A": (2, 1, 1, 2), "B": (3, 2, 3, 5)}
    first = {r.work_order_id: r.first_received_at for r in profiling.duplicate_conflicts(df).collect()}
    assert first["A"] == t - dt.timedelta(hours=1)


def test_missingness_by_group_keeps_null_group(spark):
    df = work_orders(
        spark,
        [
            {"asset_type": None, "asset_condition": None},
            {"asset_type": None, "estimated_repair_cost": math.nan},
            {"asset_type": "HVAC", "priority": None, "days_since_last_service": None},
        ],
    )
    got = {(r.group_column, r.group_value): (r.rows, r.missing_condition, r.missing_service_days, r.missing_cost)
           for r in profiling.missingness_by_group(df).collect()}
    assert got[("asset_type", None)] == (2, 1, 0, 1)
    assert got[("asset_type", "HVAC")] == (1, 0, 1, 0)
    assert got[("priority", None)] == (1, 0, 1, 0)
    assert got[("priority", "Medium")] == (2, 1, 0, 1)
