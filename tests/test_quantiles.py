"""Hand-worked quantiles and duplicate marks; all rows are made up for the tests."""

import datetime as dt

from tests.builders import work_orders
from wolens.operators import cleaning, summaries


def test_first_of_many_rows_without_an_id_is_no_duplicate(spark):
    rows = work_orders(spark, [{"row_id": i, "work_order_id": None if i % 3 else "A"} for i in range(2, 60)])
    marked = cleaning.mark_duplicates(rows)
    assert sorted(r.row_id for r in marked.where("not is_duplicate").collect()) == [2, 3]
    assert marked.count() == 58


def test_repeated_first_row_without_an_id_is_marked_once(spark):
    rows = work_orders(spark, [{"row_id": i, "work_order_id": None} for i in (4, 4, 7)])
    got = sorted((r.row_id, r.is_duplicate) for r in cleaning.mark_duplicates(rows).collect())
    assert got == [(4, False), (4, True), (7, True)]


def test_reliability_profile_of_one_asset(spark):
    costs = [100.0, 100.0, 400.0, None, 250.5]
    rows = work_orders(
        spark,
        [{"asset_id": "X", "estimated_repair_cost": c, "created_date": dt.date(2024, 1, 1 + i), "safety_related": i == 3,
          "maintenance_type": "Inspection" if i == 0 else "Corrective"} for i, c in enumerate(costs)],
    )
    (got,) = summaries.asset_reliability_profile(rows).collect()
    assert tuple(got) == ("X", 5, 4, 1, 175.25, 850.5, dt.date(2024, 1, 1), dt.date(2024, 1, 5))


def test_medians_per_asset_type(spark):
    rows = work_orders(spark, [{"asset_type": t, "estimated_repair_cost": c} for t, c in [("Pump", 1.0), ("Pump", 4.0), ("HVAC", 9.0), ("Elevator", None), (None, 5.0)]])
    assert [tuple(r) for r in summaries.median_cost_by_asset_type(rows).collect()] == [("HVAC", 9.0), ("Pump", 2.5), ("Elevator", None)]


def test_whole_column_quantiles_and_fill(spark):
    rows = work_orders(spark, [{"estimated_repair_cost": c} for c in (10.0, 10.0, 20.0, 40.0, None)])
    assert [tuple(r) for r in summaries.exact_quantiles(rows, "estimated_repair_cost", [0.0, 0.5, 1.0]).collect()] == [(0.0, 10.0), (0.5, 15.0), (1.0, 40.0)]
    filled = cleaning.impute_global_median(rows, ["estimated_repair_cost"])
    assert sorted(r.estimated_repair_cost for r in filled.collect()) == [10.0, 10.0, 15.0, 20.0, 40.0]


def test_values_are_counted_before_they_are_ranked(spark):
    rows = work_orders(spark, [{"priority": "Low"}])
    for plan_of in (summaries.asset_reliability_profile, summaries.median_cost_by_asset_type):
        plan = plan_of(rows)._jdf.queryExecution().optimizedPlan().toString()
        ranked, counted = plan.index("percentile("), plan.rindex("Aggregate [")
        assert ranked < counted and "percentile(" not in plan[counted:]
