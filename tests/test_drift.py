"""Hand-worked drift between two sets of made-up rows."""

from pyspark.sql import functions as F

from tests.builders import work_orders
from wolens.operators.drift import distribution_drift


def _drift(rows):
    found = distribution_drift(rows, F.col("row_id") > 2, ["priority"], ["estimated_repair_cost"]).collect()
    return {r.column_name: tuple(r)[1:] for r in found}


def test_shift_of_labels_and_numbers(spark):
    cells = [("Low", 1.0), ("High", 2.0), ("Low", 2.0), ("Low", 3.0), (None, float("nan")), ("Low", None)]
    rows = work_orders(spark, [{"priority": p, "estimated_repair_cost": c} for p, c in cells])
    assert _drift(rows) == {"priority": (0.0, 25.0, 0.5), "estimated_repair_cost": (0.0, 50.0, 0.5)}


def test_a_side_without_rows_gives_null(spark):
    rows = work_orders(spark, [{"priority": "Low"}])
    assert _drift(rows) == {"priority": (0.0, None, None), "estimated_repair_cost": (0.0, None, None)}
    assert _drift(rows.limit(0)) == {"priority": (None, None, None), "estimated_repair_cost": (None, None, None)}
