"""Hand-worked histories of a few made-up work orders."""

import datetime as dt

import pytest

from tests.builders import work_orders
from wolens.operators import histories


def day(text):
    return dt.date.fromisoformat(text)


def orders(spark, rows):
    """Rows of (asset, created day, maintenance type)."""
    return work_orders(spark, [{"asset_id": a, "created_date": day(d), "maintenance_type": m} for a, d, m in rows])


def test_history_has_earlier_days_within_a_year_only(spark):
    rows = orders(
        spark,
        [
            ("A", "2023-01-01", "Corrective"),  # 365 days before row 5
            ("A", "2022-12-31", "Corrective"),  # 366 days before it
            ("A", "2023-06-01", "Preventive"),
            ("A", "2024-01-01", "Corrective"),  # same day as row 5
            ("A", "2024-01-01", "Preventive"),
            ("A", "2024-01-02", "Inspection"),
            ("B", "2024-01-02", "Corrective"),
        ],
    )
    found = {r["row_id"]: (r["failures_12m"], r["days_since_preventive"]) for r in histories.history_features(rows).collect()}
    assert found == {1: (1, None), 2: (0, None), 3: (2, None), 4: (1, 214), 5: (1, 214), 6: (1, 1), 7: (0, None)}


def test_later_rows_change_no_feature(spark):
    rows = [("A", "2024-01-01", "Corrective"), ("A", "2024-02-01", "Preventive"), ("A", "2024-03-01", "Corrective")]
    before = {r["row_id"]: r["failures_12m"] for r in histories.history_features(orders(spark, rows)).collect()}
    after = histories.history_features(orders(spark, [*rows, ("A", "2024-03-01", "Corrective"), ("A", "2024-03-02", "Preventive")])).collect()
    assert before.items() <= {r["row_id"]: r["failures_12m"] for r in after}.items()


def test_bursts_split_at_gaps_of_over_thirty_days(spark):
    days = ["2024-01-01", "2024-01-31", "2024-01-31", "2024-03-02", "2024-04-01", "2024-05-02", "2024-05-02"]
    rows = orders(spark, [*(("A", d, "Corrective") for d in days), ("A", "2024-04-15", "Preventive"), ("B", "2024-01-01", "Corrective")])
    found = sorted(map(tuple, histories.failure_bursts(rows).collect()))
    # 2024-03-02 is 31 days after 2024-01-31; 2024-05-02 is 31 days after 2024-04-01.
    assert found == [("A", day("2024-01-01"), day("2024-01-31"), 3)]


def test_survival_counts_assets_that_have_not_failed_again(spark):
    rows = orders(
        spark,
        [
            ("A", "2024-01-01", "Corrective"),
            ("A", "2024-01-11", "Corrective"),
            ("A", "2024-01-11", "Corrective"),
            ("B", "2024-01-01", "Corrective"),
            ("B", "2024-01-21", "Corrective"),
            ("C", "2024-01-16", "Corrective"),
            ("D", "2024-01-31", "Inspection"),
            ("E", "2024-01-01", "Corrective"),
        ],
    )
    register = spark.createDataFrame([("A", " hvac"), ("B", "HVAC\t"), ("C", "HVAC"), ("D", "Pump")], "asset_id string, asset_type string")
    found = list(map(tuple, histories.failure_survival(rows, register).orderBy("days").collect()))
    # Spells of 10 (A), 20 (A, cut off), 20 (B), 10 (B, cut off) and 15 days (C, cut off); E isn't registered.
    assert [r[:4] for r in found] == [("HVAC", 10, 5, 1), ("HVAC", 20, 2, 1)]
    assert [r[4] for r in found] == pytest.approx([0.8, 0.4])


def test_backlog_leaves_out_what_ends_at_midnight(spark):
    rows = [("P", "2024-01-01", 24.0), ("P", "2024-01-02", 24.1), ("P", "2024-01-03", 1.0), ("P", "2024-01-05", 1.0), ("P", "2024-01-05", 2.0), ("Q", "2024-01-01", None)]
    clean = work_orders(spark, [{"property_id": p, "created_date": day(d), "resolution_hours": h} for p, d, h in rows])
    assert list(map(tuple, histories.peak_backlog(clean).collect())) == [("P", 2, day("2024-01-03"))]


def test_unusual_days_include_days_without_work_orders(spark):
    mondays = [day("2024-01-01") + dt.timedelta(7 * i) for i in range(9)]
    counts = dict.fromkeys(mondays, 6) | {mondays[3]: 0, mondays[5]: 11, mondays[6]: 10}
    rows = [{"property_id": "P", "created_date": d} for d, n in counts.items() for _ in range(n)]
    found = sorted(map(tuple, histories.unusual_days(work_orders(spark, rows)).collect()))
    assert found == [("P", mondays[3], 0, 6.0, 0.0), ("P", mondays[5], 11, 6.0, 0.0)]


@pytest.mark.parametrize("job", [histories.history_features, histories.failure_bursts, histories.peak_backlog, histories.unusual_days])
def test_empty_table(spark, job):
    assert job(work_orders(spark, [])).count() == 0
