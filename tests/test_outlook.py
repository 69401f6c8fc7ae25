"""Versions, fair triage and the failure forecast on small, made-up work orders."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.builders import work_orders
from wolens.operators import fairness, forecast, versions
from wolens.plans import outlook
from wolens.sources.tables import asset_register, work_order_rows


def at(hour):
    return dt.datetime(2024, 5, 1) + dt.timedelta(hours=hour)


def sent(*rows):
    """Rows of (work order, hour received, priority, cost)."""
    return [{"work_order_id": w, "received_at": at(h), "priority": p, "estimated_repair_cost": c} for w, h, p, c in rows]


RESENT = sent(
    ("A", 5, "Low", 1.0),  # received last but one: back to earlier content
    ("A", 1, "Low", 1.0),
    ("A", 2, "Low", 1.0),
    ("A", 3, None, 1.0),
    ("A", 4, None, 1.0),
    ("A", 9, "Low", 1.0),
    ("B", 1, "Low", float("nan")),
    ("B", 2, "Low", float("nan")),
    ("B", 2, "Low", None),
    (None, 1, "Low", 1.0),
)


def spans(df):
    return sorted((r["work_order_id"], r["version"], r["valid_from"], r["valid_to"], r["row_id"]) for r in df.collect())


EXPECTED = [("A", 1, at(1), at(3), 2), ("A", 2, at(3), at(5), 4), ("A", 3, at(5), None, 1), ("B", 1, at(1), at(2), 7), ("B", 2, at(2), None, 9)]


@pytest.mark.parametrize("hot", [[], ["A"], ["A", "B"]])
def test_versions_start_where_content_changes(spark, monkeypatch, hot):
    monkeypatch.setattr(versions, "hot_keys", lambda rows, key: hot)
    assert spans(versions.work_order_versions(work_orders(spark, RESENT))) == EXPECTED


def test_loading_rows_again_changes_no_version(spark, tmp_path):
    rows = work_orders(spark, RESENT)
    target = str(tmp_path / "versions")
    early = rows.where(F.col("received_at") <= F.lit(at(3)))
    assert len(spans(outlook.merge_versions(early, target))) == 4
    for batch in (rows, rows, early, rows.where("row_id = 6")):
        assert spans(outlook.merge_versions(batch, target)) == EXPECTED


def test_priorities_are_expected_from_work_orders_alike(spark):
    rows = [("P", "Low", None), ("P", "High", None), ("Q", "High", None), ("Q", "High", None), ("Q", "Low", "Poor"), ("Q", "Urgent", None), ("R", None, None)]
    found = fairness.expected_priorities(work_orders(spark, [{"property_id": p, "priority": level, "asset_condition": c} for p, level, c in rows]))
    # Of the four alike without a condition, one is Low and three are High.
    assert sorted(map(tuple, found.collect())) == [
        ("P", "Emergency", 0, 0.0),
        ("P", "High", 1, 1.5),
        ("P", "Low", 1, 0.5),
        ("P", "Medium", 0, 0.0),
        ("Q", "Emergency", 0, 0.0),
        ("Q", "High", 2, 1.5),
        ("Q", "Low", 1, 1.5),
        ("Q", "Medium", 0, 0.0),
    ]


def test_forecast_beats_the_overall_share(spark, data_dir):
    found = outlook.asset_failure_forecast(spark, os.path.join(data_dir, "sf0.01")).toPandas()
    assert found["asset_id"].is_unique and found["failure_probability"].between(0, 1).all()
    failed = found["failed"].astype(bool)
    ranks = found["failure_probability"].rank()
    n, others = failed.sum(), (~failed).sum()
    assert (ranks[failed].sum() - n * (n + 1) / 2) / (n * others) >= 0.62
    assert ((found["failure_probability"] - failed) ** 2).mean() < failed.mean() * (1 - failed.mean())


def test_forecast_knows_nothing_received_later(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows, assets = work_order_rows(spark, root), asset_register(spark, root)
    start = F.lit("2025-10-01 00:00:00+00:00").cast("timestamp")
    known = rows.where((F.col("received_at") < start) & (F.col("created_date") < F.lit(outlook.FORECAST_DAY)))

    def chances(df):
        return {r["asset_id"]: r["failure_probability"] for r in forecast.failure_forecast(assets, df, outlook.FORECAST_DAY).collect()}

    with_later, without = chances(rows), chances(known)
    assert len(without) == assets.count()
    assert with_later == pytest.approx(without, abs=1e-9)


def test_empty_tables(spark, data_dir):
    none = work_orders(spark, [])
    assert versions.work_order_versions(none).count() == 0
    assert fairness.expected_priorities(none).count() == 0
    assets = asset_register(spark, os.path.join(data_dir, "odd"))
    assert forecast.failure_forecast(assets.limit(0), none, outlook.FORECAST_DAY).count() == 0
    assert forecast.failure_forecast(assets, none, outlook.FORECAST_DAY).where("failure_probability = 0 and not failed").count() == assets.count()
