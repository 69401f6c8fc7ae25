"""Replay of repaired feed lines, and results that follow newly landed files. All lines are made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest

from tests.builders import work_orders
from wolens.plans import cleaning, ingest
from wolens.sources import versioned
from wolens.sources.feed import HEADER

LINE = "{},PROP-1,AST-1,{},HVAC,1.5,Fair,Standard,Corrective,{},2,10.0,0.0,Low,True,100.5,3.0,Low"


def text(key, issue="Leak", date="2024-02-01"):
    return LINE.format(key, date, issue)


def lines(spark, rows):
    start = dt.datetime(2024, 3, 1)
    return spark.createDataFrame([(f, n, t, start + dt.timedelta(hours=h)) for f, n, t, h in rows], "file_name string, line_no int, line string, landed_at timestamp")


FEED = [
    ("a.csv", 1, HEADER, 0),
    ("a.csv", 2, text("WO-1"), 0),
    ("a.csv", 3, text("WO-2", date="2024-02-31"), 0),
    ("a.csv", 4, text("WO-3", date="n/a"), 0),
    ("a.csv", 5, "WO-4,short", 0),
    ("a.csv", 6, "WO-5,short", 0),
    ("b.csv", 1, HEADER, 10),
    ("b.csv", 2, text("WO-3", "Landed before the repair"), 10),
]
REPAIRS = [
    ("a.csv", 3, text("WO-2", "Second repair"), 30),
    ("a.csv", 3, text("WO-2", "First repair") + "\r", 20),
    ("a.csv", 3, text("WO-2", "First repair") + "\r", 20),  # loaded twice
    ("a.csv", 3, text("WO-2", "Bad repair", "2024-13-01"), 15),
    ("a.csv", 4, text("WO-3", "Repair"), 20),
    ("a.csv", 5, text("WO-1", "Number of another work order"), 20),
    ("a.csv", 2, text("WO-1", "Nothing was wrong"), 20),
    ("a.csv", 99, text("WO-9", "No such line"), 20),
]


@pytest.fixture
def target(spark):
    folder = f"{tempfile.mkdtemp()}/processed"
    ingest.ingest_feed(lines(spark, FEED), folder)
    return folder


def issues(df):
    return sorted((r["work_order_id"], r["issue_type"], r["replayed"]) for r in df.collect())


WHOLE = [("WO-1", "Leak", False), ("WO-2", "First repair", True), ("WO-3", "Landed before the repair", False)]


def test_only_good_repairs_of_bad_lines_apply_and_nothing_earlier_gives_way(spark, target):
    assert issues(ingest.replay_repairs(lines(spark, REPAIRS), target)) == WHOLE
    left = versioned.read_current(spark, f"{target}/quarantine").collect()
    assert [(r["file_name"], r["line_no"], r["line"]) for r in left] == [("a.csv", 6, "WO-5,short")]


def test_replays_in_any_number_end_alike(spark, target):
    early = ingest.replay_repairs(lines(spark, REPAIRS[:1]), target)
    assert issues(early)[1] == ("WO-2", "Second repair", True)
    for _ in range(2):
        assert issues(ingest.replay_repairs(lines(spark, REPAIRS), target)) == WHOLE


def test_replay_needs_an_ingested_feed(spark):
    with pytest.raises(ValueError, match="no ingested feed"):
        ingest.replay_repairs(lines(spark, REPAIRS), f"{tempfile.mkdtemp()}/nothing")


def test_cleaning_sees_files_that_land_between_two_calls(spark):
    folder = tempfile.mkdtemp()
    table = os.path.join(folder, "work_order_rows.parquet")
    work_orders(spark, [{"estimated_repair_cost": 100.0}, {"estimated_repair_cost": None}]).write.parquet(table)
    for job in (cleaning.clean_work_orders, cleaning.impute_group_median):
        assert job(spark, folder).count() == 2
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    more = [{"row_id": i, "work_order_id": f"WO-{i}", "estimated_repair_cost": 900.0} for i in (3, 4)]
    work_orders(spark, more).write.mode("append").parquet(table)
    for job in (cleaning.clean_work_orders, cleaning.impute_group_median):
        filled = {r["row_id"]: r["estimated_repair_cost"] for r in job(spark, folder).collect()}
        assert filled == {1: 100.0, 2: 900.0, 3: 900.0, 4: 900.0}
