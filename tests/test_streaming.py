"""Streaming jobs: final results equal batch answers, and a stop and restart changes nothing."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.builders import work_orders
from wolens.operators import profiling
from wolens.schema import WORK_ORDER_ROW_SCHEMA
from wolens.streaming import jobs
from wolens.streaming.ledger import BatchLedger

T0 = dt.datetime(2024, 1, 1, 8, 0)


def _arrivals(spark):
    """Made-up arrivals: repeated ids, a resubmission with another priority, a late row, null ids."""
    return work_orders(
        spark,
        [
            {"row_id": 1, "work_order_id": "A", "received_at": T0, "priority": "low"},
            {"row_id": 2, "work_order_id": "A", "received_at": T0, "priority": "High"},
            {"row_id": 3, "work_order_id": "B", "received_at": T0 + dt.timedelta(hours=1), "priority": "Medium "},
            {"row_id": 4, "work_order_id": None, "received_at": T0 + dt.timedelta(hours=2), "priority": "Urgent"},
            {"row_id": 5, "work_order_id": "B", "received_at": T0 + dt.timedelta(days=1), "priority": "Emergency"},
            {"row_id": 6, "work_order_id": None, "received_at": T0 + dt.timedelta(days=2), "priority": "Low"},
            {"row_id": 7, "work_order_id": "C", "received_at": T0 + dt.timedelta(days=3), "created_date": dt.date(2023, 10, 1),
             "safety_related": True, "asset_age_years": -1.0},
            {"row_id": 8, "work_order_id": "A", "received_at": T0 + dt.timedelta(days=4), "priority": None},
        ],
    )


def _land(df, landing, batches):
    """Write the rows as one file per arrival batch, oldest first."""
    for b, ids in enumerate(batches):
        df.where(F.col("row_id").isin(ids)).coalesce(1).write.parquet(f"{landing}/batch-{b:04d}")


def _stream(spark, landing):
    return spark.readStream.schema(WORK_ORDER_ROW_SCHEMA).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true"
    ).parquet(landing)


def test_first_seen_dedup_with_restart(spark):
    area = tempfile.mkdtemp(prefix="wolens-test-")
    rows = _arrivals(spark)
    _land(rows, f"{area}/landing", [[1, 2, 3], [4, 5]])
    jobs.run_to_end(jobs.start_first_seen_dedup(_stream(spark, f"{area}/landing"), f"{area}/out", f"{area}/ckpt"))
    _land(rows, f"{area}/landing2", [[6], [7, 8]])
    for b in range(2):
        os.rename(f"{area}/landing2/batch-{b:04d}", f"{area}/landing/batch-{b + 2:04d}")
    jobs.run_to_end(jobs.start_first_seen_dedup(_stream(spark, f"{area}/landing"), f"{area}/out", f"{area}/ckpt"))
    schema = rows.select(*jobs.FIRST_SEEN_COLUMNS).schema
    got = sorted((r.row_id, r.work_order_id) for r in jobs.read_first_seen(spark, f"{area}/out", schema).collect())
    assert got == [(1, "A"), (3, "B"), (4, None), (7, "C")]
    jobs.run_to_end(jobs.start_first_seen_dedup(_stream(spark, f"{area}/landing"), f"{area}/out", f"{area}/ckpt"))
    assert jobs.read_first_seen(spark, f"{area}/out", schema).count() == 4


def test_keys_that_land_out_of_order_are_kept(spark):
    area = tempfile.mkdtemp(prefix="wolens-test-")
    rows = _arrivals(spark)
    _land(rows, f"{area}/landing", [[7, 8], [4, 5, 6], [1, 2, 3]])
    jobs.run_to_end(jobs.start_first_seen_dedup(_stream(spark, f"{area}/landing"), f"{area}/out", f"{area}/ckpt"))
    schema = rows.select(*jobs.FIRST_SEEN_COLUMNS).schema
    got = {(r.row_id, r.work_order_id) for r in jobs.read_first_seen(spark, f"{area}/out", schema).collect()}
    assert got == {(1, "A"), (3, "B"), (4, None), (7, "C")}
    jobs.run_to_end(jobs.start_priority_counts(_stream(spark, f"{area}/landing"), f"{area}/prio", f"{area}/ckpt1"))
    assert {r.priority: r.work_orders for r in jobs.read_priority_counts(spark, f"{area}/prio").collect()} == {"Low": 1, "Medium": 2, "Urgent": 1}


def test_replayed_batch_is_not_written_twice(spark):
    area = tempfile.mkdtemp(prefix="wolens-test-")
    ledger = BatchLedger(spark, f"{area}/ledger")
    assert ledger.write(0, spark.range(3))
    assert not ledger.write(0, spark.range(5))
    assert ledger.read(T.StructType([T.StructField("id", T.LongType())])).count() == 3


def test_priority_counts_and_daily_intake(spark):
    area = tempfile.mkdtemp(prefix="wolens-test-")
    rows = _arrivals(spark)
    _land(rows, f"{area}/landing", [[1, 2, 3], [4, 5], [6, 7, 8]])
    jobs.run_to_end(jobs.start_priority_counts(_stream(spark, f"{area}/landing"), f"{area}/prio", f"{area}/ckpt1"))
    counts = jobs.read_priority_counts(spark, f"{area}/prio")
    assert {r.priority: r.work_orders for r in counts.collect()} == {"Low": 1, "Medium": 2, "Urgent": 1}
    jobs.run_to_end(jobs.start_daily_intake(_stream(spark, f"{area}/landing"), f"{area}/daily", f"{area}/ckpt2"))
    schema = T.StructType([T.StructField("created_date", T.DateType()), T.StructField("rows", T.LongType()), T.StructField("safety_related_rows", T.LongType())])
    daily = {r.created_date: (r.rows, r.safety_related_rows) for r in jobs.read_latest_per_key(spark, f"{area}/daily", schema, ["created_date"]).collect()}
    assert daily == {dt.date(2024, 5, 1): (7, 0), dt.date(2023, 10, 1): (1, 1)}


def test_quality_monitor_equals_batch_snapshot(spark):
    area = tempfile.mkdtemp(prefix="wolens-test-")
    rows = _arrivals(spark)
    _land(rows, f"{area}/landing", [[1, 2], [3, 4, 5], [6], [7, 8]])
    jobs.run_to_end(jobs.start_quality_monitor(_stream(spark, f"{area}/landing"), f"{area}/q", f"{area}/ckpt"))
    got = [(r.metric, r.value) for r in jobs.read_quality_metrics(spark, f"{area}/q").collect()]
    assert got == [(r.metric, r.value) for r in profiling.quality_snapshot(rows).collect()]


def test_quality_monitor_counts_ids_that_land_out_of_order(spark):
    """Made-up landings: B and C arrived before A but land after it."""
    area = tempfile.mkdtemp(prefix="wolens-test-")
    rows = work_orders(
        spark,
        [{"row_id": i, "work_order_id": key, "received_at": T0 + dt.timedelta(hours=hours), "priority": label}
         for i, key, hours, label in [(1, "A", 9, "Low"), (2, "B", 5, "HIGH"), (3, "C", 1, "low"), (4, "B", 2, "Low")]],
    )
    _land(rows, f"{area}/landing", [[1], [2], [3, 4]])
    jobs.run_to_end(jobs.start_quality_monitor(_stream(spark, f"{area}/landing"), f"{area}/q", f"{area}/ckpt"))
    got = {r.metric: r.value for r in jobs.read_quality_metrics(spark, f"{area}/q").collect()}
    assert (got["rows"], got["duplicate_work_order_ids"], got["unique_priority_labels"]) == (4, 1, 3)


def test_late_arrivals_in_utc(spark):
    area = tempfile.mkdtemp(prefix="wolens-test-")
    rows = work_orders(
        spark,
        [
            {"row_id": 1, "created_date": dt.date(2024, 1, 1), "received_at": dt.datetime(2024, 1, 31, 0, 0)},
            {"row_id": 2, "created_date": dt.date(2024, 1, 2), "received_at": dt.datetime(2024, 1, 31, 23, 59)},
            {"row_id": 3, "created_date": dt.date(2024, 2, 1), "received_at": dt.datetime(2024, 1, 31, 12, 0)},
        ],
    )
    _land(rows, f"{area}/landing", [[1, 2, 3]])
    jobs.run_to_end(jobs.start_late_arrivals(_stream(spark, f"{area}/landing"), f"{area}/late", f"{area}/ckpt"))
    schema = "received_day date, rows bigint, late_rows bigint, early_rows bigint"
    from pyspark.sql.types import _parse_datatype_string

    out = jobs.read_latest_per_key(spark, f"{area}/late", _parse_datatype_string(schema), ["received_day"]).collect()
    assert [(r.received_day, r.rows, r.late_rows, r.early_rows) for r in out] == [(dt.date(2024, 1, 31), 3, 1, 1)]


def test_feed_ingest_takes_each_file_once(spark):
    area = tempfile.mkdtemp(prefix="wolens-test-")
    from wolens.sources.feed import HEADER

    good = "WO-1,PROP-1,AST-1,2024-02-01,HVAC,1.5,Fair,Standard,Corrective,Leak,2,10.0,0.0,Low,True,100.5,3.0,Low"
    t0, t1 = dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)
    lines = spark.createDataFrame(
        [("a.csv", 1, HEADER, t0), ("a.csv", 2, good, t0), ("a.csv", 3, "bad", t0), ("a.csv", 2, good, t0),
         ("b.csv", 1, HEADER, t0), ("b.csv", 2, good.replace("WO-1", "WO-2"), t0),
         ("a.csv", 1, HEADER, t1), ("a.csv", 2, good.replace("WO-1", "WO-9"), t1)],
        jobs.FEED_LINE_SCHEMA,
    )
    for b, (lo, hi) in enumerate([(t0, t0), (t1, t1)]):
        lines.where(F.col("landed_at").between(lo, hi)).coalesce(1).write.parquet(f"{area}/landing/batch-{b:04d}")
    stream = spark.readStream.schema(jobs.FEED_LINE_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(f"{area}/landing")
    jobs.run_to_end(jobs.start_feed_ingest(stream, f"{area}/out", f"{area}/ckpt"))
    rows = sorted((r.file_name, r.line_no, r.work_order_id) for r in jobs.read_feed_rows(spark, f"{area}/out").collect())
    assert rows == [("a.csv", 2, "WO-1"), ("b.csv", 2, "WO-2")]
    assert [(r.file_name, r.line) for r in jobs.read_feed_quarantine(spark, f"{area}/out").collect()] == [("a.csv", "bad")]


def test_feed_ingest_reads_earlier_lines_only_for_files_that_continue(spark, monkeypatch):
    area = tempfile.mkdtemp(prefix="wolens-test-")
    t = dt.datetime(2024, 3, 1)
    # The lines are deliberately damaged, so all of them are quarantined.
    batches = [[("a.csv", 2, "x", t), ("a.csv", 3, "y", t)], [("b.csv", 2, "z", t)], [("a.csv", 3, "y", t), ("a.csv", 4, "w", t)]]
    for b, lines in enumerate(batches):
        spark.createDataFrame(lines, jobs.FEED_LINE_SCHEMA).coalesce(1).write.parquet(f"{area}/landing/batch-{b:04d}")
    reads, read = [], jobs.BatchLedger.read

    def recorded(ledger, schema, before=None):
        if ledger.root.endswith("/quarantine"):
            reads.append(before)
        return read(ledger, schema, before)

    monkeypatch.setattr(jobs.BatchLedger, "read", recorded)
    stream = spark.readStream.schema(jobs.FEED_LINE_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(f"{area}/landing")
    jobs.run_to_end(jobs.start_feed_ingest(stream, f"{area}/out", f"{area}/ckpt"))
    assert reads == [2]
    stored = sorted((r.file_name, r.line_no) for r in jobs.read_feed_quarantine(spark, f"{area}/out").collect())
    assert stored == [("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("b.csv", 2)]


def test_watermark_drops_rows_for_days_already_final(spark):
    area = tempfile.mkdtemp(prefix="wolens-test-")
    rows = work_orders(
        spark,
        [
            {"row_id": 1, "created_date": dt.date(2024, 3, 1)},
            {"row_id": 2, "created_date": dt.date(2024, 1, 1)},
            {"row_id": 3, "created_date": dt.date(2024, 1, 1)},
            {"row_id": 4, "created_date": dt.date(2024, 2, 15)},
            {"row_id": 5, "created_date": dt.date(2024, 1, 1)},
        ],
    )
    # Day 2024-01-01 is final once 2024-03-01 has been seen and a later batch has passed;
    # its two late rows in the last batch are discarded, the in-delay row of 2024-02-15 counts.
    _land(rows, f"{area}/landing", [[1, 2], [4], [3, 5]])
    jobs.run_to_end(jobs.start_late_drop_counts(_stream(spark, f"{area}/landing"), f"{area}/out", f"{area}/ckpt", delay="30 days"))
    schema = T.StructType([T.StructField("created_date", T.DateType()), T.StructField("rows", T.LongType()), T.StructField("safety_related_rows", T.LongType())])
    got = {r.created_date: r.rows for r in jobs.read_latest_per_key(spark, f"{area}/out", schema, ["created_date"]).collect()}
    assert got == {dt.date(2024, 3, 1): 1, dt.date(2024, 1, 1): 1, dt.date(2024, 2, 15): 1}
