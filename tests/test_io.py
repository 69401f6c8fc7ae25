"""Feed parsing against a brute-force parser, CSV round trips, build-once tables and upserts."""

import datetime as dt
import math
import os
import re
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.builders import work_orders
from wolens.plans import ingest
from wolens.schema import WORK_ORDER_FIELDS, WORK_ORDER_ROW_SCHEMA
from wolens.sources import csv_io, feed, versioned

GOOD = "WO-1,PROP-1,AST-1,2024-02-29,HVAC,1.5,Fair,Standard,Corrective,Leak,2,10.0,0.0,None,True,100.5,3.0,Low"

# Made-up export lines covering the defects of landed files.
LINES = [
    GOOD,
    "﻿" + GOOD,
    GOOD + "\r",
    'WO-2,PROP-1,AST-1,2024-01-01," hvac\n",NaN,,Standard,Corrective,"Leak, ""see note""",0,,0.0,NA,false,,1.0,"\tLow"',
    "WO-3,PROP-1,AST-1,2023-02-29,HVAC,1.5,Fair,Standard,Corrective,Leak,2,10.0,0.0,Low,True,100.5,3.0,Low",
    "WO-4,PROP-1,AST-1,01/02/2024,HVAC,1.5,Fair,Standard,Corrective,Leak,2,10.0,0.0,Low,True,100.5,3.0,Low",
    "WO-5,PROP-1,AST-1,2024-01-02,HVAC",
    GOOD + ",extra",
    'WO-6,PROP-1,AST-1,2024-01-02,HVAC,1.5,Fair,Standard,Corrective,Leak,2,10.0,0.0,Low,True,"1,234.50",3.0,Low',
    "WO-7,PROP-1,AST-1,2024-01-02,HVAC,1.5,Fair,Standard,Corrective,Leak,n/a,10.0,0.0,Low,True,100.5,3.0,Low",
    "WO-8,PROP-1,AST-1,2024-01-02,HVAC,NA,Fair,Standard,Corrective,Leak,1,10.0,0.0,Low,True,100.5,3.0,Low",
    'WO-9,PROP-1,AST-1,2024-01-02,HVAC,1.5,Fair,Standard,Corrective,Le"ak,1,10.0,0.0,Low,TRUE,100.5,3.0,Low',
    "",
    "   ",
]


def _split(t):
    """Character-by-character CSV split; None when quoting is malformed (a stray quote)."""
    fields, i, n = [], 0, len(t)
    while True:
        if i < n and t[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if t[i] == '"':
                    if i + 1 < n and t[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(t[i])
                i += 1
            fields.append("".join(buf))
            if i < n and t[i] != ",":
                return None
        else:
            j = t.find(",", i)
            j = n if j < 0 else j
            if '"' in t[i:j]:
                return None
            fields.append(t[i:j])
            i = j
        if i >= n:
            return fields
        i += 1


def _expected(line):
    t = line[1:] if line.startswith("\ufeff") else line
    t = t[:-1] if t.endswith("\r") else t
    if t.strip() == "":
        return None
    fields = _split(t)
    if fields is None or len(fields) != 18:
        return False, None
    for f, (_, dtype) in zip(fields, WORK_ORDER_FIELDS):
        if f == "":
            continue
        if isinstance(dtype, T.DateType):
            if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", f):
                return False, None
            try:
                dt.date.fromisoformat(f)
            except ValueError:
                return False, None
        elif isinstance(dtype, T.LongType) and not re.fullmatch(r"[+-]?\d+", f):
            return False, None
        elif isinstance(dtype, T.DoubleType) and not (
            f.lower() == "nan" or re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", f)
        ):
            return False, None
        elif isinstance(dtype, T.BooleanType) and f.lower() not in ("true", "false"):
            return False, None
    return True, fields


def test_parse_lines_matches_brute_force(spark):
    landed = dt.datetime(2024, 3, 1, 8, 0)
    rows = [("f.csv", 1, feed.HEADER, landed)] + [("f.csv", i + 2, line, landed) for i, line in enumerate(LINES)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at timestamp")
    got = {r.line_no: r for r in feed.parse_lines(df).collect()}
    for i, line in enumerate(LINES):
        exp = _expected(line)
        if exp is None:
            assert i + 2 not in got
            continue
        ok, fields = exp
        r = got[i + 2]
        assert r.is_valid == ok, line
        if ok:
            for f, (name, dtype) in zip(fields, WORK_ORDER_FIELDS):
                v = r[name]
                if f == "" or (isinstance(dtype, T.DoubleType) and f.lower() == "nan"):
                    assert v is None
                elif isinstance(dtype, T.StringType):
                    assert v == f
        else:
            assert all(r[name] is None for name, _ in WORK_ORDER_FIELDS)
    quoted = got[5]
    assert quoted.is_valid is True and quoted.asset_type == " hvac\n" and quoted.issue_type == 'Leak, "see note"'
    assert quoted.occupancy_impact == "NA" and quoted.priority == "\tLow" and quoted.asset_age_years is None
    assert [got[i].is_valid for i in (2, 3, 4)] == [True, True, True]


def test_typed_fields_with_a_trailing_line_break_are_invalid(spark):
    """Corrupted on purpose for the test: one typed field of a good line at a time."""
    good = {"work_order_id": "WO-1", "created_date": "2024-05-01", "previous_failures_12m": "2", "safety_related": "True", "estimated_repair_cost": "12.5"}
    bad = [
        {},
        {"safety_related": '"True\n"'},
        {"previous_failures_12m": '"2\n"'},
        {"created_date": '"2024-05-01\n"'},
        {"estimated_repair_cost": '"12.5\n"'},
        {"estimated_repair_cost": "1e400"},  # beyond the range of a double: not a number that can be stored
    ]
    lines = [",".join((good | change).get(name, "") for name, _ in WORK_ORDER_FIELDS) for change in bad]
    landed = dt.datetime(2024, 3, 1, 8, 0)
    df = spark.createDataFrame([("f.csv", i + 2, line, landed) for i, line in enumerate(lines)], "file_name string, line_no int, line string, landed_at timestamp")
    got = {r.line_no: r.is_valid for r in feed.parse_lines(df).collect()}
    assert [got[i + 2] for i in range(len(lines))] == [True, False, False, False, False, False]


def test_file_audit_and_quarantine(spark):
    t0, t1 = dt.datetime(2024, 3, 1, 8, 0), dt.datetime(2024, 4, 1, 8, 0)
    rows = [
        ("a.csv", 1, "﻿" + feed.HEADER, t0),
        ("a.csv", 2, GOOD, t0),
        ("a.csv", 2, GOOD, t0),
        ("a.csv", 3, "WO-5,PROP-1", t0),
        ("a.csv", 4, "", t0),
        ("a.csv", 1, feed.HEADER, t1),
        ("a.csv", 2, "broken", t1),
        ("b.csv", 1, "wrong,header", t1),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at timestamp")
    audit = {r.file_name: r for r in feed.file_audit(df).collect()}
    assert (audit["a.csv"].deliveries, audit["a.csv"].header_ok, audit["a.csv"].data_lines, audit["a.csv"].bad_lines) == (2, True, 2, 1)
    assert (audit["b.csv"].header_ok, audit["b.csv"].data_lines, audit["b.csv"].bad_lines) == (False, 0, 0)
    q = feed.quarantine(df).collect()
    assert [(r.file_name, r.line_no, r.line) for r in q] == [("a.csv", 3, "WO-5,PROP-1")]


def test_csv_round_trip_keeps_text(spark):
    tricky = [" padded ", "\tTab", "comma, inside", 'quote "x"', "line\nbreak", "None", "NA", "", "ünï", "　x"]
    df = work_orders(spark, [{"issue_type": t, "asset_age_years": math.nan if i == 0 else 1.25, "received_at": dt.datetime(2024, 1, 1, 1, 2, 3, 456789)} for i, t in enumerate(tricky)])
    df = df.union(work_orders(spark, [{"issue_type": None, "safety_related": None, "created_date": None}]).withColumn("row_id", F.lit(99).cast("long")))
    path = os.path.join(tempfile.mkdtemp(prefix="wolens-test-"), "csv")
    back = ingest.csv_round_trip(df, path)
    assert back.schema == df.schema
    exp = {r.row_id: r for r in df.collect()}
    for r in back.collect():
        e = exp[r.row_id]
        for name in WORK_ORDER_ROW_SCHEMA.fieldNames():
            a, b = r[name], e[name]
            if isinstance(b, float) and math.isnan(b):
                assert isinstance(a, float) and math.isnan(a)
            elif b == "":
                assert a is None
            else:
                assert a == b, (name, a, b)


def test_csv_files_stay_small_however_large_a_partition_is(spark, monkeypatch):
    monkeypatch.setattr(csv_io, "ROWS_PER_FILE", 10)
    path = os.path.join(tempfile.mkdtemp(prefix="wolens-test-"), "csv")
    back = ingest.csv_round_trip(spark.range(35).selectExpr("id", "'two\nlines' AS text").coalesce(1), path)
    counts = back.groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in counts) == [5, 10, 10, 10]
    assert sorted((r.id, r.text) for r in back.collect()) == [(i, "two\nlines") for i in range(35)]


def test_csv_reads_empty_as_null(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="wolens-test-"), "in.csv")
    with open(path, "w") as fh:
        fh.write("a,b,c,d\nNone,NA,,\"\"\n")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "abcd"])
    r = csv_io.csv_read(spark, path, schema).first()
    assert (r.a, r.b, r.c, r.d) == ("None", "NA", None, None)


def test_materialize_once_never_rebuilds(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="wolens-test-"), "table")
    first = ingest.materialize_once(spark, target, lambda: spark.range(3))
    second = ingest.materialize_once(spark, target, lambda: spark.range(10))
    assert sorted(r.id for r in first.collect()) == [0, 1, 2]
    assert sorted(r.id for r in second.collect()) == [0, 1, 2]
    assert versioned.published_versions(spark, target) == ["v-00000001"]


def test_upsert_inserts_new_keys_only_and_rerun_is_noop(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="wolens-test-"), "store")
    old = work_orders(spark, [{"work_order_id": "A", "priority": "Low"}, {"work_order_id": None, "priority": "Low"}])
    new = work_orders(
        spark,
        [
            {"row_id": 10, "work_order_id": "A", "priority": "High"},
            {"row_id": 12, "work_order_id": "B", "priority": "High"},
            {"row_id": 11, "work_order_id": "B", "priority": "Medium"},
            {"row_id": 13, "work_order_id": None, "priority": "High"},
        ],
    )
    assert ingest.upsert_new_keys(old, store) == 2
    assert ingest.upsert_new_keys(new, store) == 1
    assert ingest.upsert_new_keys(new, store) == 0
    got = {r.work_order_id: (r.row_id, r.priority) for r in ingest.stored_rows(spark, store).collect()}
    assert got == {"A": (1, "Low"), None: (2, "Low"), "B": (11, "Medium")}


def test_ingest_feed_writes_every_layer_and_reruns_cleanly(spark):
    t0 = dt.datetime(2024, 3, 1, 8, 0)
    second = GOOD.replace("WO-1", "WO-2").replace(",Low", ",HIGH ")
    rows = [
        ("a.csv", 1, feed.HEADER, t0),
        ("a.csv", 2, GOOD, t0),
        ("a.csv", 3, "WO-5,PROP-1", t0),
        ("a.csv", 4, second, t0),
        ("a.csv", 5, GOOD.replace(",Low", ",Medium"), t0),
    ]
    landed = spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at timestamp")
    target = os.path.join(tempfile.mkdtemp(prefix="wolens-test-"), "ingest")
    for _ in range(2):
        out = ingest.ingest_feed(landed, target)
        got = {r.work_order_id: (r.line_no, r.priority) for r in out.collect()}
        assert got == {"WO-1": (2, "Low"), "WO-2": (4, "High")}
        quarantined = versioned.read_current(spark, f"{target}/quarantine")
        assert [(r.line_no, r.line) for r in quarantined.collect()] == [(3, "WO-5,PROP-1")]
        quality = {(r.stage, r.metric): r.value for r in versioned.read_current(spark, f"{target}/quality").collect()}
        assert quality[("parsed", "rows")] == 3 and quality[("processed", "rows")] == 2
        assert quality[("parsed", "duplicate_work_order_ids")] == 1 and quality[("processed", "duplicate_work_order_ids")] == 0
        assert versioned.read_current(spark, f"{target}/parsed").count() == 4
    assert versioned.published_versions(spark, f"{target}/processed") == ["v-00000001", "v-00000002"]
