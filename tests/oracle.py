"""Comparing a Spark result with DuckDB running reference SQL over the same parquet tables."""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

import duckdb
import pandas as pd

TABLES = ["work_order_rows", "asset_register", "work_order_feed", "work_order_repairs"]


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(root: str, sql: str) -> "Expected":
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return Expected(names, cur.fetchall())


class Expected:
    """Rows from DuckDB kept as Python values, so null and NaN stay distinct."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if hasattr(v, "isoformat"):
        try:
            if getattr(v, "tzinfo", None) is not None:
                v = v.tz_convert(None) if hasattr(v, "tz_convert") else v.replace(tzinfo=None)
        except (TypeError, AttributeError):
            pass
        return str(pd.Timestamp(v))
    if isinstance(v, (bool,)):
        return bool(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float):
            return round(v, 9)
    return v


def rows_of(expected: "Expected") -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in expected.rows]


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(_norm(v) for v in r))
    return out


def assert_same(spark_df, expected: "Expected", ordered: bool = False, columns: Sequence[str] | None = None):
    got_cols = spark_df.columns
    if columns is not None:
        assert list(got_cols) == list(columns), (got_cols, columns)
    assert list(expected.columns) == list(got_cols), (list(expected.columns), got_cols)
    got = spark_rows(spark_df)
    exp = rows_of(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got = sorted(got, key=repr)
        exp = sorted(exp, key=repr)
    bad = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
