"""DuckDB reference SQL for the landed-feed jobs: the same CSV rules stated with RE2 regexes."""

from __future__ import annotations

from pyspark.sql import types as T

from wolens.functions.text import WHITESPACE
from wolens.plans.sqlparts import clean_cte
from wolens.schema import WORK_ORDER_COLUMNS, WORK_ORDER_FIELDS
from wolens.sources.feed import HEADER

_WS = WHITESPACE.replace("'", "''")
_BOM = "﻿"
_CR = "\r"
_FIELD = '"(?:[^"]|"")*"|[^,"]*'


def _check(f: str, dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return "true"
    if isinstance(dtype, T.DateType):
        return f"(regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({f}, '%Y-%m-%d') IS NOT NULL)"
    if isinstance(dtype, T.LongType):
        return f"(regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS BIGINT) IS NOT NULL)"
    if isinstance(dtype, T.DoubleType):
        return (
            f"(lower({f}) = 'nan' OR (regexp_full_match({f}, '[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?') "
            f"AND TRY_CAST({f} AS DOUBLE) IS NOT NULL))"
        )
    if isinstance(dtype, T.BooleanType):
        return f"(lower({f}) IN ('true', 'false'))"
    raise TypeError(dtype)


def _typed(f: str, dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return f
    if isinstance(dtype, T.DateType):
        return f"CAST(try_strptime({f}, '%Y-%m-%d') AS DATE)"
    if isinstance(dtype, T.LongType):
        return f"TRY_CAST({f} AS BIGINT)"
    if isinstance(dtype, T.DoubleType):
        return f"CASE WHEN lower({f}) = 'nan' THEN NULL ELSE TRY_CAST({f} AS DOUBLE) END"
    if isinstance(dtype, T.BooleanType):
        return f"(lower({f}) = 'true')"
    raise TypeError(dtype)


def parsed_cte(source: str) -> str:
    """CTE ``parsed``: data lines of ``source`` split, checked and typed (``is_valid`` and 18 columns)."""
    checks = " AND ".join(f"(f[{i + 1}] = '' OR {_check(f'f[{i + 1}]', t)})" for i, (_, t) in enumerate(WORK_ORDER_FIELDS))
    typed = ",\n    ".join(
        f"CASE WHEN is_valid AND f[{i + 1}] <> '' THEN {_typed(f'f[{i + 1}]', t)} END AS {n}" for i, (n, t) in enumerate(WORK_ORDER_FIELDS)
    )
    return f"""
texts AS (
  SELECT file_name, line_no, landed_at, line,
    regexp_replace(regexp_replace(line, '^{_BOM}', ''), '{_CR}$', '') AS txt
  FROM {source}
),
split AS (
  SELECT *, CASE WHEN regexp_full_match(',' || txt, '(?s)(?:,(?:{_FIELD}))+')
    THEN list_transform(regexp_extract_all(',' || txt, '(?s),({_FIELD})', 1),
      lambda x: CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END)
    END AS f
  FROM texts WHERE line_no > 1 AND trim(txt, '{_WS}') <> ''
),
checked AS (
  SELECT *, coalesce(len(f) = 18 AND {checks}, false) AS is_valid FROM split
),
parsed AS (
  SELECT file_name, line_no, landed_at, line, is_valid,
    {typed}
  FROM checked
)"""


FIRST_LANDINGS_CTE = """
first_landings AS (
  SELECT DISTINCT ON (file_name, landed_at, line_no) w.*
  FROM work_order_feed w
  WHERE landed_at = (SELECT min(landed_at) FROM work_order_feed v WHERE v.file_name = w.file_name)
)"""

_COLS = ", ".join(WORK_ORDER_COLUMNS)

CSV_READ_TYPED_SQL = f"WITH {parsed_cte('work_order_feed')} SELECT file_name, line_no, landed_at, is_valid, {_COLS} FROM parsed"

FEED_QUARANTINE_SQL = (
    f"WITH {FIRST_LANDINGS_CTE}, {parsed_cte('first_landings')} "
    "SELECT file_name, line_no, landed_at, line FROM parsed WHERE NOT is_valid"
)

FEED_FILE_AUDIT_SQL = f"""
WITH {FIRST_LANDINGS_CTE}, {parsed_cte('first_landings')},
d AS (SELECT file_name, count(DISTINCT landed_at) AS deliveries, min(landed_at) AS first_landed_at FROM work_order_feed GROUP BY file_name),
h AS (SELECT file_name, bool_or(regexp_replace(regexp_replace(line, '^{_BOM}', ''), '{_CR}$', '') = '{HEADER}') AS header_ok
      FROM first_landings WHERE line_no = 1 GROUP BY file_name),
c AS (SELECT file_name, count(*) AS data_lines, count_if(NOT is_valid) AS bad_lines FROM parsed GROUP BY file_name)
SELECT d.file_name, d.deliveries, d.first_landed_at, coalesce(h.header_ok, false) AS header_ok,
  CAST(coalesce(c.data_lines, 0) AS BIGINT) AS data_lines, CAST(coalesce(c.bad_lines, 0) AS BIGINT) AS bad_lines
FROM d LEFT JOIN h USING (file_name) LEFT JOIN c USING (file_name)
"""

INCREMENTAL_FEED_INGEST_SQL = (
    f"WITH {FIRST_LANDINGS_CTE}, {parsed_cte('first_landings')} "
    f"SELECT file_name, line_no, landed_at, {_COLS} FROM parsed WHERE is_valid"
)

RAW_TO_PROCESSED_SQL = (
    f"WITH {FIRST_LANDINGS_CTE}, {parsed_cte('first_landings')}, "
    "good AS (SELECT * FROM parsed WHERE is_valid), "
    + clean_cte("good", "landed_at, file_name, line_no", "file_name, line_no, landed_at")
    + f" SELECT {_COLS}, file_name, line_no FROM clean"
)


FEED_REPLAY_QUARANTINE_SQL = (
    f"WITH {FIRST_LANDINGS_CTE}, {parsed_cte('first_landings')}, "
    f"repaired AS (WITH {parsed_cte('work_order_repairs')} SELECT * FROM parsed WHERE is_valid), "
    "applied AS (SELECT r.* FROM repaired r WHERE EXISTS (SELECT 1 FROM parsed p WHERE NOT p.is_valid "
    "AND p.file_name = r.file_name AND p.line_no = r.line_no) "
    "QUALIFY row_number() OVER (PARTITION BY r.file_name, r.line_no ORDER BY r.landed_at) = 1), "
    "good AS (SELECT *, false AS replayed FROM parsed WHERE is_valid UNION ALL SELECT *, true FROM applied), "
    + clean_cte("good", "landed_at, file_name, line_no", "file_name, line_no, landed_at, replayed")
    + f" SELECT {_COLS}, file_name, line_no, landed_at, replayed FROM clean"
)
