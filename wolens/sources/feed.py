"""Landed CSV export lines: splitting, typing, quarantine and per-file audit.

Export files arrive as rows of ``(file_name, line_no, line, landed_at)``. A line is split into
fields with the CSV rules of the exports (comma separated; a field holding a comma, quote or
line break is quoted, quotes doubled) by one regular expression evaluated in the JVM, and
each field is checked and cast with built-in expressions, so parsing stays in whole-stage
code generation and scales with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wolens.functions import strip_whitespace
from wolens.schema import WORK_ORDER_COLUMNS, WORK_ORDER_FIELDS

HEADER = ",".join(WORK_ORDER_COLUMNS)

# One CSV field after its leading comma: a quoted field with doubled quotes, or unquoted text
# without commas or quotes. Possessive quantifiers keep long fields from backtracking.
_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
_FIELD_AFTER_COMMA = f",({_FIELD})"
_WELL_FORMED = f"^(?:,(?:{_FIELD}))++$"

# \z, not $: that also matches before a line break at the end of a quoted field.
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_NAN = r"^(?i)nan\z"
_BOOLEAN = r"^(?i)(?:true|false)\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def line_text(line: str | Column = "line") -> Column:
    """The line without one leading byte-order mark and one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "\\A\ufeff", ""), "\r\\z", "")


def is_blank(text: Column) -> Column:
    return strip_whitespace(text) == F.lit("")


def split_fields(text: Column) -> Column:
    """CSV fields of a line, quotes removed and doubled quotes undone; null when the quoting is malformed."""
    prefixed = F.concat(F.lit(","), text)
    raw = F.regexp_extract_all(prefixed, F.lit(_FIELD_AFTER_COMMA), F.lit(1))
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'), F.regexp_replace(F.substring(f, 2, 1 << 30).substr(F.lit(1), F.length(f) - 2), '""', '"')
        ).otherwise(f),
    )
    return F.when(prefixed.rlike(_WELL_FORMED), unquoted)


def _parses(field: Column, dtype: T.DataType) -> Column:
    """Whether a non-empty field parses as the column type."""
    if isinstance(dtype, T.StringType):
        return F.lit(True)
    if isinstance(dtype, T.DateType):
        return field.rlike(_DATE) & F.try_to_date(field, "yyyy-MM-dd").isNotNull()
    if isinstance(dtype, T.LongType):
        return field.rlike(_INTEGER) & field.try_cast("bigint").isNotNull()
    if isinstance(dtype, T.DoubleType):
        return field.rlike(_NAN) | (field.rlike(_DECIMAL) & (F.abs(field.try_cast("double")) < float("inf")))
    if isinstance(dtype, T.BooleanType):
        return field.rlike(_BOOLEAN)
    raise TypeError(f"unsupported column type {dtype}")


def _typed(field: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return field
    if isinstance(dtype, T.DateType):
        return F.try_to_date(field, "yyyy-MM-dd")
    if isinstance(dtype, T.LongType):
        return field.try_cast("bigint")
    if isinstance(dtype, T.DoubleType):
        return F.when(~field.rlike(_NAN), field.try_cast("double"))
    if isinstance(dtype, T.BooleanType):
        return F.lower(field) == F.lit("true")
    raise TypeError(f"unsupported column type {dtype}")


def parse_lines(feed: DataFrame) -> DataFrame:
    """Split and type every data line (line_no above 1, not blank).

    Adds ``is_valid`` and the 18 typed work-order columns. A line is valid when it has
    exactly 18 fields and each non-empty field parses as its column type (an existing
    YYYY-MM-DD date, an integer, a decimal number or NaN, True/False in any case). On a
    valid line an empty field is null and text keeps its exact form; on an invalid line
    every work-order column is null.
    """
    text = line_text("line")
    staged = feed.withColumn("__text", text).where((F.col("line_no") > 1) & ~is_blank(F.col("__text")))
    staged = staged.withColumn("__fields", split_fields(F.col("__text")))
    n = len(WORK_ORDER_FIELDS)
    checks = [
        F.coalesce(F.get("__fields", i) == F.lit(""), F.lit(False)) | _parses(F.get("__fields", i), dtype)
        for i, (_, dtype) in enumerate(WORK_ORDER_FIELDS)
    ]
    valid = F.coalesce(F.size("__fields") == n, F.lit(False))
    for c in checks:
        valid = valid & F.coalesce(c, F.lit(False))
    staged = staged.withColumn("is_valid", valid)
    typed = {}
    for i, (name, dtype) in enumerate(WORK_ORDER_FIELDS):
        field = F.get("__fields", i)
        typed[name] = F.when(F.col("is_valid") & (field != F.lit("")), _typed(field, dtype)).cast(dtype)
    return staged.withColumns(typed).drop("__text", "__fields")


def earliest_deliveries(feed: DataFrame) -> DataFrame:
    """Each file at its earliest landing only, with whole repeated rows counted once.

    The first landing per file is a small aggregate (one row per file) joined back, with the
    lines of very large files joined map-side; copies are removed by a shuffle on
    (file_name, landed_at, line_no), which is nearly unique.
    """
    from wolens.operators.assets import skew_safe_left_join

    first = feed.groupBy("file_name").agg(F.min("landed_at").alias("__first")).withColumnRenamed("file_name", "__file")
    kept = skew_safe_left_join(feed, first, "file_name", "__file").where(F.col("landed_at") == F.col("__first"))
    return kept.drop("__file", "__first").dropDuplicates(["file_name", "landed_at", "line_no"])


def quarantine(feed: DataFrame) -> DataFrame:
    """Data lines of each file's first landing that fail the schema, with their stored text."""
    parsed = parse_lines(earliest_deliveries(feed))
    return parsed.where(~F.col("is_valid")).select("file_name", "line_no", "landed_at", "line")


def file_audit(feed: DataFrame) -> DataFrame:
    """Per file: deliveries, first landing, and for that landing the header check, data lines and bad lines."""
    deliveries = feed.groupBy("file_name").agg(
        F.count_distinct("landed_at").alias("deliveries"), F.min("landed_at").alias("first_landed_at")
    )
    first = earliest_deliveries(feed)
    text = line_text("line")
    header = first.where(F.col("line_no") == 1).groupBy("file_name").agg(F.max(text == F.lit(HEADER)).alias("header_ok"))
    data = parse_lines(first).groupBy("file_name").agg(
        F.count("*").alias("data_lines"), F.count_if(~F.col("is_valid")).alias("bad_lines")
    )
    out = deliveries.join(header, "file_name", "left").join(data, "file_name", "left")
    return out.select(
        "file_name",
        "deliveries",
        "first_landed_at",
        F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
    )


def good_rows(feed: DataFrame) -> DataFrame:
    """Typed rows of the valid data lines of each file's first landing."""
    parsed = parse_lines(earliest_deliveries(feed))
    return parsed.where(F.col("is_valid")).select("file_name", "line_no", "landed_at", *WORK_ORDER_COLUMNS)
