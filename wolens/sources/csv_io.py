"""Headed CSV folders that read back exactly what was written.

Spark's CSV writer trims white space and its reader misreads doubled quotes by default;
these options keep padding, quotes, commas and line breaks inside text, write null as an
empty field and keep timestamps to the microsecond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# A file whose text may hold line breaks is read by one task, so no file may grow with the table.
ROWS_PER_FILE = 200_000

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def csv_write(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a folder of headed CSV part files of ``ROWS_PER_FILE`` rows at most, replacing what the folder held."""
    df.write.mode(mode).options(**_COMMON, nullValue="", emptyValue='""', quoteAll="false", maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def csv_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder with a declared schema; an empty field is null."""
    return (
        spark.read.options(**_COMMON, multiLine="true", mode="FAILFAST", nanValue="NaN", emptyValue=None)
        .schema(schema)
        .csv(path)
    )
