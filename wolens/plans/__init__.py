"""Jobs over whole tables: each function takes ``(spark, root)``, reads the tables it needs
from the parquet folder ``root`` and returns the result DataFrame.

Reference SQL constants (DuckDB dialect, tables registered as views under their names) sit
beside the jobs they state; the test suite compares both.
"""
