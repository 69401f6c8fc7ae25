"""Intermediate tables written once to the shared work area."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wolens.session import new_work_area


def write_once(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work area and read it back.

    For rows that several steps read. Unlike a cached table, nothing stays in the session: a later call
    sees new input files, and a lost executor costs no earlier step.
    """
    path = new_work_area(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
