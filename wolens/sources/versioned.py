"""A table stored as numbered, immutable versions.

Every write goes to a new version folder ``v-00000001``, ``v-00000002``, ... A version counts
as published only once Spark's job commit has written its ``_SUCCESS`` marker, and readers
take the highest published version, so they see either the old table or the new one, never
a partial write. Nothing is ever overwritten in place. File-system calls go through Hadoop's
FileSystem API, so the same code works on local disks and shared cluster storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v-"
_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def published_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the committed version folders, oldest first."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), _MARKER)):
                names.append(name)
    return sorted(names)


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = published_versions(spark, root)
    return versions[-1] if versions else None


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest published version, or None when nothing is stored."""
    version = current_version(spark, root)
    return None if version is None else spark.read.parquet(f"{root}/{version}")


def write_new_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version; it becomes current when its commit completes."""
    spark = df.sparkSession
    fs, p, jvm = _fs(spark, root)
    taken = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    numbers = [int(n[len(_PREFIX):]) for n in taken if n.startswith(_PREFIX) and n[len(_PREFIX):].isdigit()]
    version = f"{_PREFIX}{(max(numbers) + 1) if numbers else 1:08d}"
    df.write.mode("errorifexists").parquet(f"{root}/{version}")
    return version
