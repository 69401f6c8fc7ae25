"""An append-only table written once per micro-batch.

Batch ``b`` is stored under ``batch=<b>/attempt-<id>`` and counts once Spark's job commit has
written its ``_SUCCESS`` marker. A batch that already has a committed attempt is skipped, so
when a stream restarts and replays its last batch, nothing is written twice; an attempt that
died half-way has no marker and is ignored by readers. Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_SUCCESS"


class BatchLedger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _committed_attempt(self, batch_dir) -> str | None:
        if not self._fs.exists(batch_dir):
            return None
        for status in sorted(self._fs.listStatus(batch_dir), key=lambda s: s.getPath().getName()):
            if status.isDirectory() and self._fs.exists(self._path(status.getPath(), _MARKER)):
                return status.getPath().toString()
        return None

    def committed_batches(self) -> dict[int, str]:
        """Batch id -> folder of its committed attempt."""
        root = self._path(self.root)
        if not self._fs.exists(root):
            return {}
        out = {}
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("batch="):
                attempt = self._committed_attempt(status.getPath())
                if attempt is not None:
                    out[int(name.split("=", 1)[1])] = attempt
        return out

    def has(self, batch_id: int) -> bool:
        return self._committed_attempt(self._path(f"{self.root}/batch={batch_id:012d}")) is not None

    def write(self, batch_id: int, df: DataFrame) -> bool:
        """Store ``df`` as batch ``batch_id`` unless that batch is already committed."""
        if self.has(batch_id):
            return False
        df.write.mode("errorifexists").parquet(f"{self.root}/batch={batch_id:012d}/attempt-{uuid.uuid4().hex}")
        return True

    def read(self, schema, before: int | None = None) -> DataFrame:
        """All committed rows (of batches before ``before`` when given)."""
        batches = self.committed_batches()
        paths = [p for b, p in sorted(batches.items()) if before is None or b < before]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_batch(self, batch_id: int, schema) -> DataFrame | None:
        """Rows of one committed batch, or None when it is not committed."""
        attempt = self._committed_attempt(self._path(f"{self.root}/batch={batch_id:012d}"))
        return None if attempt is None else self.spark.read.schema(schema).parquet(attempt)

    def latest(self, schema, before: int | None = None) -> DataFrame | None:
        """Rows of the newest committed batch (before ``before`` when given), or None."""
        batches = {b: p for b, p in self.committed_batches().items() if before is None or b < before}
        if not batches:
            return None
        return self.spark.read.schema(schema).parquet(batches[max(batches)])
