"""Reproducible per-row uniform numbers.

A row's number depends only on the seed, a tag naming the purpose and the row's key, so
results never depend on how the data is partitioned or in which order tasks run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def uniform(seed: int, tag: str, *keys: str | Column) -> Column:
    """A number in [0, 1) from a 64-bit hash of (seed, tag, keys)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)
