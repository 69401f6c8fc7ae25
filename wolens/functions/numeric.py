"""Numeric expressions: NaN handling, exact half-to-even rounding and clipping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values pass unchanged."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def round_half_even(c: str | Column, decimals: int) -> Column:
    """Scale, round half to even, scale back (the rounding of NumPy and pandas)."""
    scale = float(10**decimals)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def snap_round_half_even(c: str | Column, decimals: int) -> Column:
    """Round half to even after snapping to 10^-(decimals + 4).

    Sums and means reach the same value along different addition orders only up to the
    last bits; snapping first makes a true tie round the same way on every engine.
    """
    snapped = F.rint(_col(c) * F.lit(float(10 ** (decimals + 4)))) / F.lit(1e4)
    return F.rint(snapped) / F.lit(float(10**decimals))


def clip(c: str | Column, low: float | None = None, high: float | None = None) -> Column:
    """Clip to [low, high]; null stays null (unlike ``greatest``/``least`` alone, which skip nulls)."""
    x = _col(c)
    out = x
    if low is not None:
        out = F.greatest(out, F.lit(float(low)))
    if high is not None:
        out = F.least(out, F.lit(float(high)))
    return F.when(x.isNotNull(), out)
