"""Fault injection: damage a clean work-order table in known amounts to test cleaning jobs.

Per column, exactly ``max(1, floor(N * rate))`` distinct rows are picked (see
:func:`wolens.operators.sampling.pick_cutoffs`); the picks and the injected values depend
only on the seed and the data, never on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wolens import presets
from wolens.functions import round_half_even, uniform
from wolens.operators.sampling import pick_cutoffs, picked
from wolens.operators.sequence import number_by_uniform


def quota(n_rows: int, rate: float) -> int:
    """``max(1, floor(n_rows * rate))``."""
    return max(1, math.floor(n_rows * rate))


def _cutoffs(df: DataFrame, key: str, rates: Mapping[str, float], seed: int, purpose: str, n_rows: int):
    specs = {c: (uniform(seed, f"{purpose}:{c}", key), quota(n_rows, r)) for c, r in rates.items()}
    cuts = pick_cutoffs(df, key, specs, n_rows)
    return {c: picked(specs[c][0], key, cuts[c]) for c in rates}


def inject_nulls(df: DataFrame, rates: Mapping[str, float] | None = None, seed: int = 42, key: str = "row_id", n_rows: int | None = None) -> DataFrame:
    """Null exactly the quota of cells per column; other cells unchanged."""
    rates = presets.NULL_RATES if rates is None else rates
    n_rows = df.count() if n_rows is None else n_rows
    flags = _cutoffs(df, key, rates, seed, "null", n_rows)
    return df.withColumns({c: F.when(~flags[c], F.col(c)) for c in rates})


def inject_format_noise(df: DataFrame, rates: Mapping[str, float] | None = None, seed: int = 42, key: str = "row_id", n_rows: int | None = None) -> DataFrame:
    """Lower-case, upper-case or pad with one space each side (equal odds) the quota of labels per column."""
    rates = presets.FORMAT_NOISE_RATES if rates is None else rates
    n_rows = df.count() if n_rows is None else n_rows
    flags = _cutoffs(df, key, rates, seed, "format", n_rows)
    out = {}
    for c in rates:
        variant = F.floor(uniform(seed, f"format-variant:{c}", key) * 3)
        x = F.col(c)
        noisy = F.when(variant == 0, F.lower(x)).when(variant == 1, F.upper(x)).otherwise(F.concat(F.lit(" "), x, F.lit(" ")))
        out[c] = F.when(flags[c], noisy).otherwise(x)
    return df.withColumns(out)


def inject_outliers(df: DataFrame, specs: Mapping[str, tuple] | None = None, seed: int = 42, key: str = "row_id", n_rows: int | None = None) -> DataFrame:
    """Overwrite the quota of cells per column with ``sign * uniform(low, high)`` rounded to the given decimals."""
    specs = presets.OUTLIER_SPECS if specs is None else specs
    n_rows = df.count() if n_rows is None else n_rows
    flags = _cutoffs(df, key, {c: s[0] for c, s in specs.items()}, seed, "outlier", n_rows)
    out = {}
    for c, (_, lo, hi, dp, sign) in specs.items():
        u = uniform(seed, f"outlier-value:{c}", key)
        value = F.lit(float(sign)) * round_half_even(F.lit(float(lo)) + u * F.lit(float(hi - lo)), dp)
        out[c] = F.when(flags[c], value).otherwise(F.col(c))
    return df.withColumns(out)


def duplicate_count(n_rows: int, fraction: float) -> int:
    """``round(n_rows * fraction)`` with ties to even (100 rows at 0.5% give 0, 500 give 2)."""
    return round(n_rows * fraction)


def inject_duplicates(df: DataFrame, fraction: float = presets.DUPLICATE_FRACTION, seed: int = 42, key: str = "row_id", n_rows: int | None = None) -> DataFrame:
    """Append exact copies of ``round(N * fraction)`` distinct picked rows.

    A copy's key is the largest key plus its source's key offset, so copies get new, distinct
    keys above every input key without numbering them in one place.
    """
    n_rows = df.count() if n_rows is None else n_rows
    k = duplicate_count(n_rows, fraction)
    u = uniform(seed, "duplicate", key)
    cut = pick_cutoffs(df, key, {"duplicate": (u, k)}, n_rows)["duplicate"]
    bounds = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    copies = df.where(picked(u, key, cut)).withColumn(key, hi + (F.col(key) - lo) + 1)
    return df.unionByName(copies)


def perturb_labels(
    df: DataFrame,
    column: str = "priority",
    levels: Sequence[str] = presets.PRIORITY_LEVELS,
    rate: float = presets.LABEL_NOISE_RATE,
    seed: int = 42,
    key: str = "row_id",
    n_rows: int | None = None,
) -> DataFrame:
    """Move ``floor(N * rate)`` labels, picked among rows holding one of ``levels``, to a different level."""
    n_rows = df.count() if n_rows is None else n_rows
    k = math.floor(n_rows * rate)
    eligible = F.col(column).isin(list(levels))
    u = F.when(eligible, uniform(seed, f"relabel:{column}", key))
    cut = pick_cutoffs(df, key, {"relabel": (u, k)}, n_rows)["relabel"]
    flag = F.coalesce(picked(u, key, cut), F.lit(False))
    arr = F.array(*[F.lit(x) for x in levels])
    current = F.array_position(arr, F.col(column)) - 1
    step = F.floor(uniform(seed, f"relabel-step:{column}", key) * (len(levels) - 1)) + 1
    moved = F.get(arr, F.pmod(current + step, F.lit(len(levels))).cast("int"))
    return df.withColumn(column, F.when(flag, moved).otherwise(F.col(column)))


def inject_quality_issues(clean: DataFrame, seed: int = 42, key: str = "row_id") -> DataFrame:
    """Nulls, format noise, outliers (after the nulls), duplicate rows, then a permutation with
    the key renumbered 1 to N plus copies. Duplicates copy the injected defects."""
    n_rows = clean.count()
    out = inject_nulls(clean, seed=seed, key=key, n_rows=n_rows)
    out = inject_format_noise(out, seed=seed, key=key, n_rows=n_rows)
    out = inject_outliers(out, seed=seed, key=key, n_rows=n_rows)
    out = inject_duplicates(out, seed=seed, key=key, n_rows=n_rows)
    permuted = number_by_uniform(out.withColumn("__u", uniform(seed, "permute", key)), "__u", key, "__position")
    return permuted.withColumn(key, F.col("__position")).drop("__u", "__position").select(*clean.columns)
