"""Rule-based scores of clean work orders.

Every score is a closed-form column expression over lookups of literal dictionaries, so it
runs inside whole-stage code generation. A label missing from a lookup, or a null input,
gives a null score. Values are passed unrounded between formulas; only outputs are rounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wolens import presets
from wolens.functions import lookup, round_half_even, snap_round_half_even
from wolens.operators.quantiles import column_percentiles


def _flag(c: Column) -> Column:
    return c.cast("double")


def _is(col: str, value: str) -> Column:
    return _flag(F.col(col) == F.lit(value))


def pm_overdue_estimate() -> Column:
    """``max(0, days_since_last_service - interval[criticality])``."""
    interval = lookup("asset_criticality", presets.PM_INTERVAL_DAYS, presets.PM_INTERVAL_DEFAULT)
    days = F.col("days_since_last_service")
    return F.when(days.isNotNull(), F.greatest(F.lit(0.0), days - interval))


def expected_failures() -> Column:
    """``clip(rate[condition] + clip(age / 20, 0, 1.8), 0.05, 5)``: the expected failures of the prior year."""
    r = lookup("asset_condition", presets.FAILURE_RATE_CONDITION)
    age = F.col("asset_age_years")
    age_term = F.least(F.lit(1.8), F.greatest(F.lit(0.0), age / F.lit(20.0)))
    value = F.least(F.lit(5.0), F.greatest(F.lit(0.05), r + age_term))
    return F.when(r.isNotNull() & age.isNotNull(), value)


def occupancy_impact_score() -> Column:
    """``0.7 * [corrective] + k[criticality] + 0.1 * failures``."""
    k = lookup("asset_criticality", presets.OCCUPANCY_CRITICALITY)
    return F.lit(0.7) * _is("maintenance_type", "Corrective") + k + F.lit(0.1) * F.col("previous_failures_12m")


def bands(x: Column, cuts: Sequence[float], labels: Sequence[str]) -> Column:
    """The first label whose cut the value is strictly below, else the last; null gives null."""
    expr: Column = F.lit(labels[-1])
    for cut, label in reversed(list(zip(cuts, labels))):
        expr = F.when(x < F.lit(float(cut)), F.lit(label)).otherwise(expr)
    return F.when(x.isNotNull(), expr)


def occupancy_band(score: Column) -> Column:
    return bands(score, presets.OCCUPANCY_BAND_CUTS, presets.OCCUPANCY_BAND_LABELS)


def safety_probability() -> Column:
    """``clip(s[type] + c[criticality] + 0.02 * [corrective], 0.01, 0.55)``."""
    s = lookup("asset_type", presets.SAFETY_ASSET_TYPE)
    c = lookup("asset_criticality", presets.SAFETY_CRITICALITY)
    raw = s + c + F.lit(0.02) * _is("maintenance_type", "Corrective")
    return F.when(raw.isNotNull(), F.least(F.lit(0.55), F.greatest(F.lit(0.01), raw)))


def repair_cost_estimate() -> Column:
    """``clip(b[type] * c[condition] * m[maintenance] * (1 + 0.08 * failures), 40, 25000)``, 2 dp."""
    b = lookup("asset_type", presets.COST_ASSET_TYPE)
    c = lookup("asset_condition", presets.COST_CONDITION)
    m = lookup("maintenance_type", presets.COST_MAINTENANCE, presets.COST_MAINTENANCE_DEFAULT)
    raw = b * c * m * (F.lit(1.0) + F.lit(0.08) * F.col("previous_failures_12m"))
    value = F.least(F.lit(25000.0), F.greatest(F.lit(40.0), raw))
    return F.when(raw.isNotNull(), snap_round_half_even(value, 2))


def resolution_estimate() -> Column:
    """``clip(11 * (1 + x[condition] + 0.12 * failures + ln(1 + cost) / 9) * p[priority], 0.5, 240)``, 1 dp."""
    x = lookup("asset_condition", presets.RESOLUTION_COMPLEXITY)
    p = lookup("priority", presets.RESOLUTION_RESPONSE)
    inner = F.lit(1.0) + x + F.lit(0.12) * F.col("previous_failures_12m") + F.log1p("estimated_repair_cost") / F.lit(9.0)
    raw = F.lit(presets.RESOLUTION_BASE_HOURS) * inner * p
    value = F.least(F.lit(240.0), F.greatest(F.lit(0.5), raw))
    return F.when(raw.isNotNull(), round_half_even(value, 1))


def urgency_score() -> Column:
    """The rule-based urgency of a work order; it feeds the quantile priority labels."""
    o = lookup("occupancy_impact", presets.URGENCY_OCCUPANCY)
    k = lookup("asset_criticality", presets.URGENCY_CRITICALITY)
    c = lookup("asset_condition", presets.URGENCY_CONDITION)
    m = lookup("maintenance_type", presets.URGENCY_MAINTENANCE, presets.URGENCY_MAINTENANCE_DEFAULT)
    failures = F.least(F.col("previous_failures_12m"), F.lit(5)).cast("double")
    overdue = F.least(F.col("pm_overdue_days"), F.lit(240.0))
    return (
        F.lit(2.3) * _flag(F.col("safety_related"))
        + o
        + k
        + c
        + F.lit(0.16) * failures
        + F.lit(0.55) * overdue / F.lit(240.0)
        + m
    )


def quantile_labels(
    df: DataFrame,
    score: str,
    probs: Sequence[float] = presets.PRIORITY_QUANTILES,
    labels: Sequence[str] = presets.PRIORITY_LEVELS,
    out: str = "label",
) -> DataFrame:
    """Cut a score at its own quantiles (linear interpolation) into ordered labels; a value equal
    to a cut takes the lower label, a null score a null label.

    The cuts are exact percentiles of the score's value histogram, attached as a scalar subquery.
    """
    cuts = column_percentiles(df, [score], [float(p) for p in probs]).getField(score)
    x = F.col(score)
    expr: Column = F.lit(labels[-1])
    for i in reversed(range(len(probs))):
        expr = F.when(x <= cuts[i], F.lit(labels[i])).otherwise(expr)
    return df.withColumn(out, F.when(x.isNotNull(), expr))


def score_and_label(clean: DataFrame) -> DataFrame:
    """Urgency score of every clean work order and its quantile priority label."""
    scored = clean.withColumn("urgency_score", urgency_score())
    return quantile_labels(scored, "urgency_score", out="rule_priority")


def confusion_matrix(
    df: DataFrame, actual: str, predicted: str, levels: Sequence[str] = presets.PRIORITY_LEVELS,
    actual_out: str = "recorded_priority", predicted_out: str = "rule_priority",
) -> DataFrame:
    """Counts for every (actual, predicted) pair of the levels, zeros included, in level order."""
    spark = df.sparkSession
    grid = spark.createDataFrame(
        [(i * len(levels) + j, a, p) for i, a in enumerate(levels) for j, p in enumerate(levels)],
        f"__pos int, {actual_out} string, {predicted_out} string",
    )
    lv = list(levels)
    counts = (
        df.where(F.col(actual).isin(lv) & F.col(predicted).isin(lv))
        .groupBy(F.col(actual).alias(actual_out), F.col(predicted).alias(predicted_out))
        .agg(F.count("*").alias("work_orders"))
    )
    return (
        grid.join(F.broadcast(counts), [actual_out, predicted_out], "left")
        .select(actual_out, predicted_out, F.coalesce("work_orders", F.lit(0)).cast("bigint").alias("work_orders"), "__pos")
        .orderBy("__pos")
        .drop("__pos")
    )
