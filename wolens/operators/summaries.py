"""Summaries of clean work orders: per-priority and per-asset-type tables and chart data.

Each summary is one grouped aggregate (partial aggregation before the exchange, so a hot
group never lands whole in one task). Fixed domains such as the four priority levels are
completed from a literal list, never from the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wolens import presets
from wolens.functions import round_half_even, snap_round_half_even
from wolens.operators.quantiles import column_percentiles, group_percentiles
from wolens.schema import NUMERIC_COLUMNS


def domain_frame(df: DataFrame, key: str, levels: Sequence[str]) -> DataFrame:
    """A small frame of the listed levels with their position, built in the session of ``df``."""
    spark = df.sparkSession
    return spark.createDataFrame([(i, lvl) for i, lvl in enumerate(levels)], f"__pos int, {key} string")


def complete_domain(summary: DataFrame, key: str, levels: Sequence[str], fill: dict | None = None) -> DataFrame:
    """One row per listed level, in list order; absent levels added, unlisted ones dropped."""
    dom = domain_frame(summary, key, levels)
    out = dom.join(F.broadcast(summary.where(F.col(key).isin(list(levels)))), key, "left")
    if fill:
        out = out.fillna(fill)
    return out.orderBy("__pos").drop("__pos")


def priority_summary(df: DataFrame, levels: Sequence[str] = presets.PRIORITY_LEVELS) -> DataFrame:
    """Count and percentage per priority level; the denominator counts every non-null label."""
    counts = df.where(F.col("priority").isNotNull()).groupBy("priority").agg(F.count("*").alias("count"))
    total = df.agg(F.count("priority").alias("t")).select("t").scalar()
    pct = F.when(total > 0, round_half_even(F.col("count") * F.lit(100.0) / total, 2))
    out = complete_domain(counts, "priority", levels, {"count": 0})
    return out.select("priority", F.col("count").cast("bigint").alias("count"), pct.alias("percentage"))


def priority_operational_summary(
    df: DataFrame, levels: Sequence[str] = presets.PRIORITY_LEVELS, null_safety_is_true: bool = True
) -> DataFrame:
    """Per priority level: volume, mean failures and overdue days, median cost and hours, safety share.

    All values are rounded half to even at 2 decimals; an absent level is all null.
    """
    safety = F.col("safety_related")
    if null_safety_is_true:
        safety = F.coalesce(safety, F.lit(True))
    rows = df.where(F.col("priority").isin(list(levels)))
    medians = group_percentiles(rows, "priority", {"median_repair_cost": "estimated_repair_cost", "median_resolution_hours": "resolution_hours"})
    agg = (
        rows.groupBy("priority")
        .agg(
            F.count("work_order_id").alias("work_orders"),
            F.avg("previous_failures_12m").alias("avg_previous_failures"),
            F.avg("pm_overdue_days").alias("avg_pm_overdue_days"),
            F.avg(safety.cast("int")).alias("safety_share"),
        )
        .join(medians, "priority")
        .select(
            "priority",
            "work_orders",
            snap_round_half_even("avg_previous_failures", 2).alias("avg_previous_failures"),
            snap_round_half_even("avg_pm_overdue_days", 2).alias("avg_pm_overdue_days"),
            round_half_even("median_repair_cost", 2).alias("median_repair_cost"),
            round_half_even("median_resolution_hours", 2).alias("median_resolution_hours"),
            snap_round_half_even(F.col("safety_share") * 100.0, 2).alias("safety_related_pct"),
        )
    )
    return complete_domain(agg, "priority", levels)


def asset_type_summary(df: DataFrame) -> DataFrame:
    """Per non-null asset type: volume, mean age and failures, median cost and hours; busiest first."""
    rows = df.where(F.col("asset_type").isNotNull())
    medians = group_percentiles(rows, "asset_type", {"cost": "estimated_repair_cost", "hours": "resolution_hours"})
    return (
        rows.groupBy("asset_type")
        .agg(
            F.count("work_order_id").alias("work_orders"),
            snap_round_half_even(F.avg("asset_age_years"), 2).alias("avg_asset_age_years"),
            snap_round_half_even(F.avg("previous_failures_12m"), 2).alias("avg_previous_failures"),
        )
        .join(medians, "asset_type")
        .withColumns({"median_repair_cost": round_half_even("cost", 2), "median_resolution_hours": round_half_even("hours", 2)})
        .drop("cost", "hours")
        .orderBy(F.desc("work_orders"), "asset_type")
    )


def mean_failures_by_priority(df: DataFrame, levels: Sequence[str] = presets.PRIORITY_LEVELS) -> DataFrame:
    """Chart data: unrounded mean previous failures per level, in domain order."""
    agg = (
        df.where(F.col("priority").isin(list(levels)))
        .groupBy("priority")
        .agg(F.avg("previous_failures_12m").alias("mean_previous_failures"))
    )
    return complete_domain(agg, "priority", levels)


def median_cost_by_asset_type(df: DataFrame) -> DataFrame:
    """Chart data: unrounded median repair cost per non-null asset type, highest first."""
    medians = group_percentiles(df.where(F.col("asset_type").isNotNull()), "asset_type", {"median_repair_cost": "estimated_repair_cost"})
    return medians.orderBy(F.desc_nulls_last("median_repair_cost"), "asset_type")


def resolution_box_stats(
    df: DataFrame, value: str = "resolution_hours", levels: Sequence[str] = presets.PRIORITY_LEVELS, whisker: float = 1.5
) -> DataFrame:
    """Chart data: quartiles and whiskers per level.

    Whiskers are the furthest data points within ``whisker`` IQRs of the box, never inside it;
    values beyond them still count toward the quartiles. Two grouped passes: quartiles, then
    the whisker extremes against the broadcast per-level quartiles (one row per level).
    """
    rows = df.where(F.col("priority").isin(list(levels)) & F.col(value).isNotNull()).select("priority", value)
    quart = group_percentiles(rows, "priority", {"__q": value}, [0.25, 0.5, 0.75])
    quart = quart.select(
        "priority", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - F.lit(whisker) * iqr
    hi_fence = F.col("q3") + F.lit(whisker) * iqr
    x = F.col(value)
    whiskers = (
        rows.join(F.broadcast(quart), "priority")
        .groupBy("priority", "q1", "median", "q3")
        .agg(
            F.least(F.min(F.when(x >= lo_fence, x)), F.first("q1")).alias("lower_whisker"),
            F.greatest(F.max(F.when(x <= hi_fence, x)), F.first("q3")).alias("upper_whisker"),
        )
    )
    out = complete_domain(whiskers, "priority", levels)
    return out.select("priority", "lower_whisker", "q1", "median", "q3", "upper_whisker")


STATISTICS = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]


def describe_numeric(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each column, rounded half to even at 2 dp.

    One aggregate computes the other statistics of every column, a value histogram the quartiles; the
    result is turned into eight rows.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}|count"),
            F.avg(x).alias(f"{c}|mean"),
            F.stddev_samp(x).alias(f"{c}|std"),
            F.min(x).alias(f"{c}|min"),
            F.max(x).alias(f"{c}|max"),
        ]
    stats = df.agg(*aggs).withColumn("quartiles", column_percentiles(df, columns, [0.25, 0.5, 0.75]))

    def value(c: str, stat: str) -> Column:
        def ref(name: str) -> Column:
            return F.col(f"`{c}|{name}`")

        if stat == "count":
            return ref("count").cast("double")
        if stat in ("mean", "std"):
            return snap_round_half_even(ref(stat), 2)
        if stat in ("min", "max"):
            return round_half_even(ref(stat), 2)
        idx = {"25%": 0, "50%": 1, "75%": 2}[stat]
        return snap_round_half_even(F.col("quartiles").getField(c)[idx], 2)

    rows = F.array(
        *[
            F.struct(F.lit(i).alias("__pos"), F.lit(s).alias("statistic"), *[value(c, s).alias(c) for c in columns])
            for i, s in enumerate(STATISTICS)
        ]
    )
    return stats.select(F.inline(rows)).orderBy("__pos").drop("__pos")


def occupancy_level_counts(df: DataFrame, levels: Sequence[str] = presets.OCCUPANCY_LEVELS) -> DataFrame:
    """Work orders per occupancy-impact level, all four levels in domain order (0 when absent)."""
    counts = df.where(F.col("occupancy_impact").isin(list(levels))).groupBy("occupancy_impact").agg(
        F.count("*").alias("work_orders")
    )
    out = complete_domain(counts, "occupancy_impact", levels, {"work_orders": 0})
    return out.select("occupancy_impact", F.col("work_orders").cast("bigint").alias("work_orders"))


def priority_mix(df: DataFrame, by: str | Column, name: str, levels: Sequence[str] = presets.PRIORITY_LEVELS) -> DataFrame:
    """Count and share of every priority level within each group, all levels listed per group.

    Shares use the group's rows with any non-null priority as denominator; null when that is 0.
    One grouped pass gives per-(group, priority) counts; the level grid is expanded per group
    from a literal array, not by a join.
    """
    key = F.col(by) if isinstance(by, str) else by
    per = df.groupBy(key.alias(name), "priority").agg(F.count("*").alias("n"))
    groups = per.groupBy(name).agg(F.sum(F.when(F.col("priority").isNotNull(), F.col("n")).otherwise(0)).alias("denominator"))
    grid = groups.select(name, "denominator", F.explode(F.array(*[F.lit(x) for x in levels])).alias("priority"))
    listed = per.where(F.col("priority").isin(list(levels)))
    out = grid.join(listed, [name, "priority"], "left").withColumn("work_orders", F.coalesce("n", F.lit(0)).cast("bigint"))
    pct = F.when(F.col("denominator") > 0, round_half_even(F.col("work_orders") * F.lit(100.0) / F.col("denominator"), 2))
    order = F.array_position(F.array(*[F.lit(x) for x in levels]), F.col("priority"))
    return out.select(name, "priority", "work_orders", pct.alias("percentage")).orderBy(name, order)


def property_priority_mix(df: DataFrame, levels: Sequence[str] = presets.PRIORITY_LEVELS) -> DataFrame:
    """Each property's count and share of every priority level, all levels listed per property."""
    return priority_mix(df, "property_id", "property_id", levels)


def monthly_priority_mix(df: DataFrame, levels: Sequence[str] = presets.PRIORITY_LEVELS) -> DataFrame:
    """Each creation month's count and share of every priority level, to follow triage load over time."""
    return priority_mix(df, F.trunc("created_date", "month"), "created_month", levels)


def asset_reliability_profile(df: DataFrame) -> DataFrame:
    """Per asset: volume, corrective and safety-related counts, median and total cost, first and last day.

    Rows are first summed up per (asset, cost), which spreads the busiest asset over all tasks by
    its costs; the exact median then takes one count per distinct cost.
    """
    per_cost = df.groupBy("asset_id", "estimated_repair_cost").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("maintenance_type") == "Corrective").alias("corrective"),
        F.count_if(F.col("safety_related")).alias("safety"),
        F.sum("estimated_repair_cost").alias("cost"),
        F.min("created_date").alias("first"),
        F.max("created_date").alias("last"),
    )
    return per_cost.groupBy("asset_id").agg(
        F.sum("n").alias("work_orders"),
        F.sum("corrective").alias("corrective_orders"),
        F.sum("safety").alias("safety_related_orders"),
        F.percentile("estimated_repair_cost", F.lit(0.5), F.col("n")).alias("median_repair_cost"),
        snap_round_half_even(F.sum("cost"), 2).alias("total_repair_cost"),
        F.min("first").alias("first_created"),
        F.max("last").alias("last_created"),
    )


def high_risk_work_orders(
    df: DataFrame, minimum_failures: int = presets.MIN_FAILURES, minimum_overdue_days: float = presets.MIN_OVERDUE_DAYS
) -> DataFrame:
    """Work orders with at least ``minimum_failures`` failures and ``minimum_overdue_days`` overdue days.

    Sorted by failures, then overdue days, both descending; ties keep load order.
    """
    cols = [
        "work_order_id",
        "asset_type",
        "asset_age_years",
        "asset_condition",
        "previous_failures_12m",
        "pm_overdue_days",
        "safety_related",
        "priority",
    ]
    return (
        df.where(
            (F.col("previous_failures_12m") >= minimum_failures)
            & ~F.isnan("pm_overdue_days")
            & (F.col("pm_overdue_days") >= minimum_overdue_days)
        )
        .orderBy(F.desc("previous_failures_12m"), F.desc("pm_overdue_days"), F.asc("row_id"))
        .select(*cols)
    )


def top_risk_work_orders(df: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of :func:`high_risk_work_orders` (a top-k, planned as a bounded per-task heap)."""
    return high_risk_work_orders(df).limit(k)


def head_preview(df: DataFrame, n: int = 5, order_by: str = "row_id") -> DataFrame:
    """The first ``n`` loaded rows, in load order."""
    return df.orderBy(order_by).limit(n)


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> DataFrame:
    """Whole-column quantiles interpolating linearly at p*(n-1); nulls and NaN skipped."""
    x = F.col(column)
    counts = df.where(x.isNotNull() & ~F.isnan(x)).groupBy(x.alias("value")).agg(F.count("*").alias("n"))
    vals = counts.agg(F.percentile("value", F.lit([float(p) for p in probs]), F.col("n")).alias("v"))
    return vals.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("prob"), F.col("v").alias("value")))
    )
