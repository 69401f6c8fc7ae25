"""Whether groups of work orders get other priorities than their kind of requests explains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wolens import presets
from wolens.sources.stored import write_once

ALIKE = ("safety_related", "occupancy_impact", "asset_criticality", "asset_condition", "maintenance_type")


def expected_priorities(
    clean: DataFrame, group: str = "property_id", alike: Sequence[str] = ALIKE, levels: Sequence[str] = presets.PRIORITY_LEVELS
) -> DataFrame:
    """Per group and priority: its work orders, and how many there would be if all alike were treated alike.

    Work orders are alike if they agree in the columns ``alike``; null equals null. The expected number adds up,
    over the group's work orders, the share of the priority among all that are alike. Only counts per group
    and kind are joined, so neither a very large group nor a very common kind meets in one task.
    """
    places = range(len(levels))
    counts = [F.count_if(F.col("priority") == level).alias(f"n{i}") for i, level in enumerate(levels)]
    rows = clean.where(F.col("priority").isin(list(levels)))
    kinds = write_once(rows.groupBy(group, F.struct(*alike).alias("kind")).agg(F.count("*").alias("n"), *counts), "priorities-by-kind")
    shares = kinds.groupBy("kind").agg(*[(F.sum(f"n{i}") / F.sum("n")).alias(f"share{i}") for i in places])
    sums = [F.sum(f"n{i}").alias(f"n{i}") for i in places] + [F.sum(F.col("n") * F.col(f"share{i}")).alias(f"expected{i}") for i in places]
    per_level = F.array(
        *[
            F.struct(F.lit(level).alias("priority"), F.col(f"n{i}").alias("work_orders"), F.col(f"expected{i}").alias("expected_work_orders"))
            for i, level in enumerate(levels)
        ]
    )
    return kinds.join(shares, "kind").groupBy(group).agg(*sums).select(group, F.inline(per_level))
