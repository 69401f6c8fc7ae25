"""How far two sets of rows differ, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wolens.schema import NUMERIC_COLUMNS

LABEL_COLUMNS = ("asset_type", "asset_condition", "asset_criticality", "maintenance_type", "occupancy_impact", "safety_related", "priority")


def distribution_drift(
    df: DataFrame, is_new: Column, labels: Sequence[str] = LABEL_COLUMNS, numbers: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """One row per column: the missing share of earlier and new rows in percent, and the ``shift`` between them.

    For labels, ``shift`` is half the summed differences between the shares of each value; for numbers,
    the largest difference between the shares of values up to any number. Missing cells (null, NaN)
    count towards the percentages alone. A side without rows or values gives null.

    Rows are counted per (column, value) first; only those counts are sorted.
    """
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("label"), number.alias("number")) for c in labels]
    for c in numbers:
        x = F.col(c).cast("double")
        cells.append(F.struct(F.lit(c).alias("column_name"), text.alias("label"), F.when(~F.isnan(x), x).alias("number")))
    stacked = df.select(is_new.alias("is_new"), F.explode(F.array(*cells)).alias("cell")).select("is_new", "cell.*")
    counts = stacked.groupBy("column_name", "label", "number").agg(F.count_if(~F.col("is_new")).alias("earlier"), F.count_if("is_new").alias("new"))

    known = F.col("label").isNotNull() | F.col("number").isNotNull()
    totals = counts.groupBy("column_name").agg(
        *(F.sum(side).alias(f"{side}_rows") for side in ("earlier", "new")),
        *(F.sum(F.when(known, F.col(side)).otherwise(0)).alias(f"{side}_known") for side in ("earlier", "new")),
    )

    def gap(earlier: Column, new: Column) -> Column:
        return F.abs(F.try_divide(earlier, F.col("earlier_known")) - F.try_divide(new, F.col("new_known")))

    found = counts.where(known).join(F.broadcast(totals), "column_name")  # a row per column
    upto = Window.partitionBy("column_name").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    of_labels = found.where(F.col("label").isNotNull()).groupBy("column_name").agg((F.sum(gap(F.col("earlier"), F.col("new"))) / 2).alias("shift"))
    steps = found.where(F.col("number").isNotNull()).select("column_name", gap(F.sum("earlier").over(upto), F.sum("new").over(upto)).alias("gap"))
    shifts = of_labels.unionByName(steps.groupBy("column_name").agg(F.max("gap").alias("shift")))

    def missing(side: str) -> Column:
        return 100 * F.try_divide(F.col(f"{side}_rows") - F.col(f"{side}_known"), F.col(f"{side}_rows"))

    names = df.sparkSession.createDataFrame([(c,) for c in [*labels, *numbers]], "column_name string")
    return (
        names.join(totals, "column_name", "left")
        .join(shifts, "column_name", "left")
        .select("column_name", missing("earlier").alias("earlier_missing_pct"), missing("new").alias("new_missing_pct"), "shift")
    )
