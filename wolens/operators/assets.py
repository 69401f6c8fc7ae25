"""Work orders against the asset register: enrichment, orphans, disagreements, ages and bands.

The register is many times smaller than the work orders but grows with them, so it is never
broadcast whole by hint. Work orders of hot assets (such as a catch-all asset) are joined
map-side to a broadcast of just those few register rows; the rest use a regular join that
adaptive execution broadcasts or splits from runtime sizes. Where only counts are needed,
work orders are aggregated per asset before the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wolens import presets
from wolens.functions import canonical_label, nan_to_null, round_half_even


# A key holding more than this share of the rows is joined map-side (at most 1 / share keys).
HOT_KEY_SHARE = 0.01
# A dimension up to this many rows is broadcast whole (its size checked by a count first).
BROADCAST_DIM_ROWS = 200_000


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Non-null keys holding more than ``share`` of the rows; at most ``1 / share`` of them.

    One grouped count with map-side combine; only the few hot keys reach the driver.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("__n"))
    total = df.agg(F.count("*")).scalar()
    return [r[0] for r in counts.where(F.col("__n") > total * F.lit(share)).select(key).collect()]


def skew_safe_left_join(facts: DataFrame, dim: DataFrame, key: str, dim_key: str, share: float = HOT_KEY_SHARE) -> DataFrame:
    """Left join of facts to a dimension that is unique on ``dim_key``, safe for hot keys.

    A dimension that a count shows to be small is broadcast whole. Beyond that, facts of hot
    keys are joined to a broadcast of just their dimension rows (at most ``1 / share`` rows),
    so no task receives a hot key's rows; all other facts use the regular shuffle join, which
    adaptive execution may still split.
    """
    cond = F.col(key) == F.col(dim_key)
    if dim.count() <= BROADCAST_DIM_ROWS:
        return facts.join(F.broadcast(dim), cond, "left")
    hot = hot_keys(facts, key, share)
    if not hot:
        return facts.join(dim, cond, "left")
    is_hot = F.col(key).isin(hot)
    hot_part = facts.where(is_hot).join(F.broadcast(dim.where(F.col(dim_key).isin(hot))), cond, "left")
    cold_part = facts.where(~is_hot | F.col(key).isNull()).join(dim, cond, "left")
    return hot_part.unionByName(cold_part)


def enrich_with_assets(facts: DataFrame, assets: DataFrame, key: str = "asset_id") -> DataFrame:
    """Copy register attributes onto each work order (many to one); unmatched orders keep nulls.

    Assets holding a large share of the work orders (a catch-all asset) are joined map-side.
    """
    reg = assets.select(
        F.col(key).alias("__reg_key"),
        F.lit(True).alias("in_register"),
        F.col("property_id").alias("reg_property_id"),
        F.col("asset_type").alias("reg_asset_type"),
        F.col("base_asset_age_years"),
        F.col("asset_condition").alias("reg_asset_condition"),
        F.col("asset_criticality").alias("reg_asset_criticality"),
    )
    joined = skew_safe_left_join(facts, reg, key, "__reg_key").drop("__reg_key")
    return joined.withColumn("in_register", F.coalesce("in_register", F.lit(False)))


def orphan_asset_references(facts: DataFrame, assets: DataFrame, key: str = "asset_id") -> DataFrame:
    """Asset ids named by work orders but absent from the register, with row counts and first row."""
    per_asset = facts.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count("*").alias("work_orders"), F.min("row_id").alias("first_row_id")
    )
    return per_asset.join(assets.select(key), key, "left_anti")


MISMATCH_ATTRIBUTES = ["asset_type", "asset_condition", "asset_criticality"]


def asset_attribute_mismatch(facts: DataFrame, assets: DataFrame, key: str = "asset_id") -> DataFrame:
    """Per attribute: joined rows where both sides are non-null, and those whose values differ.

    Work orders are first reduced to counts per (asset, attribute values), so the join moves
    one row per distinct combination instead of one per work order.
    """
    canon = presets.ASSET_TYPES
    fact_side = (
        facts.select(key, canonical_label("asset_type", canon).alias("asset_type"), "asset_condition", "asset_criticality")
        .groupBy(key, *MISMATCH_ATTRIBUTES)
        .agg(F.count("*").alias("__n"))
    )
    reg_side = assets.select(
        key,
        canonical_label("asset_type", canon).alias("reg_asset_type"),
        F.col("asset_condition").alias("reg_asset_condition"),
        F.col("asset_criticality").alias("reg_asset_criticality"),
    )
    joined = fact_side.join(reg_side, key)
    aggs = []
    for a in MISMATCH_ATTRIBUTES:
        both = F.col(a).isNotNull() & F.col(f"reg_{a}").isNotNull()
        aggs += [
            F.sum(F.when(both, F.col("__n")).otherwise(0)).alias(f"{a}|compared"),
            F.sum(F.when(both & (F.col(a) != F.col(f"reg_{a}")), F.col("__n")).otherwise(0)).alias(f"{a}|mismatched"),
        ]
    totals = joined.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("__pos"),
                F.lit(a).alias("attribute"),
                F.coalesce(F.col(f"`{a}|compared`"), F.lit(0)).cast("bigint").alias("compared"),
                F.coalesce(F.col(f"`{a}|mismatched`"), F.lit(0)).cast("bigint").alias("mismatched"),
            )
            for i, a in enumerate(MISMATCH_ATTRIBUTES)
        ]
    )
    return totals.select(F.inline(rows)).orderBy("__pos").drop("__pos")


def age_at_event(enriched: DataFrame, as_of: str = presets.REGISTER_AS_OF, decimals: int = 1) -> DataFrame:
    """``max(0.1, base_age - days(created_date -> as_of) / 365.25)``, rounded half to even.

    Expects ``base_asset_age_years`` from :func:`enrich_with_assets`; null when it is null or NaN.
    """
    days = F.datediff(F.lit(as_of).cast("date"), F.col("created_date"))
    base = nan_to_null("base_asset_age_years")
    age = F.greatest(F.lit(0.1), base - days / F.lit(365.25))
    return enriched.withColumn("event_age_years", F.when(base.isNotNull() & days.isNotNull(), round_half_even(age, decimals)))


def threshold_bands(
    df: DataFrame,
    column: str = "base_asset_age_years",
    cuts: Sequence[float] = presets.AGE_BAND_CUTS,
    labels: Sequence[str] = presets.AGE_BAND_LABELS,
    out: str = "age_band",
) -> DataFrame:
    """The first label whose cut the value is strictly below, else the last; null or NaN gives null."""
    x = nan_to_null(column)
    expr: Column = F.lit(labels[-1])
    for cut, label in reversed(list(zip(cuts, labels))):
        expr = F.when(x < F.lit(float(cut)), F.lit(label)).otherwise(expr)
    return df.withColumn(out, F.when(x.isNotNull(), expr))


def asset_failure_weight(assets: DataFrame, factors: dict | None = None) -> DataFrame:
    """``max(0.2, (0.6 + base_age / 20) * factor[condition])`` and its share of all weights.

    Unknown or null condition, or a null or NaN age, gives no weight. The total is a scalar
    subquery, so the share needs no window over the whole table.
    """
    from wolens.functions import lookup

    factors = presets.FAILURE_WEIGHT_CONDITION if factors is None else factors
    f = lookup("asset_condition", factors)
    age = nan_to_null("base_asset_age_years")
    weight = F.when(f.isNotNull() & age.isNotNull(), F.greatest(F.lit(0.2), (F.lit(0.6) + age / F.lit(20.0)) * f))
    weighted = assets.withColumn("failure_weight", weight)
    total = weighted.agg(F.sum("failure_weight")).scalar()
    return weighted.withColumn("weight_share", F.try_divide(F.col("failure_weight"), total))
