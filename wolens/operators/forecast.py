"""Which assets will need corrective work in the coming quarter, learned from how they did in earlier ones."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wolens import presets
from wolens.functions import canonical_label, nan_to_null
from wolens.sources.stored import write_once

HORIZON_DAYS = 92
PAST_QUARTERS = 4
HISTORY_DAYS = (92, 365, 600)


def _midnight(day: dt.date) -> Column:
    return F.lit(f"{day} 00:00:00+00:00").cast("timestamp")


def _seen_from(day: dt.date, learn_until: dt.date | None) -> Column:
    """What an asset's work orders tell at the start of ``day``, and whether it failed in the ``HORIZON_DAYS`` from then on.

    Only rows created and received before ``day`` count as history. With ``learn_until``, a failure counts only if it was
    received before that day.
    """
    corrective = F.col("maintenance_type") == "Corrective"
    age = F.datediff(F.lit(day), "created_date")
    known = (age > 0) & (F.col("received_at") < _midnight(day))
    failed = corrective & (age <= 0) & (age > -HORIZON_DAYS)
    if learn_until:
        failed &= F.col("received_at") < _midnight(learn_until)
    return F.struct(
        F.lit(day).alias("day"),
        *[F.count_if(known & corrective & (age <= days)).alias(f"failures_{days}") for days in HISTORY_DAYS],
        F.count_if(known & (age <= HISTORY_DAYS[-1])).alias("work_orders"),
        F.coalesce(F.bool_or(failed), F.lit(False)).alias("failed"),
    )


def _inputs() -> dict[str, Column]:
    """Model inputs by name; all are numbers and none is null."""
    age = nan_to_null("base_asset_age_years")
    kind = canonical_label("asset_type", presets.ASSET_TYPES)
    labels = [(kind, presets.ASSET_TYPES), (F.col("asset_condition"), presets.CONDITIONS), (F.col("asset_criticality"), presets.CRITICALITIES)]
    inputs = {f"is_{label}": F.coalesce((column == label).cast("double"), F.lit(0.0)) for column, known in labels for label in known}
    inputs |= {f"log_failures_{days}": F.log1p(F.coalesce(f"failures_{days}", F.lit(0))) for days in HISTORY_DAYS}
    inputs["log_work_orders"] = F.log1p(F.coalesce("work_orders", F.lit(0)))
    inputs["log_age"] = F.coalesce(F.log1p(F.greatest(age, F.lit(0.0))), F.lit(0.0))
    inputs["age_unknown"] = age.isNull().cast("double")
    return inputs


def failure_forecast(assets: DataFrame, rows: DataFrame, day: dt.date) -> DataFrame:
    """Each registered asset's chance of corrective work in the ``HORIZON_DAYS`` from ``day`` on, and whether there was any.

    A logistic regression learns from the ``PAST_QUARTERS`` before, each seen from its own first day. The chance depends
    only on the register and on work orders both created and received before ``day``. Work orders are
    counted per asset before they meet the register, so a catch-all asset is one row like any other.
    """
    starts = [day - dt.timedelta(HORIZON_DAYS * quarter) for quarter in range(PAST_QUARTERS + 1)]
    views = [_seen_from(start, day if start < day else None) for start in starts]
    nothing = F.array(*[F.struct(F.lit(start).alias("day")) for start in starts])
    # Assets without any work order have no views, but they count as examples too.
    counted = rows.groupBy("asset_id").agg(F.array(*views).alias("views"))
    known = assets.join(counted, "asset_id", "left").select(
        *[assets[c] for c in ("asset_id", "asset_type", "base_asset_age_years", "asset_condition", "asset_criticality")],
        "views",
        F.posexplode(nothing).alias("place", "start"),
    )
    view = F.get("views", F.col("place"))
    fields = [*(f"failures_{days}" for days in HISTORY_DAYS), "work_orders"]
    seen = known.select("*", *[view[f].alias(f) for f in fields], F.coalesce(view["failed"], F.lit(False)).alias("failed"))
    inputs = _inputs()
    examples = write_once(seen.select("asset_id", "place", "failed", *[c.alias(name) for name, c in inputs.items()]), "failure-examples")
    if examples.isEmpty():
        return examples.select("asset_id", F.lit(0.0).alias("failure_probability"), "failed")
    vectors = VectorAssembler(inputCols=list(inputs), outputCol="features").transform(examples.withColumn("label", F.col("failed").cast("double")))
    model = LogisticRegression(maxIter=50, regParam=1e-3).fit(vectors.where("place > 0"))
    chance = vector_to_array("probability")[1].alias("failure_probability")
    return model.transform(vectors.where("place = 0")).select("asset_id", chance, "failed")
