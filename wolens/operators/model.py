"""Priority at intake: a majority-class baseline and a trained classifier, with per-class metrics.

Only fields known when a work order is raised feed the model; ``resolution_hours`` (known
after completion) is excluded. The held-out set is chosen by a seeded hash of the work-order
key, so it is reproducible and disjoint from training; every preprocessing statistic is
fitted on training rows only, inside the Spark ML pipeline.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wolens import presets
from wolens.functions import uniform
from wolens.operators.scoring import urgency_score
from wolens.schema import POST_COMPLETION_COLUMNS
from wolens.sources.stored import write_once

CATEGORICAL_FEATURES = [
    "asset_type",
    "asset_condition",
    "asset_criticality",
    "maintenance_type",
    "issue_label",
    "occupancy_impact",
    "safety_flag",
]
NUMERIC_FEATURES = [
    "asset_age_years",
    "previous_failures_12m",
    "days_since_last_service",
    "pm_overdue_days",
    "estimated_repair_cost",
    "failures_capped",
    "overdue_share",
    "rule_urgency",
]
# Raw intake fields the features are derived from.
INTAKE_FIELDS = [
    "asset_type",
    "asset_age_years",
    "asset_condition",
    "asset_criticality",
    "maintenance_type",
    "issue_type",
    "previous_failures_12m",
    "days_since_last_service",
    "pm_overdue_days",
    "occupancy_impact",
    "safety_related",
    "estimated_repair_cost",
]


def labelled_rows(df: DataFrame, label: str = "priority", levels: Sequence[str] = presets.PRIORITY_LEVELS) -> DataFrame:
    """Rows whose label is one of the levels, with ``label_index`` (0-based position in the levels)."""
    arr = F.array(*[F.lit(x) for x in levels])
    return df.where(F.col(label).isin(list(levels))).withColumn(
        "label_index", (F.array_position(arr, F.col(label)) - 1).cast("double")
    )


def class_metrics(df: DataFrame, truth: str, predicted: str, levels: Sequence[str] = presets.PRIORITY_LEVELS) -> DataFrame:
    """Support, precision, recall and F1 per level plus a 'macro' row (unweighted means, total support).

    One aggregate counts support, predictions and hits of every level; the metrics are
    column arithmetic on that single row.
    """
    aggs = []
    for i, lv in enumerate(levels):
        aggs += [
            F.count_if(F.col(truth) == lv).alias(f"s{i}"),
            F.count_if(F.col(predicted) == lv).alias(f"p{i}"),
            F.count_if((F.col(truth) == lv) & (F.col(predicted) == lv)).alias(f"t{i}"),
        ]
    counts = df.agg(*aggs)

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a.cast("double") / b).otherwise(F.lit(0.0))

    prec = [ratio(F.col(f"t{i}"), F.col(f"p{i}")) for i in range(len(levels))]
    rec = [ratio(F.col(f"t{i}"), F.col(f"s{i}")) for i in range(len(levels))]
    f1 = [F.when(p + r > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0)) for p, r in zip(prec, rec)]
    k = float(len(levels))
    rows = [
        F.struct(F.lit(i).alias("__pos"), F.lit(lv).alias("priority"), F.col(f"s{i}").cast("bigint").alias("support"),
                 prec[i].alias("precision"), rec[i].alias("recall"), f1[i].alias("f1"))
        for i, lv in enumerate(levels)
    ]
    rows.append(
        F.struct(
            F.lit(len(levels)).alias("__pos"),
            F.lit("macro").alias("priority"),
            sum((F.col(f"s{i}") for i in range(len(levels))), F.lit(0)).cast("bigint").alias("support"),
            (sum(prec, F.lit(0.0)) / k).alias("precision"),
            (sum(rec, F.lit(0.0)) / k).alias("recall"),
            (sum(f1, F.lit(0.0)) / k).alias("f1"),
        )
    )
    return counts.select(F.inline(F.array(*rows))).orderBy("__pos").drop("__pos")


def majority_label(df: DataFrame, label: str = "priority", levels: Sequence[str] = presets.PRIORITY_LEVELS) -> Column:
    """The most frequent level (ties to the earlier level), as a scalar subquery."""
    arr = F.array(*[F.lit(x) for x in levels])
    counts = df.where(F.col(label).isin(list(levels))).groupBy(label).agg(F.count("*").alias("n"))
    return counts.orderBy(F.desc("n"), F.array_position(arr, F.col(label))).limit(1).select(label).scalar()


def baseline_metrics(df: DataFrame, label: str = "priority", levels: Sequence[str] = presets.PRIORITY_LEVELS) -> DataFrame:
    """Per-class metrics of predicting the majority level for every row."""
    rows = df.where(F.col(label).isin(list(levels)))
    predicted = rows.withColumn("__baseline", majority_label(df, label, levels))
    return class_metrics(predicted, label, "__baseline", levels)


def intake_features(df: DataFrame) -> DataFrame:
    """Model inputs derived from intake fields only."""
    return df.select(
        "*",
        F.regexp_extract(F.coalesce(F.col("issue_type"), F.lit("")), r"^(.*?)(?: - .*)?$", 1).alias("issue_label"),
        F.col("safety_related").cast("string").alias("safety_flag"),
        F.least(F.col("previous_failures_12m"), F.lit(5)).cast("double").alias("failures_capped"),
        (F.least(F.col("pm_overdue_days"), F.lit(240.0)) / F.lit(240.0)).alias("overdue_share"),
        urgency_score().alias("rule_urgency"),
    )


def holdout_flag(seed: int, key: str = "work_order_id", fraction: float = 0.2) -> Column:
    return uniform(seed, "holdout", key) < F.lit(fraction)


def build_pipeline(weight_col: str) -> Pipeline:
    cat_idx = [f"{c}__idx" for c in CATEGORICAL_FEATURES]
    cat_vec = [f"{c}__vec" for c in CATEGORICAL_FEATURES]
    num_imp = [f"{c}__imp" for c in NUMERIC_FEATURES]
    stages = [
        StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=cat_idx, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=cat_idx, outputCols=cat_vec, handleInvalid="keep"),
        Imputer(inputCols=NUMERIC_FEATURES, outputCols=num_imp, strategy="median"),
        VectorAssembler(inputCols=num_imp, outputCol="__numeric", handleInvalid="keep"),
        StandardScaler(inputCol="__numeric", outputCol="__numeric_scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=cat_vec + ["__numeric_scaled"], outputCol="features", handleInvalid="keep"),
        LogisticRegression(
            featuresCol="features", labelCol="label_index", weightCol=weight_col, family="multinomial",
            maxIter=40, regParam=1e-4, elasticNetParam=0.0,
        ),
    ]
    return Pipeline(stages=stages)


def train_priority_model(clean: DataFrame, seed: int = 42, levels: Sequence[str] = presets.PRIORITY_LEVELS):
    """Fit the intake priority model on the training split; returns (model, train, test).

    Classes are weighted by inverse training frequency so rare levels (Emergency) are learned.
    """
    for banned in POST_COMPLETION_COLUMNS:
        if banned in CATEGORICAL_FEATURES + NUMERIC_FEATURES:
            raise ValueError(f"{banned} is known only after completion and cannot be a feature")
    rows = intake_features(labelled_rows(clean, levels=levels)).withColumn("__test", holdout_flag(seed))
    train = rows.where(~F.col("__test"))
    test = rows.where(F.col("__test"))
    freq = train.groupBy("label_index").agg(F.count("*").alias("__n"))
    total = train.agg(F.count("*")).scalar()
    weights = freq.select("label_index", (total / (F.lit(float(len(levels))) * F.col("__n"))).alias("__w"))
    weighted = train.join(F.broadcast(weights), "label_index").select(*CATEGORICAL_FEATURES, *NUMERIC_FEATURES, "label_index", "__w")
    # Written, not cached: the regression keeps its own copy of the rows in memory and reads that dozens of times.
    model = build_pipeline("__w").fit(write_once(weighted, "training-rows"))
    return model, train, test


def predicted_levels(model: PipelineModel, rows: DataFrame, levels: Sequence[str] = presets.PRIORITY_LEVELS) -> DataFrame:
    arr = F.array(*[F.lit(x) for x in levels])
    scored = model.transform(rows)
    return scored.withColumn("predicted", F.get(arr, F.col("prediction").cast("int")))


def feature_manifest() -> dict:
    """The model's feature list and the intake fields it is derived from."""
    return {"categorical": CATEGORICAL_FEATURES, "numeric": NUMERIC_FEATURES, "intake_fields": INTAKE_FIELDS}


def save_model(model: PipelineModel, spark, path: str) -> None:
    """Store the fitted pipeline and, beside it, its feature manifest as one JSON line (``path`` must be new)."""
    model.write().save(f"{path}/pipeline")
    manifest = spark.createDataFrame([(json.dumps(feature_manifest()),)], "manifest string")
    manifest.coalesce(1).write.mode("errorifexists").text(f"{path}/features")
