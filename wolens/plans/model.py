"""Priority-at-intake jobs: the majority-class yardstick and the trained classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wolens.operators import cleaning, model
from wolens.session import new_work_area
from wolens.sources.stored import write_once
from wolens.sources.tables import work_order_rows

SEED = 42


def priority_baseline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-class metrics of always predicting the most frequent clean priority."""
    return model.baseline_metrics(cleaning.clean_work_orders(work_order_rows(spark, root)))


def priority_classifier(spark: SparkSession, root: str, seed: int = SEED, model_dir: str | None = None) -> DataFrame:
    """Train the intake priority model, store it with its feature list, and report per-class
    metrics on the held-out work orders."""
    clean = write_once(cleaning.clean_work_orders(work_order_rows(spark, root)), "clean-work-orders")
    fitted, _, test = model.train_priority_model(clean, seed)
    model.save_model(fitted, spark, model_dir or new_work_area(spark, "priority_classifier"))
    return model.class_metrics(model.predicted_levels(fitted, test), "priority", "predicted")


def _baseline_sql() -> str:
    from wolens import presets
    from wolens.plans.sqlparts import CLEAN_CTE

    levels = ", ".join(f"({i}, '{p}')" for i, p in enumerate(presets.PRIORITY_LEVELS))
    return f"""
WITH {CLEAN_CTE},
lv AS (SELECT * FROM (VALUES {levels}) AS v(i, p)),
l AS (SELECT priority FROM clean WHERE priority IN (SELECT p FROM lv)),
cnt AS (SELECT priority, count(*) AS n FROM l GROUP BY priority),
maj AS (SELECT cnt.priority AS m FROM cnt JOIN lv ON lv.p = cnt.priority ORDER BY n DESC, lv.i LIMIT 1),
tot AS (SELECT count(*) AS t FROM l),
per AS (
  SELECT lv.i, lv.p, CAST(coalesce(cnt.n, 0) AS BIGINT) AS s,
    CASE WHEN lv.p = (SELECT m FROM maj) THEN (SELECT t FROM tot) ELSE 0 END AS pred,
    CASE WHEN lv.p = (SELECT m FROM maj) THEN coalesce(cnt.n, 0) ELSE 0 END AS tp
  FROM lv LEFT JOIN cnt ON cnt.priority = lv.p
),
m AS (
  SELECT i, p, s, CASE WHEN pred > 0 THEN tp / pred ELSE 0.0 END AS pr, CASE WHEN s > 0 THEN tp / s ELSE 0.0 END AS rc FROM per
),
f AS (SELECT *, CASE WHEN pr + rc > 0 THEN 2.0 * pr * rc / (pr + rc) ELSE 0.0 END AS f1 FROM m)
SELECT priority, support, precision, recall, f1 FROM (
  SELECT i, p AS priority, s AS support, CAST(pr AS DOUBLE) AS precision, CAST(rc AS DOUBLE) AS recall, CAST(f1 AS DOUBLE) AS f1 FROM f
  UNION ALL
  SELECT 4, 'macro', CAST(sum(s) AS BIGINT), CAST((sum(pr)) / 4.0 AS DOUBLE), CAST(sum(rc) / 4.0 AS DOUBLE), CAST(sum(f1) / 4.0 AS DOUBLE) FROM f
) ORDER BY i
"""


PRIORITY_BASELINE_METRICS_SQL = _baseline_sql()
