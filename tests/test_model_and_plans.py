"""The intake priority model meets its quality floor; plans stay in the JVM and avoid single-partition work."""

import os

import pytest
from pyspark.sql import functions as F

from wolens.operators import cleaning, model, summaries
from wolens.sources.tables import work_order_rows


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    return cleaning.clean_work_orders(work_order_rows(spark, os.path.join(data_dir, "sf0.01"))).checkpoint(eager=True)


def test_classifier_beats_baseline_on_held_out_rows(spark, clean, tmp_path):
    fitted, train, test = model.train_priority_model(clean, seed=42)
    assert train.join(test, "work_order_id", "left_semi").count() == 0
    metrics = {r.priority: r for r in model.class_metrics(model.predicted_levels(fitted, test), "priority", "predicted").collect()}
    baseline = {r.priority: r for r in model.baseline_metrics(test).collect()}
    assert metrics["macro"].f1 >= 0.45
    assert metrics["macro"].f1 > baseline["macro"].f1
    assert metrics["Emergency"].recall > 0
    model.save_model(fitted, spark, str(tmp_path / "model"))
    manifest = spark.read.text(str(tmp_path / "model" / "features")).first()[0]
    assert "resolution_hours" not in manifest


def test_training_rows_hold_no_memory_beside_the_regression(clean, monkeypatch):
    class Recorder:
        def fit(self, rows):
            self.columns, self.cached = rows.columns, rows.is_cached

    recorder = Recorder()
    monkeypatch.setattr(model, "build_pipeline", lambda weight_col: recorder)
    model.train_priority_model(clean)
    assert not recorder.cached
    assert sorted(recorder.columns) == sorted([*model.CATEGORICAL_FEATURES, *model.NUMERIC_FEATURES, "label_index", "__w"])


def test_baseline_metrics_by_hand(spark):
    df = spark.createDataFrame([("Low",), ("Low",), ("High",), ("Emergency",), ("Urgent",)], "priority string")
    got = {r.priority: (r.support, r.precision, r.recall, r.f1) for r in model.baseline_metrics(df).collect()}
    assert got["Low"] == (2, 0.5, 1.0, 2 * 0.5 / 1.5)
    assert got["Medium"] == (0, 0.0, 0.0, 0.0)
    assert got["macro"][0] == 4


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_core_plans(spark, clean):
    for df in [clean, summaries.priority_operational_summary(clean), summaries.describe_numeric(clean)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedup_trims_before_shuffle(spark, data_dir):
    raw = work_order_rows(spark, os.path.join(data_dir, "sf0.001"))
    plan = cleaning.dedup_keep_first(raw)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    raw = work_order_rows(spark, os.path.join(data_dir, "sf0.001"))
    df = raw.where(F.col("priority") == "Low").groupBy("asset_type").count()
    plan = _plan(df)
    assert "ReadSchema: struct<asset_type:string,priority:string>" in plan
    assert "PushedFilters: [IsNotNull(priority), EqualTo(priority,Low)]" in plan


def test_skew_safe_join_keeps_every_fact(spark, monkeypatch):
    from wolens.operators import assets
    from wolens.operators.assets import hot_keys, skew_safe_left_join

    monkeypatch.setattr(assets, "BROADCAST_DIM_ROWS", 0)

    keys = ["hot"] * 50 + [f"k{i}" for i in range(40)] + [None] * 5 + ["missing"] * 5
    facts = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "row_id long, asset_id string")
    dim = spark.createDataFrame([("hot", 1), *[(f"k{i}", i) for i in range(40)]], "dim_key string, v int")
    assert hot_keys(facts, "asset_id", 0.1) == ["hot"]
    out = skew_safe_left_join(facts, dim, "asset_id", "dim_key", 0.1)
    got = {r.row_id: r.v for r in out.collect()}
    assert len(got) == 100
    assert all(got[i] == 1 for i in range(50))
    assert all(got[50 + i] == i for i in range(40))
    assert all(got[i] is None for i in range(90, 100))
    monkeypatch.setattr(assets, "BROADCAST_DIM_ROWS", 1000)
    small = {r.row_id: r.v for r in skew_safe_left_join(facts, dim, "asset_id", "dim_key", 0.1).collect()}
    assert small == got
