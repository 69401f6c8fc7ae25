"""Exact quotas, reproducibility under any partitioning, and the fault-injection laws."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tests.builders import work_orders
from wolens import presets
from wolens.operators import assets, cleaning, faults, sampling


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "work_order_rows.parquet"))
    return cleaning.clean_work_orders(raw).checkpoint(eager=True)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_sample_exact_size_and_partition_independence(spark, clean):
    n = clean.count()
    a = sampling.sample_exact(clean, 100, seed=7)
    b = sampling.sample_exact(clean.repartition(7), 100, seed=7)
    assert a.count() == 100
    assert _rows(a) == _rows(b)
    assert sampling.sample_exact(clean, n + 10, seed=7).count() == n
    assert _rows(sampling.sample_exact(clean, 100, seed=8)) != _rows(a)


def test_shuffle_is_a_permutation(spark, clean):
    n = clean.count()
    out = sampling.shuffle_rows(clean.select("row_id"), seed=3)
    pos = sorted(r.position for r in out.collect())
    assert pos == list(range(1, n + 1))
    again = sampling.shuffle_rows(clean.select("row_id").repartition(3), seed=3)
    assert _rows(out) == _rows(again)


def test_inject_nulls_exact_quota(spark, clean):
    n = clean.count()
    out = faults.inject_nulls(clean, seed=1)
    joined = out.alias("o").join(clean.alias("c"), "row_id")
    for c, rate in presets.NULL_RATES.items():
        changed = joined.where(F.col(f"o.{c}").isNull() & F.col(f"c.{c}").isNotNull()).count()
        assert changed == max(1, math.floor(n * rate))


def test_format_noise_is_undone_by_standardisation(spark, clean):
    noisy = faults.inject_format_noise(clean, seed=5)
    restored = cleaning.standardize_categories(noisy)
    assert _rows(restored.select("row_id", "asset_type", "priority")) == _rows(clean.select("row_id", "asset_type", "priority"))
    n = clean.count()
    changed = noisy.alias("o").join(clean.alias("c"), "row_id").where(F.col("o.asset_type") != F.col("c.asset_type")).count()
    assert changed <= max(1, math.floor(n * 0.02))


def test_outliers_are_exactly_what_range_check_removes(spark, clean):
    out = faults.inject_outliers(clean, seed=9)
    nulled = cleaning.null_out_of_range(out)
    n = clean.count()
    for c, spec in presets.OUTLIER_SPECS.items():
        assert nulled.where(F.col(c).isNull()).count() - clean.where(F.col(c).isNull()).count() == max(1, math.floor(n * spec[0]))


def test_duplicate_counts():
    assert [faults.duplicate_count(n, 0.005) for n in (100, 101, 500, 8000)] == [0, 1, 2, 40]


def test_inject_duplicates_then_dedup_restores(spark, clean):
    n = clean.count()
    out = faults.inject_duplicates(clean, seed=2)
    assert out.count() == n + round(n * 0.005)
    assert out.select("row_id").distinct().count() == out.count()
    assert _rows(cleaning.dedup_keep_first(out)) == _rows(clean)


def test_perturb_labels_moves_exact_quota(spark, clean):
    n = clean.count()
    out = faults.perturb_labels(clean, seed=4)
    moved = out.alias("o").join(clean.alias("c"), "row_id").where(F.col("o.priority") != F.col("c.priority"))
    assert moved.count() == math.floor(n * 0.04)
    assert moved.where(~F.col("o.priority").isin(presets.PRIORITY_LEVELS)).count() == 0


def test_quality_issues_then_clean_restores_keys_and_labels(spark, clean):
    damaged = faults.inject_quality_issues(clean, seed=11)
    n = clean.count()
    assert damaged.count() == n + round(n * 0.005)
    assert sorted(r.row_id for r in damaged.select("row_id").collect()) == list(range(1, damaged.count() + 1))
    restored = cleaning.standardize_categories(cleaning.dedup_keep_first(damaged))
    assert _rows(restored.select("work_order_id", "asset_type", "priority")) == _rows(
        clean.select("work_order_id", "asset_type", "priority")
    )


def test_weighted_sample_shares(spark, data_dir):
    register = spark.read.parquet(os.path.join(data_dir, "sf0.01", "asset_register.parquet"))
    weighted = assets.asset_failure_weight(register)
    draws = sampling.weighted_sample(weighted, "asset_id", "failure_weight", 20000, seed=1)
    assert draws.count() == 20000
    assert sorted(r.draw for r in draws.collect()) == list(range(1, 20001))
    by_type = draws.join(register, "asset_id").groupBy("asset_type").count().collect()
    total_w = weighted.agg(F.sum("failure_weight")).first()[0]
    shares = weighted.groupBy("asset_type").agg(F.sum("failure_weight").alias("w")).collect()
    expected = {r.asset_type: (r.w or 0.0) / total_w for r in shares}
    for r in by_type:
        assert abs(r["count"] / 20000 - expected[r.asset_type]) <= 0.015
    again = sampling.weighted_sample(weighted.repartition(5), "asset_id", "failure_weight", 20000, seed=1)
    assert _rows(draws) == _rows(again)


def test_weighted_sample_never_draws_zero_weight(spark):
    items = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 3.0)], "asset_id string, failure_weight double")
    draws = sampling.weighted_sample(items, "asset_id", "failure_weight", 4000, seed=2)
    counts = {r.asset_id: r["count"] for r in draws.groupBy("asset_id").count().collect()}
    assert set(counts) == {"a", "c"}
    assert abs(counts["c"] / 4000 - 0.75) < 0.05


def test_sequential_ids(spark):
    from wolens.operators.sequence import sequential_rank

    df = spark.createDataFrame([(k,) for k in ["b", "a", "c", "B", "aa"]], "asset_id string").repartition(3)
    got = {r.asset_id: r["rank"] for r in sequential_rank(df, ["asset_id"]).collect()}
    assert got == {"B": 1, "a": 2, "aa": 3, "b": 4, "c": 5}


def test_small_tables_work(spark):
    df = work_orders(spark, [{}, {}])
    assert sampling.sample_exact(df, 5, seed=1).count() == 2
    assert faults.inject_nulls(df, seed=1).where(F.col("asset_condition").isNull()).count() == 1
