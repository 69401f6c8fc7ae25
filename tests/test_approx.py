"""Approximate answers stay within their stated bounds of brute-force exact answers."""

import math
import os

import numpy as np
import pytest

from wolens.operators import approx, cleaning, faults
from wolens.plans import approx as approx_jobs
from wolens.plans.summaries import QUANTILE_PROBS


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _costs(spark, root):
    rows = spark.read.parquet(os.path.join(root, "work_order_rows.parquet")).select("estimated_repair_cost").collect()
    return np.array([r[0] for r in rows if r[0] is not None and not math.isnan(r[0])])


def test_cost_quantiles_rank_error(spark, root):
    values = np.sort(_costs(spark, root))
    n = len(values)
    for r in approx_jobs.approx_cost_quantiles(spark, root).collect():
        assert r.value in set(values.tolist())
        below = int(np.searchsorted(values, r.value, side="left"))
        assert abs(below - r.prob * n) <= 0.01 * n


def test_distinct_assets_per_property(spark, root):
    rows = spark.read.parquet(os.path.join(root, "work_order_rows.parquet")).select("property_id", "asset_id").collect()
    exact: dict = {}
    for r in rows:
        if r.asset_id is not None:
            exact.setdefault(r.property_id, set()).add(r.asset_id)
    got = {r.property_id: r.distinct_assets for r in approx_jobs.approx_distinct_assets_per_property(spark, root).collect()}
    for prop, est in got.items():
        truth = len(exact.get(prop, ()))
        assert abs(est - truth) <= (1 if truth <= 20 else round(0.05 * truth))


def test_median_cost_by_type(spark, root):
    clean = cleaning.clean_work_orders(spark.read.parquet(os.path.join(root, "work_order_rows.parquet")))
    groups: dict = {}
    for r in clean.select("asset_type", "estimated_repair_cost").collect():
        if r.asset_type is not None and r.estimated_repair_cost is not None:
            groups.setdefault(r.asset_type, []).append(r.estimated_repair_cost)
    for r in approx.approx_median_per_group(clean, "asset_type", "estimated_repair_cost", "m").collect():
        vals = np.sort(np.array(groups[r.asset_type]))
        n = len(vals)
        assert r.m in set(vals.tolist())
        assert abs(int(np.searchsorted(vals, r.m, side="left")) - n / 2) <= max(0.01 * n, 1)


def test_top_assets(spark, root):
    rows = spark.read.parquet(os.path.join(root, "work_order_rows.parquet")).select("asset_id").collect()
    counts: dict = {}
    for r in rows:
        counts[r.asset_id] = counts.get(r.asset_id, 0) + 1
    n = len(rows)
    got = {r.asset_id: r.est_work_orders for r in approx_jobs.approx_top_assets(spark, root).collect()}
    assert len(got) == 20
    for a, est in got.items():
        assert abs(est - counts[a]) <= 0.001 * n
    for a, c in counts.items():
        if c > 0.01 * n:
            assert a in got
    assert QUANTILE_PROBS == [0.01, 0.25, 0.5, 0.75, 0.99]


def test_fault_injection_ignores_partitioning(spark, root):
    clean = cleaning.clean_work_orders(spark.read.parquet(os.path.join(root, "work_order_rows.parquet"))).checkpoint(eager=True)
    a = faults.inject_quality_issues(clean, seed=3)
    b = faults.inject_quality_issues(clean.repartition(11), seed=3)
    assert sorted(a.collect(), key=lambda r: r.row_id) == sorted(b.collect(), key=lambda r: r.row_id)
