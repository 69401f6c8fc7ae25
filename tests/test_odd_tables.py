"""Jobs without reference SQL run on tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from wolens.plans import approx, sampling

JOBS = [
    (sampling, "sample_exact"),
    (sampling, "shuffle_rows"),
    (sampling, "weighted_sample"),
    (sampling, "inject_nulls"),
    (sampling, "inject_format_noise"),
    (sampling, "inject_outliers"),
    (sampling, "inject_duplicates"),
    (sampling, "perturb_labels"),
    (sampling, "inject_quality_issues"),
    (approx, "approx_cost_quantiles"),
    (approx, "approx_distinct_assets_per_property"),
    (approx, "approx_median_cost_by_asset_type"),
]


@pytest.mark.parametrize("module,job", JOBS, ids=[j for _, j in JOBS])
def test_job_runs_on_odd_tables(spark, data_dir, module, job):
    out = getattr(module, job)(spark, os.path.join(data_dir, "odd"))
    assert out.count() > 0
