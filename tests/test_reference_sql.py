"""Every job with reference SQL returns the same rows as DuckDB running that SQL on the same tables."""

import importlib
import os

import pytest

from tests import oracle

MODULES = ["histories", "outlook", "cleaning", "summaries", "profiling", "assets", "scoring", "ingest", "approx", "model"]
# Jobs whose row order is part of the result.
ORDERED = {
    "priority_operational_report",
    "priority_summary",
    "asset_type_summary",
    "mean_failures_by_priority",
    "median_cost_by_asset_type",
    "resolution_box_stats",
    "describe_numeric",
    "occupancy_level_counts",
    "property_priority_mix",
    "high_risk_work_orders",
    "top_risk_work_orders",
    "head_preview",
    "exact_quantiles",
    "table_profile",
    "missing_counts",
    "quality_snapshot",
    "quality_comparison",
    "normalized_label_shares",
    "cleaning_change_counts",
    "rule_vs_recorded_priority",
    "asset_attribute_mismatch",
    "approx_top_assets",
    "priority_baseline_metrics",
    "monthly_priority_mix",
    "asset_register_quality",
}


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"wolens.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                if hasattr(mod, job):
                    out.append((m, job))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job", _cases())
def test_job_matches_reference_sql(spark, data_dir, scale, module, job):
    root = os.path.join(data_dir, scale)
    mod = importlib.import_module(f"wolens.plans.{module}")
    result = getattr(mod, job)(spark, root)
    expected = oracle.duckdb_frame(root, getattr(mod, f"{job.upper()}_SQL"))
    oracle.assert_same(result, expected, ordered=job in ORDERED)
