"""The command-line runner lists the jobs and runs one."""

import os
import tempfile

from wolens.__main__ import jobs, main


def test_jobs_are_discovered():
    found = jobs()
    assert "priority_operational_report" in found and "clean_work_orders" in found
    assert all(callable(f) for f in found.values())


def test_run_writes_a_new_folder(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="wolens-test-"), "report")
    main(["run", "priority_summary", os.path.join(data_dir, "sf0.001"), "--output", out])
    assert [r.priority for r in spark.read.parquet(out).collect()] != []
