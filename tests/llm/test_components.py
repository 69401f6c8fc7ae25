"""Connected components of small graphs, with hot nodes split as in large ones."""

import pytest

from wolens.llm import components, tables
from wolens.llm.components import connected_components


@pytest.mark.parametrize("spread_rows", [tables.SPREAD_ROWS, 5])
def test_stars_paths_and_repeats(spark, monkeypatch, spread_rows):
    monkeypatch.setattr(tables, "SPREAD_ROWS", spread_rows)
    star = [(500, n) for n in range(400, 480)]
    path = [(n, n + 1) for n in range(20)]
    edges = spark.createDataFrame([*star, *path, (450, 500), (7, 7), (900, 901), (901, 900)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert found == dict.fromkeys([*range(401, 480), 500], 400) | dict.fromkeys(range(1, 21), 0) | {901: 900}


def test_a_step_plans_each_part_once(spark, monkeypatch):
    plans, written = [], components.materialize

    def record(df, job):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return written(df, job)

    monkeypatch.setattr(components, "materialize", record)
    monkeypatch.setattr(tables, "SPREAD_ROWS", 1)
    connected_components(spark.createDataFrame([(n, n + 1) for n in range(9)], "a long, b long"))
    assert max(plan.count("FileScan") for plan in plans) <= 4
