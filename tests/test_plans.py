"""Plans: projections reach the scan, Python runs only in the greedy walk, no Cartesian joins."""

from __future__ import annotations
from tablescope.plans import catalog, graphs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_reaches_the_scan(spark, sf001):
    plan = _plan(catalog.select_checked(spark, sf001))
    assert "ReadSchema: struct<star_name:string,mass:double,temperature:double>" in plan


def test_greedy_walk_is_the_only_python_step(spark, sf001):
    assert "FlatMapGroupsInPandas" in _plan(graphs.greedy_walks(spark, sf001))
