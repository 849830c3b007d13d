"""Physical plans of the batch jobs: no Python row evaluation, no cartesian or nested-loop join."""

from __future__ import annotations

import inspect

import pytest

from haulwise.plans import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if fn.__module__ == jobs.__name__ and name != "load_tables")


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_row_python_or_cartesian(spark, sf_dir, name):
    plan = getattr(jobs, name)(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [w for w in FORBIDDEN if w in plan], name


def test_pricing_plan_does_not_shuffle_orders(spark, sf_dir):
    plan = jobs.price_orders(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
