"""Every job's physical plan stays JVM-side and free of Cartesian products."""

import inspect
import os

import pytest

from affinis.plans import ads, apps, features, files, history, items, nightly, ratings, sql

MODULES = (apps, ads, items, ratings, features, files, history, nightly, sql)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas")


def jobs():
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "data_dir"]):
                found[name] = fn
    return found


@pytest.mark.parametrize("name", sorted(jobs()))
def test_plan_has_no_python_or_cartesian_step(spark, data_root, name):
    df = jobs()[name](spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]
