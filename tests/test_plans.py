"""Batch plans stay inside the JVM and never pair rows without a key."""

from __future__ import annotations

import inspect

import pytest

from webtally.plans import commerce, counts, dashboard, people, population, shop, weblog

MODULES = [weblog, population, people, commerce, counts, dashboard, shop]
SKIP = {"load_population", "load_users", "load_deals", "load_json_people", "load_shop",
        "export_delimited_text", "people_json_to_parquet", "gender_from_shopping",
        "cached_tables"}
QUERIES = [(m.__name__.rsplit(".", 1)[1], name, fn) for m in MODULES
           for name, fn in inspect.getmembers(m, inspect.isfunction)
           if fn.__module__ == m.__name__ and not name.startswith("_") and name not in SKIP]


@pytest.mark.parametrize("module,name,fn", QUERIES, ids=[f"{m}.{n}" for m, n, _ in QUERIES])
def test_plan_has_no_python_udf_or_cartesian_product(spark, sf0001, module, name, fn):
    plan = fn(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{module}.{name}: {bad}"
