"""Tests that each job with reference SQL matches it on tables with nulls, duplicates and edge-case strings."""

import importlib
import pkgutil

import pytest

from riskframe import plans
from tests.support import assert_same_table, get_physical_plan, run_sql


def get_sql_job_cases() -> list:
    cases = []
    for module in pkgutil.iter_modules(plans.__path__):
        if module.name.endswith("_sql") and module.name != "shared_sql":
            sql_module = importlib.import_module(f"riskframe.plans.{module.name}")
            job_module = importlib.import_module(
                f"riskframe.plans.{module.name.removesuffix('_sql')}"
            )
            for name, job in vars(job_module).items():
                if callable(job) and isinstance(
                    sql := getattr(sql_module, name.upper(), None), str
                ):
                    cases.append(pytest.param(job, sql, id=name))
    return cases


@pytest.mark.parametrize(("job", "sql"), get_sql_job_cases())
def test_job_matches_reference_sql(spark, rough_dir, job, sql):
    result_df = job(spark, rough_dir)
    plan = get_physical_plan(result_df)
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
    assert_same_table(result_df, run_sql(sql, rough_dir))
