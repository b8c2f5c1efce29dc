"""Physical plans: transforms stay in the JVM, never cross join, and prune the scans."""

import os

import pytest

from curio import jobs
from tests.test_reference_sql import CASES

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(n for n in CASES if n != "warehouse_daily_refresh"))
def test_no_python_or_cross_join(spark, data_dir, name):
    job, _ = CASES[name]
    plan = physical_plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_plan_scan_is_pruned_and_filtered(spark, data_dir):
    df = jobs.plan_daily_job(spark, os.path.join(data_dir, "sf0.001"))
    plan = physical_plan(df)
    scan = next(line for line in plan.splitlines() if "up_detail.parquet" in line)
    assert "IsNotNull(ap_isu_id)" in scan
    assert "valid_from" not in scan


def test_top_one_per_key_is_an_aggregate(spark, data_dir):
    plan = physical_plan(jobs.plan_daily_job(spark, os.path.join(data_dir, "sf0.001")))
    # The daily pick is a partial + final aggregate, not a window over all fetches.
    assert "Window" not in plan
    assert plan.count("Aggregate") >= 2


def test_latest_day_is_a_broadcast_equi_join(spark, data_dir):
    plan = physical_plan(jobs.mart_plan_approval_job(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "Subquery" not in plan
