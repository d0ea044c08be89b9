"""Physical plans: pushdown, no Python UDFs, group limits, hash aggregation."""

from __future__ import annotations

import re

import pytest

from conftest import data_dir
from rxreach.operators import cleaning, cube, rollup
from rxreach.plans.pipeline import ClaimsPipeline


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def pipeline(spark):
    return ClaimsPipeline(spark, data_dir("sf0.001"))


def test_cleaning_filters_reach_the_scan_and_stay_narrow(pipeline):
    plan = plan_text(cleaning.clean_claims(pipeline.raw(), pipeline.lookups()))
    assert "PushedFilters: [IsNotNull(npi)" in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_rollup_is_one_hash_aggregate(pipeline):
    plan = plan_text(rollup.prescriber_rollup(pipeline.clean()))
    assert "SortAggregate" not in plan
    assert plan.count("Exchange hashpartitioning(npi") == 1


@pytest.mark.parametrize(
    "stage", ["clean", "rollup", "prescribers", "segmented", "final", "winback"]
)
def test_no_python_udf_in_stage_plans(pipeline, stage):
    df = getattr(pipeline, stage)()
    plan = plan_text(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_the_cube_has_more_tasks_for_more_lines(pipeline, monkeypatch):
    monkeypatch.setattr(cube, "LINES_PER_TASK", 50)
    lines = pipeline.clean()
    plan = plan_text(cube.dashboard_cube(lines))
    assert re.search(rf"hashpartitioning\(npi#\d+L?, {1 + lines.count() // 50}\), REPARTITION_BY_NUM", plan)
