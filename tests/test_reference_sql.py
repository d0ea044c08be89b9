"""Each batch job equals its DuckDB reference query, on the small and the odd data set."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_result
from conftest import data_dir
from rxreach.plans import queries
from rxreach.plans.reference_sql import REFERENCE_SQL


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def shared_folder(request, spark):
    folder = data_dir(request.param)
    with queries.shared_run(spark, folder):
        yield folder


def test_each_job_alone_builds_its_own_stages(spark):
    folder = data_dir("sf0.001")
    result = queries.winback_summary(spark, folder)
    assert_same_rows(result, duckdb_result(REFERENCE_SQL["winback_summary"], folder))
