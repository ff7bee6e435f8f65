"""Test the physical plan properties that determine how the core jobs scale."""

import re

import pytest

from spendlake.plans.catalog import all_plans
from tests.support import get_physical_plan, settings


@pytest.fixture
def plan_of(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda name: get_physical_plan(all_plans()[name](spark, data_dir))


def test_merge_prunes_columns_deduplicates_before_shuffle_and_parses_once(plan_of):
    plan = plan_of("new_events")
    assert "ReadSchema: struct<event_id:string>" in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert plan.count("yyyyMMdd") == 1


def test_small_csv_scan_uses_no_python_operators(plan_of):
    assert "Python" not in plan_of("csv_scan")
