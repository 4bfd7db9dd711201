"""Physical plans: Python only where HTML is parsed, and pushdown into the scan."""

from __future__ import annotations

import pytest

from kiln.plans import catalog, logs, retail, words
from test_reference_sql import CASES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(CASES))
def test_no_python_stage(spark, sf0001, name):
    job, _ = CASES[name]
    plan = plan_of(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_html_extraction_is_the_python_stage(spark, sf0001):
    assert "MapInArrow" in plan_of(catalog.product_page_extract(spark, sf0001))


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = plan_of(logs.access_log_parse(spark, sf0001))
    assert "EqualTo(log_name,web)]" in plan and "PushedFilters" in plan
    assert "ReadSchema: struct<log_name:string,line:string>" in plan
    plan = plan_of(words.word_length_stats(spark, sf0001))
    assert "ReadSchema: struct<text:string>" in plan


def test_catalogue_join_is_planned_by_size(spark, sf0001):
    plan = retail.cleaned_sales(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "AdaptiveSparkPlan" in plan
