"""Plan properties that matter at scale: no Python evaluation, pushed filters, pruned scans."""

from __future__ import annotations

import pytest

from salesmart import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["lines_monthly_kpi", "ingest_order_extract", "build_fact_sales", "resent_lines", "kpi_summary",
     "monthly_kpi", "region_kpi", "mom_growth", "check_star_constraints", "order_value_percentiles"],
)
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_annual_report_pushes_the_year_into_the_fact_scan(spark, sf001):
    df = jobs.annual_kpi(spark, sf001)
    assert "GreaterThanOrEqual(order_date_key,20240101)" in _plan(df)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "order_date_key#" in optimized and "<= 20241231" in optimized


def test_monthly_trend_reads_only_the_columns_it_needs(spark, sf001):
    plan = _plan(jobs.monthly_trend(spark, sf001))
    assert "ReadSchema: struct<source_file:string,source_row:int,order_date:date,sales:decimal(12,2),profit:decimal(12,2)>" in plan
