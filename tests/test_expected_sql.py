"""Each query matches its expected-result SQL (run by DuckDB) on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

import compare
from salesmart import jobs
from salesmart.plans import  warehouse
ORDERED = {"monthly_kpi", "lines_monthly_kpi", "yoy_growth", "top_products", "top_customers", "month_of_year_totals",
           "monthly_trend", "subcategory_margin", "annual_growth", "category_performance"}


@pytest.fixture(scope="module")
def ducks():
    cache = {}

    def get(path):
        if path not in cache:
            cache[path] = compare.duck(path)
        return cache[path]

    return get


def test_full_refresh_counts_and_publication(spark, ducks, sf001):
    db = "refresh_test"
    counts = jobs.warehouse_full_refresh(spark, sf001, db)
    compare.assert_same(counts, ducks(sf001), warehouse.WAREHOUSE_FULL_REFRESH_SQL)
    # The published names read the new version, and the KPI views answer SQL.
    published = {r.table_name: r.row_count for r in counts.collect()}
    assert spark.table(f"{db}.dw_sales").count() == published["fact_sales"]
    assert spark.newSession().sql(f"SELECT count(*) FROM {db}.vw_monthly_kpi").first()[0] > 0
    # A second run over the same input gives the same counts.
    again = {r.table_name: r.row_count for r in jobs.warehouse_full_refresh(spark, sf001, db).collect()}
    assert again == published
