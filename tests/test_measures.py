"""Measures take attributes of any dimension, alone, together or none, and any filter."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import compare
from salesmart.plans import measures
from salesmart.sources import read_star

DIMENSIONS = {
    "year": "dw_date ON order_date_key = date_key",
    "region": "dw_customer USING (customer_key)",
    "category": "dw_product USING (product_key)",
    "ship_mode": "dw_shipment USING (shipment_key)",
}


def grouped(by, select, *more):
    """SQL that groups the facts by attributes and, if given, further columns."""
    joins = " ".join(f"JOIN {DIMENSIONS[c]}" for c in by)
    columns = [*by, *more]
    return f"SELECT {', '.join([*columns, select])} FROM dw_sales {joins} GROUP BY {', '.join(columns) or '()'}"


@pytest.mark.parametrize("by", [(), ("region",), ("ship_mode",), ("category", "year"), ("year", "region", "category")])
def test_any_grouping(spark, tables_dir, by):
    star, con = read_star(spark, tables_dir), compare.duck(tables_dir)
    margin = "100 * sum(profit)::DOUBLE / nullif(sum(sales), 0)"
    compare.assert_same(measures.profit_margin(star, by), con, grouped(by, f"{margin} AS margin_pct"))
    or_zero = f"CASE WHEN coalesce(sum(sales), 0) = 0 THEN 0 ELSE {margin} END AS margin_pct"
    compare.assert_same(measures.profit_margin_or_zero(star, by), con, grouped(by, or_zero))
    orders = grouped(by, "sum(sales)::DOUBLE AS s", "order_id")
    total = f"SELECT {', '.join([*by, 'count(*) AS orders', 'avg(s) AS avg_order_value'])} FROM ({orders}) GROUP BY {', '.join(by) or '()'}"
    compare.assert_same(measures.avg_order_value(star, by), con, total)


def test_growth_by_attributes_of_two_dimensions(spark, tables_dir):
    star = read_star(spark, tables_dir)
    rows = measures.mom_growth(star, ("category", "region")).groupBy("month").agg(F.sum("revenue").alias("r"))
    in_both = star.sales.join(star.product, "product_key").join(star.customer, "customer_key")
    total = in_both.join(star.date, F.col("order_date_key") == F.col("date_key")).agg(F.sum("sales")).first()[0]
    assert rows.agg(F.sum("r")).first()[0] == total
    assert measures.mom_growth(star, ()).count() == rows.count()


def test_filter_on_a_dimension_outside_the_grouping(spark, tables_dir):
    found = measures.avg_order_value(read_star(spark, tables_dir), (), F.col("ship_mode") == "Express")
    sql = """SELECT count(*) AS orders, avg(s) AS avg_order_value FROM (
      SELECT order_id, sum(sales)::DOUBLE AS s FROM dw_sales JOIN dw_shipment USING (shipment_key)
      WHERE ship_mode = 'Express' GROUP BY order_id)"""
    compare.assert_same(found, compare.duck(tables_dir), sql)
