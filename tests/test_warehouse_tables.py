"""Creating the typed warehouse: defaults, required columns and repeated creation."""

from __future__ import annotations

import uuid

import pytest

import compare
from salesmart import jobs
from salesmart.plans import warehouse_tables


def test_every_column_is_described(spark, tables_dir):
    found = jobs.create_warehouse_schema(spark, tables_dir)
    compare.assert_same(found, compare.duck(tables_dir), warehouse_tables.CREATE_WAREHOUSE_SCHEMA_SQL)
    assert found.where("required and filled_rows <> table_rows").isEmpty()


def test_loads_get_defaults_and_are_refused_without_required_values(spark):
    """Made-up facts."""
    database = f"tables_{uuid.uuid4().hex[:8]}"
    warehouse_tables.create_tables(spark, database)
    keys = "1L AS sale_id, 'o' AS order_id, 20240101 AS order_date_key, 20240102 AS ship_date_key, "
    keys += "1L AS customer_key, 1L AS product_key, 1L AS shipment_key"
    whole = spark.sql(f"SELECT {keys}, 5.00 AS sales")
    warehouse_tables.load_table(whole, database, "dw_sales")
    warehouse_tables.load_table(whole.selectExpr("*", "3 AS quantity", "CAST(NULL AS decimal(4,2)) AS discount"), database, "dw_sales")
    stored = lambda: sorted((r.quantity, r.discount) for r in spark.table(f"{database}.dw_sales").collect())
    assert [(q, None if d is None else float(d)) for q, d in stored()] == [(1, 0.0), (3, None)]

    some_null = whole.unionByName(spark.sql(f"SELECT {keys}, CAST(NULL AS decimal(12,2)) AS sales"))
    with pytest.raises(Exception, match="dw_sales.sales is required"):
        warehouse_tables.load_table(some_null, database, "dw_sales")
    with pytest.raises(Exception, match="dw_sales.quantity is required"):
        warehouse_tables.load_table(whole.selectExpr("*", "CAST(NULL AS int) AS quantity"), database, "dw_sales")
    with pytest.raises(ValueError, match="sales"):
        warehouse_tables.load_table(whole.drop("sales"), database, "dw_sales")
    warehouse_tables.create_tables(spark, database)
    assert len(stored()) == 2
