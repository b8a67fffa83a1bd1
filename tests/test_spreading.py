"""The number of tasks follows the rows, so that the memory of one task doesn't grow with the table."""

import datetime as dt
import re

from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators import spreading
from salesmart.plans import measures
from salesmart.schemas import TABLE_SCHEMAS
from salesmart.sources.tables import Star, table_path


def _shuffles(df):
    return re.findall(r"Exchange hashpartitioning\((\w+)#\d+L?, (\d+)\)", df._jdf.queryExecution().executedPlan().toString())


def test_orders_of_the_matrix_are_summed_in_one_shuffle_of_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(spreading, "TASK_ROWS", 10)
    facts = spark.range(100).select(
        (F.col("id") % 40).cast("string").alias("order_id"),
        (F.col("id") % 3).alias("customer_key"),
        (F.col("id") % 2).alias("product_key"),
        F.lit(2).cast("decimal(12,2)").alias("sales"),
        F.lit(1).cast("decimal(12,2)").alias("profit"),
    )
    customers = spark.createDataFrame([(0, "North"), (1, "North"), (2, None)], "customer_key long, region string")
    products = spark.createDataFrame([(0, "Home"), (1, "Toys")], "product_key long, category string")
    matrix = measures.measure_matrix(Star(None, F.broadcast(customers), F.broadcast(products), None, facts))
    assert _shuffles(matrix) == [("order_id", "11")]
    rows = {(r.level, r.region, r.category): (r.orders, int(r.revenue), r.avg_order_value) for r in matrix.collect()}
    assert rows[("total", None, None)] == (40, 200, 5.0)
    assert rows[("region", None, None)] == (33, 66, 2.0)


def test_monthly_lines_meet_by_order_in_bounded_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(spreading, "TASK_ROWS", 10)
    day = dt.date(2024, 1, 1)
    line = {"source_file": "f", "order_date": day, "ship_date": day, "ship_mode": "Air", "customer_id": "c", "product_id": "p",
            "quantity": 1, "extracted_at": dt.datetime(2024, 1, 2)}
    schema = TABLE_SCHEMAS["order_lines"]
    rows = [tuple((line | {"source_row": i % 50, "order_id": f"o{i % 25}"}).get(c) for c in schema.names) for i in range(60)]
    lines = spark.createDataFrame(rows, schema).withColumn("sales", F.lit(1).cast("decimal(12,2)"))
    lines.write.parquet(table_path(scratch, "order_lines"))
    files = spark.createDataFrame([("f", 1, day, None, 50, None)], TABLE_SCHEMAS["extract_files"])
    files.write.parquet(table_path(scratch, "extract_files"))
    report = jobs.lines_monthly_kpi(spark, scratch)
    assert ("order_id", "7") in _shuffles(report)
    assert [(r.total_orders, r.total_units) for r in report.collect()] == [(25, 50)]
