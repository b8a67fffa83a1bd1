"""Retention, products bought together and drift between files."""

from __future__ import annotations

import compare
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import baskets, extract_drift, retention


def test_retention_matches_expected_sql(spark, tables_dir):
    compare.assert_same(
        jobs.customer_retention(spark, tables_dir), compare.duck(tables_dir), retention.CUSTOMER_RETENTION_SQL
    )


def test_products_bought_together_match_expected_sql(spark, tables_dir):
    compare.assert_same(
        jobs.products_bought_together(spark, tables_dir), compare.duck(tables_dir), baskets.PRODUCTS_BOUGHT_TOGETHER_SQL
    )


def test_drift_matches_expected_sql(spark, tables_dir):
    columns, found = compare.rows_of_spark(jobs.extract_drift(spark, tables_dir))
    expected_columns, expected = compare.rows_of_duck(compare.duck(tables_dir), extract_drift.EXTRACT_DRIFT_SQL)
    assert columns == expected_columns and len(found) == len(expected)
    for (file, lines, median, drift), want in zip(sorted(found), sorted(expected)):
        assert (file, lines, median) == want[:3]
        assert abs(drift - want[3]) < 0.002


def test_drift_of_files_beyond_the_size_of_a_sketch(spark):
    """Made-up sales: two files spread evenly over 0 to 3,000.00, one of them up by a tenth."""
    ids = spark.range(300_000)
    even = ids.select(F.lit("even").alias("source_file"), (F.col("id") / 100).cast("decimal(12,2)").alias("sales"))
    moved = even.select(F.lit("moved").alias("source_file"), (F.col("sales") + 300).cast("decimal(12,2)").alias("sales"))
    sketches = extract_drift.amount_sketches(even.unionByName(moved)).persist()
    found = {r.source_file: r for r in extract_drift.extract_drift(sketches, sketches).collect()}
    sketches.unpersist()
    assert abs(found["even"].drift - 0.05) < 0.002 and abs(found["moved"].drift - 0.05) < 0.002
    assert abs(float(found["moved"].median_sales) - 1800) < 30


def test_drift_of_an_empty_feed(spark):
    none = extract_drift.amount_sketches(spark.createDataFrame([], "source_file string, sales decimal(12,2)"))
    assert extract_drift.extract_drift(none, none).isEmpty()
