"""CSV round trips and the partitioned fact layout."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesmart.plans.warehouse import read_partitioned_fact, write_partitioned_fact
from salesmart.schemas import EXTRACT_FIELDS
from salesmart.sources import read_lines_csv, read_star, write_lines_csv


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up lines for the test, with commas, quotes, line breaks, edge spaces and non-ASCII.
    rows = [
        ("O1", dt.date(2024, 1, 2), dt.date(2024, 1, 5), "Standard ", "CUST-1", 'Zoë "Z" Ng', " consumer",
         "Köln, Mitte", None, "EAST", "PRD-ABC-1", "Tech", "Phones", "Line one\nline two", Decimal("10.50"), 2,
         Decimal("0.10"), Decimal("-1.25"), Decimal("5.83")),
        ("O2", None, dt.date(1900, 1, 1), None, "cust-1", "  ", None, None, "S", None, "PRD-ABC-2", None, None,
         "Chair, Oak", Decimal("0.00"), -1, Decimal("1.00"), None, None),
    ]
    df = spark.createDataFrame(rows, EXTRACT_FIELDS)
    path = f"{scratch}/lines"
    write_lines_csv(df, path)
    back = read_lines_csv(spark, path)
    assert back.schema == EXTRACT_FIELDS
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_large_partition_gives_several_files(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/order_lines.parquet").select(EXTRACT_FIELDS.names).limit(1000).coalesce(1).cache()
    path = f"{scratch}/lines"
    write_lines_csv(lines, path, file_lines=300)
    back = read_lines_csv(spark, path)
    assert len(back.inputFiles()) == 4
    assert back.count() == lines.count() == 1000
    assert back.exceptAll(lines).isEmpty()


def test_partitioned_fact_prunes_by_year(spark, sf001, scratch):
    sales = read_star(spark, sf001).sales
    path = f"{scratch}/fact"
    write_partitioned_fact(sales, path)
    back = read_partitioned_fact(spark, path)
    assert back.count() == sales.count()
    plan = back.where("order_year = 2024")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan and "= 2024" in plan
    assert back.where("order_year = 2024").count() == sales.where("order_date_key div 10000 = 2024").count()
