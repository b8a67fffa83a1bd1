"""Keys that outlive refreshes, customer versions and active customers."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

import compare
from salesmart import jobs
from salesmart.plans import active_customers, customer_history, stable_keys, warehouse
from salesmart.sources import read_feed, read_star, read_table


def test_members_keep_their_keys(spark, tables_dir):
    compare.assert_same(
        jobs.refresh_keep_keys(spark, tables_dir), compare.duck(tables_dir), stable_keys.REFRESH_KEEP_KEYS_SQL
    )


def test_a_late_file_with_a_low_batch_id_changes_no_key(spark, sf001):
    lines, files = read_feed(spark, sf001)
    late = files.orderBy("batch_id").limit(3).select("file_name").collect()
    early = lines.where(~F.col("source_file").isin([r.file_name for r in late]))
    database = f"keys_{uuid.uuid4().hex[:8]}"
    warehouse.warehouse_full_refresh(spark, early, files, database)
    first = warehouse.read_published_star(spark, database)
    before = {r.customer_id: r.customer_key for r in first.customer.collect()}
    warehouse.warehouse_full_refresh(spark, lines, files, database, keep_keys_of=first)
    after = {r.customer_id: r.customer_key for r in warehouse.read_published_star(spark, database).customer.collect()}
    new = [key for name, key in after.items() if name not in before]
    assert new and {k: after[k] for k in before} == before
    assert sorted(new) == list(range(len(before) + 1, len(after) + 1))


def test_history_matches_expected_sql(spark, tables_dir, scratch):
    found = jobs.build_customer_history(spark, tables_dir, scratch)
    compare.assert_same(found, compare.duck(tables_dir), customer_history.CUSTOMER_HISTORY_SQL)
    versions = spark.read.parquet(f"{scratch}/customer_versions.parquet")
    facts = spark.read.parquet(f"{scratch}/versioned_lines.parquet")
    assert versions.select("customer_version_key").distinct().count() == versions.count()
    assert facts.count() == spark.read.parquet(f"{scratch}/valid_lines.parquet").count()
    joined = facts.alias("f").join(versions.alias("v"), "customer_version_key")
    valid = "f.customer_id = v.customer_id and f.order_date >= valid_from and (valid_to is null or f.order_date <= valid_to)"
    assert joined.where(valid).count() == facts.count()


def test_a_profile_that_returns_starts_a_new_version(spark):
    """Made-up lines: region East, West, East again, then null twice; the last day's first line counts."""
    day = dt.date(2024, 1, 1)
    regions = [(0, "East"), (1, "West"), (1, "East"), (5, "East"), (7, None), (9, None)]
    rows = [(1, i, "c", day + dt.timedelta(d), "n", "s", "t", "u", r, 1) for i, (d, r) in enumerate(regions)]
    lines = spark.createDataFrame(
        rows, "batch_id long, source_row int, customer_id string, order_date date, customer_name string, segment string, "
        "city string, state string, region string, sales int"
    )
    found = customer_history.customer_versions(customer_history.customer_days(lines)).orderBy("valid_from").collect()
    offset = lambda d: d and (d - day).days
    assert [(offset(r.valid_from), offset(r.valid_to), r.region, r.lines) for r in found] == [
        (0, 0, "East", 1), (1, 4, "West", 2), (5, 6, "East", 1), (7, None, None, 2),
    ]


def test_active_customers_match_expected_sql_and_bitmaps(spark, tables_dir, scratch):
    found = jobs.active_customers(spark, tables_dir, scratch)
    duck = compare.duck(tables_dir)
    compare.assert_same(found, duck, active_customers.ACTIVE_CUSTOMERS_SQL)
    bitmaps = spark.read.parquet(f"{scratch}/day_bitmaps.parquet")
    for first, last in (("2023-02-10", "2023-11-20"), ("2022-01-01", "2025-12-31"), ("2031-01-01", "2031-01-02")):
        want = duck.execute(
            "SELECT count(DISTINCT customer_key) FROM dw_sales JOIN dw_date ON order_date_key = date_key "
            f"WHERE full_date BETWEEN '{first}' AND '{last}'"
        ).fetchone()[0]
        assert active_customers.customers_between(bitmaps, *map(dt.date.fromisoformat, (first, last))) == want


def test_a_calendar_with_gaps_misses_no_customer(spark, sf001):
    star = read_star(spark, sf001)
    active = active_customers.active_days(star)
    some = read_table(spark, sf001, "dw_date").where("day_num % 9 = 0")
    whole = {r.date_key: r for r in active_customers.active_customers(star.date, active).collect()}
    assert all(whole[r.date_key] == r for r in active_customers.active_customers(some, active).collect())
