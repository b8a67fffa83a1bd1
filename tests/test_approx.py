"""Approximate reports stay inside their error allowances against exact answers."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import feed
from salesmart.sources import read_feed, read_star


def test_monthly_customers_within_five_percent(spark, tables_dir):
    got = {r.month: (r.lines, r.customers) for r in jobs.approx_monthly_customers(spark, tables_dir).collect()}
    valid = feed.valid_lines(*read_feed(spark, tables_dir))
    exact = valid.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_id").alias("customers")
    )
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        lines, est = got[r.month]
        assert lines == r.lines
        assert est >= 1 and abs(est - r.customers) <= 0.05 * r.customers


def test_top_products_meet_the_share_bounds(spark, tables_dir):
    got = {r.product_id: r.revenue for r in jobs.approx_top_products(spark, tables_dir).collect()}
    valid = feed.valid_lines(*read_feed(spark, tables_dir)).where("sales > 0")
    exact = {r.product_id: r.rev for r in valid.groupBy("product_id").agg(F.sum("sales").alias("rev")).collect()}
    total = sum(exact.values())
    for pid, rev in exact.items():
        if rev >= total * Decimal("0.01"):
            assert pid in got
        if rev < total * Decimal("0.009"):
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= total * Decimal("0.001")


def test_order_value_percentiles_rank_error(spark, tables_dir):
    got = {r.segment: r for r in jobs.order_value_percentiles(spark, tables_dir).collect()}
    star = read_star(spark, tables_dir)
    orders = star.sales.join(star.customer, "customer_key").groupBy("segment", "order_id").agg(
        F.sum("sales").alias("v")
    )
    values = {}
    for r in orders.collect():
        values.setdefault(r.segment, []).append(r.v)
    assert set(values) == set(got)
    for seg, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[seg].orders == n
        for q, est in ((0.5, got[seg].p50), (0.9, got[seg].p90), (0.99, got[seg].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
