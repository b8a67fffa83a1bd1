"""The fact stored for lookups loses nothing and lets each lookup skip most of it."""

from __future__ import annotations

import compare
from salesmart import jobs
from salesmart.plans import lookup_layout
from salesmart.sources import read_star


def test_lookups_match_expected_sql_and_read_little(spark, tables_dir, scratch):
    found = jobs.store_fact_for_lookups(spark, tables_dir, f"{scratch}/facts")
    compare.assert_same(found.drop("read_share"), compare.duck(tables_dir), lookup_layout.STORED_LOOKUPS_SQL)
    sales = read_star(spark, tables_dir).sales
    stored = lookup_layout.read_for_lookups(spark, f"{scratch}/facts")
    assert stored.columns == sales.columns
    assert stored.exceptAll(sales).isEmpty() and sales.exceptAll(stored).isEmpty()
    total = sales.count()
    for r in found.collect():
        assert r.facts / total <= r.read_share <= r.facts / total + 0.35, r
    shares = {(r.column_name, r.kind): r.read_share for r in found.collect()}
    assert shares["order_id", "rare"] < 0.1 and shares["order_date_key", "rare"] < 0.15


def test_no_facts_give_no_lookups(spark, sf001, scratch):
    none = read_star(spark, sf001).sales.limit(0)
    lookup_layout.store_for_lookups(none, f"{scratch}/none")
    assert lookup_layout.measured_lookups(none, f"{scratch}/none").count() == 0
