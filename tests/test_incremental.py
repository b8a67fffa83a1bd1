"""Incremental loads: keys, idempotence and resuming after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.plans import incremental
from salesmart.sources import read_feed, read_table
from salesmart.sources.tables import table_path

STAR = ["dw_date", "dw_customer", "dw_product", "dw_shipment", "dw_sales"]


def _copy_star(spark, tables_dir, target):
    for name in STAR:
        read_table(spark, tables_dir, name).write.parquet(table_path(target, name))
    return target


def _pending_count(spark, tables_dir):
    lines, files = read_feed(spark, tables_dir)
    return incremental.pending_lines(lines, files, incremental.read_load_log(spark, "/nonexistent")).count()


def test_load_appends_each_pending_line_once(spark, sf001, scratch):
    wh = _copy_star(spark, sf001, f"{scratch}/wh")
    base = read_table(spark, wh, "dw_sales")
    base_count, base_top = base.count(), base.agg(F.max("sale_id")).first()[0]
    old_customers = {tuple(r) for r in read_table(spark, wh, "dw_customer").collect()}
    lines, files = read_feed(spark, sf001)

    facts = incremental.load_pending_extracts(spark, lines, files, wh)
    n = facts.count()
    assert n == _pending_count(spark, sf001) > 0
    assert facts.select("sale_id").distinct().count() == n
    assert facts.agg(F.min("sale_id")).first()[0] > base_top
    assert read_table(spark, wh, "dw_sales").count() == base_count + n
    customers = read_table(spark, wh, "dw_customer")
    assert old_customers <= {tuple(r) for r in customers.collect()}
    assert customers.select("customer_key").distinct().count() == customers.count()
    # A flagged new customer got a key above every old key.
    old_top = max(r[0] for r in old_customers)
    assert facts.where("new_customer").agg(F.min("customer_key")).first()[0] > old_top

    again = incremental.load_pending_extracts(spark, lines, files, wh)
    assert again.count() == 0
    assert read_table(spark, wh, "dw_sales").count() == base_count + n


def test_rerun_after_stop_writes_no_fact_twice(spark, sf001, scratch, monkeypatch):
    wh = _copy_star(spark, sf001, f"{scratch}/wh")
    base_count = read_table(spark, wh, "dw_sales").count()
    lines, files = read_feed(spark, sf001)
    real = incremental.table_path
    calls = {"log": 0}

    def stop_before_marking(folder, name):
        if name == "load_log":
            calls["log"] += 1
            if calls["log"] == 2:
                raise RuntimeError("stopped after the facts were written")
        return real(folder, name)

    monkeypatch.setattr(incremental, "table_path", stop_before_marking)
    with pytest.raises(RuntimeError):
        incremental.load_pending_extracts(spark, lines, files, wh)
    monkeypatch.setattr(incremental, "table_path", real)

    incremental.load_pending_extracts(spark, lines, files, wh)
    stored = read_table(spark, wh, "dw_sales")
    assert stored.count() == base_count + _pending_count(spark, sf001)
    assert stored.select("sale_id").distinct().count() == stored.count()


def test_upsert_keeps_existing_rows_and_keys(spark, sf001, scratch):
    wh = _copy_star(spark, sf001, f"{scratch}/wh")
    lines, files = read_feed(spark, sf001)
    old = read_table(spark, wh, "dw_shipment").collect()
    merged = incremental.upsert_dimension(spark, lines, files, wh, "dw_shipment").collect()
    assert set(old) <= set(merged)
    new = [r for r in merged if r not in set(old)]
    assert new and min(r.shipment_key for r in new) > max(r.shipment_key for r in old)
    assert len({r.ship_mode for r in merged}) == len(merged)
    assert sorted(incremental.upsert_dimension(spark, lines, files, wh, "dw_shipment").collect()) == sorted(merged)


@pytest.mark.parametrize("stop_at", ["_lookup", "_log_files", "refresh_touched_months"])
def test_rerun_after_any_stop_equals_one_clean_run(spark, odd, scratch, monkeypatch, stop_at):
    lines, files = read_feed(spark, odd)

    def results(name):
        wh = f"{scratch}/{name}"
        flags = ["source_file", "source_row", "sale_id", "customer_key", "new_customer", "new_product", "new_mode"]
        facts = incremental.appended_facts(spark, wh).select(*flags)
        report = incremental.read_monthly_report(spark, f"{wh}/report")
        return sorted(facts.collect(), key=str), sorted(report.collect(), key=str)

    for name in ("clean", "stopped"):
        _copy_star(spark, odd, f"{scratch}/{name}")
    incremental.load_and_refresh(spark, lines, files, f"{scratch}/clean", f"{scratch}/clean/report")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(incremental, stop_at, stop)
        with pytest.raises(RuntimeError):
            incremental.load_and_refresh(spark, lines, files, f"{scratch}/stopped", f"{scratch}/stopped/report")
    incremental.load_and_refresh(spark, lines, files, f"{scratch}/stopped", f"{scratch}/stopped/report")
    assert results("stopped") == results("clean")
